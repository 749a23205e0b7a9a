"""Reading source tables, landing files and layer tables."""
