"""Column expressions: features, the scoring contract, decisions, text."""
