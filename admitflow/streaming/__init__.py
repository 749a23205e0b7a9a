"""Structured Streaming jobs over landing files and scoring requests."""
