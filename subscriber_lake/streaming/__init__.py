"""Structured Streaming jobs over delivered feed files as they land."""
