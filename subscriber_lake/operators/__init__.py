"""Reusable DataFrame operators: keyed merges, lookups, ordered sequences, checks, sketches."""
