"""Stores for results: versioned folders, per-date history, text exports and
incrementally merged counts."""
