"""Structured Streaming jobs over the sales lines."""
