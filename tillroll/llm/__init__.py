"""Operators that turn a crawl of documents and pages into training data for language models."""
