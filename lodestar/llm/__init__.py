"""Operators that turn a crawled corpus into training data, and their jobs."""
