"""Structured Streaming sources, windowed aggregates, joins and keyed state."""
