"""Structured Streaming jobs over incoming records and verdicts."""
