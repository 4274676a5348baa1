"""Structured Streaming jobs for the live feeds, which deliver rows in arrival order."""
