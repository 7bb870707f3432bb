"""Structured Streaming versions of the load, collapse, trend and alert jobs."""
