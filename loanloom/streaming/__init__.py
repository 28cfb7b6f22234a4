"""Structured Streaming versions of the load and scoring jobs, with exactly-once semantics."""
