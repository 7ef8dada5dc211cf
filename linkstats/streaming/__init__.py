"""Structured Streaming tables over the access log, and the incremental in-degree upsert."""
