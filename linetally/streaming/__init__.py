"""Incremental versions of the queries, as Structured Streaming jobs over line tables."""
