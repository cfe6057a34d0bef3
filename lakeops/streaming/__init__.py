"""Structured Streaming jobs: append feeds, incremental upserts, alert streams."""
