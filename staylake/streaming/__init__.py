"""Structured Streaming jobs: feed ingest, replay dedup and continuous reconciliation."""
