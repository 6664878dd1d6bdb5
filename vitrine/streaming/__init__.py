"""Structured Streaming jobs: continuous feed ingest and continuous assessment changes."""
