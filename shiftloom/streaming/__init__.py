"""Structured Streaming jobs: ingestion, live state, live reports and continuous planning."""
