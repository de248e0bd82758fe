"""Structured Streaming jobs over the click log: ingest, incremental features, daily activity."""
