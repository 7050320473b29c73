"""Structured Streaming versions of the monthly tables, rankings and CSV ingest."""
