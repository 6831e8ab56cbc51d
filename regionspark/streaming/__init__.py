"""Structured Streaming versions of the ingest, level and matrix steps."""
