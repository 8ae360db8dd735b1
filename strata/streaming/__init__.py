"""Structured Streaming ingest of landed delta files."""
