"""Structured Streaming forms of the bar rollups, latest prices and payload ingest."""
