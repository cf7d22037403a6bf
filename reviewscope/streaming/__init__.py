"""Structured Streaming jobs over landing folders of review or export-record files."""
