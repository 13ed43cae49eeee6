"""Structured Streaming jobs over landing folders of city files."""
