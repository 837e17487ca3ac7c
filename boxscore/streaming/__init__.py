"""Structured Streaming jobs over answer load files."""
