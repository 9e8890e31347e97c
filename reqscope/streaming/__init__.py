"""Structured Streaming jobs over landed packet files."""
