"""Structured Streaming jobs over landed hourly files."""
