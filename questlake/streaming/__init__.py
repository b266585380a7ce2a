"""Structured Streaming jobs over landed session records."""
