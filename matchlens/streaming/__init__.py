"""Structured Streaming jobs over arriving batch rows."""
