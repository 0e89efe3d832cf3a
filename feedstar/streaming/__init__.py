"""Structured Streaming jobs that keep gold facts and run records current."""
