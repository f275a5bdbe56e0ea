"""Structured Streaming jobs over the live feed: scoring, running counts and windows."""
