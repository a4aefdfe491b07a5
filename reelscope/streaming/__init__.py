"""Structured Streaming jobs over the ratings and tags feeds."""
