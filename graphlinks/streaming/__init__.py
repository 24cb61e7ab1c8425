"""Structured Streaming jobs over the collaboration feed and scoring requests."""
