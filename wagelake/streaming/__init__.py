"""Structured Streaming jobs over salary files as they land."""
