"""Structured Streaming jobs over the lake."""
