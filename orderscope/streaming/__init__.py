"""Structured Streaming jobs over the landing feed."""
