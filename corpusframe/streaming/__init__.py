"""Structured Streaming jobs over the score and text tables."""
