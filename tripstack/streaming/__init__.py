"""Structured Streaming jobs over the live meter feed."""
