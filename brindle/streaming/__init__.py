"""Structured Streaming jobs over the registry feed."""
