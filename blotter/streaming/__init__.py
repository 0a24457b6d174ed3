"""Structured Streaming jobs over incident files as they arrive."""
