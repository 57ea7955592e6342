"""Structured Streaming jobs that incrementally maintain stored tables."""
