"""Structured Streaming jobs over listings and logs as they arrive."""
