"""Structured Streaming jobs that update tables incrementally as reports and starts arrive."""
