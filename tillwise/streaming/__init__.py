"""Structured Streaming jobs that incrementally update tables as new records arrive."""
