"""Structured Streaming jobs that incrementally update tables as claims and scores arrive."""
