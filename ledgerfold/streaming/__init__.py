"""Structured Streaming jobs that incrementally update stored tables as billing data arrives."""
