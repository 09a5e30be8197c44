"""Structured Streaming jobs that incrementally update counts, weights and rankings."""
