"""Batch jobs that read an input, apply operators and publish the result."""
