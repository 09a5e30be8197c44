"""Models fitted on the weighted term-document matrix."""
