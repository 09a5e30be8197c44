"""Readers and writers for text files, tables, TSV outputs and persisted state."""
