"""Readers and writers for flight extracts, reference files and summaries."""
