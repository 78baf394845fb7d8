"""Structured Streaming jobs: continuous ingest and running statistics."""
