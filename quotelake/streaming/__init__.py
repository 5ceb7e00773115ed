"""Structured Streaming jobs: continuous bronze ingest and continuously maintained bars and summaries."""
