"""Structured Streaming jobs: continuous ingest, engagement and history merges."""
