"""Structured Streaming jobs: topic ingest, replay protection, previews, KPIs."""
