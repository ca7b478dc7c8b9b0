"""Streaming jobs: incremental daily ingest and the correction feed."""
