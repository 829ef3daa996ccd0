"""Structured Streaming jobs: file-stream ingestion, streaming aggregation with late
data, and change-feed upserts, all resumable from their checkpoints."""
