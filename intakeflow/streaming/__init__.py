"""Streaming jobs: incremental ingest and the jobs that follow raw or event streams."""
