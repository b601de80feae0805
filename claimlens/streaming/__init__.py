"""Structured Streaming jobs: incremental merges and append streams over landing tables."""
