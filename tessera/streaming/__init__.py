"""Structured Streaming jobs: serving tile requests and ingesting files as they arrive."""
