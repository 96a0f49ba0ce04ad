"""Structured Streaming jobs: feed ingestion and change-log replication."""
