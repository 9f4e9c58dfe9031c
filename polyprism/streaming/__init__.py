"""Incremental ingestion of uploads with Structured Streaming."""
