"""Incremental ingest and live reports with Structured Streaming."""
