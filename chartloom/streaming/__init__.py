"""Structured Streaming versions of the ingestion pipeline and reports."""
