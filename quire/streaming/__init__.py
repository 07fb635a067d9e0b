"""Structured Streaming versions of the ingestion and publishing jobs."""
