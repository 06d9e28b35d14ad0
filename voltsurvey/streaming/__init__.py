"""Structured Streaming ingestion of arriving questionnaires."""
