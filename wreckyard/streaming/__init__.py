"""Continuous ingest with Structured Streaming."""

__all__ = []
