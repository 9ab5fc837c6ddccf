"""Structured Streaming versions of ingest, dedup and running aggregates."""

from clicklake.streaming import queries

__all__ = ["queries"]
