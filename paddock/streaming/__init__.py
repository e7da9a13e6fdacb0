"""Incremental ingest of arriving page files."""

__all__ = []
