"""Structured Streaming jobs: incremental upserts of keyed silver tables."""

from marketlens.streaming.upsert import KeyedUpsert

__all__ = ["KeyedUpsert"]
