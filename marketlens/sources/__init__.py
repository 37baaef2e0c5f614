"""Readers and writers for raw files and layer tables."""

from marketlens.sources.raw import SchemaMismatch, read_raw, read_raw_csv, verify_schema

__all__ = ["SchemaMismatch", "read_raw", "read_raw_csv", "verify_schema"]
