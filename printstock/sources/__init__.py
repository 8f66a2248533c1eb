"""Readers, ingestion and keyed upserts."""

from printstock.sources.tables import Tables, read_table

__all__ = ["Tables", "read_table"]
