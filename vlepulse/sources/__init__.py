"""Readers and writers for the raw exports and the job outputs."""

from vlepulse.sources.tables import read_raw, read_catalog, write_table

__all__ = ["read_raw", "read_catalog", "write_table"]
