"""Readers for stored tables and incoming files, and snapshot writers."""

from cinesift.sources.tables import SCHEMAS, conform, read_table, read_tables, table_path
from cinesift.sources.snapshots import read_snapshot, write_snapshot

__all__ = ["SCHEMAS", "conform", "read_table", "read_tables", "table_path", "read_snapshot", "write_snapshot"]
