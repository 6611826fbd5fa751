"""Table sources and sinks: Parquet tables, CSV scans and exports, JSON Lines exports."""

from sentiscope.sources.tables import read_table

__all__ = ["read_table"]
