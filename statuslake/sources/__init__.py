"""Readers and writers: Parquet tables, landed raw text, staged CSV and run logs."""
from statuslake.sources.raw import read_day, read_landed_text, write_raw_lines
from statuslake.sources.tables import read_table

__all__ = ["read_day", "read_landed_text", "read_table", "write_raw_lines"]
