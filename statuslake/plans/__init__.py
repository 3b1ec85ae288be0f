"""End-to-end jobs that write lake tables: daily ingest, staging, archive upkeep."""
