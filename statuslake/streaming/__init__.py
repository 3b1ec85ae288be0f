"""Structured Streaming jobs over landed raw lines.

Sources are file streams over landed line files (Parquet with the
``status_lines`` columns): each file is read once, progress lives in the
checkpoint folder, and a restart resumes where the last committed batch
stopped.  Sinks are idempotent per batch id, so a batch replayed after a
failure replaces its own output instead of adding to it.
"""
