"""Timestamps: the source's ``created_at`` text and the run stamps written to tables.

``created_at`` looks like ``Tue Sep 02 07:41:09 +0000 2025``.  Spark can format a
weekday name but not parse one, so the weekday is checked by shape and skipped.
Days are computed from epoch seconds, so they are UTC days whatever the
session time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

CREATED_AT_SHAPE = r"^[A-Za-z]{3} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$"
CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"

# Stamp layouts: request time written into each flat table, and load time of the lake.
REQUEST_STAMP = "%Y-%m-%d_%H-%M-%S"
LOAD_STAMP = "%Y_%m_%d-%H_%M_%S"


def parse_created_at(text: Column) -> Column:
    """``created_at`` text to a timestamp (offset applied); null if it does not fit."""
    return F.when(
        text.rlike(CREATED_AT_SHAPE),
        F.try_to_timestamp(F.substring(text, 5, 26), F.lit(CREATED_AT_FORMAT)),
    )


def epoch_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def created_day(text: Column) -> Column:
    """UTC day of ``created_at`` text."""
    return epoch_day(parse_created_at(text))


def _as_utc(run_ts) -> datetime:
    if isinstance(run_ts, str):
        run_ts = datetime.fromisoformat(run_ts)
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=timezone.utc)
    return run_ts.astimezone(timezone.utc)


def format_request_stamp(run_ts) -> str:
    """Request stamp of a run, e.g. ``2025-11-01_00-00-00``; naive times are UTC."""
    return _as_utc(run_ts).strftime(REQUEST_STAMP)


def format_load_stamp(run_ts) -> str:
    """Load stamp of a run, e.g. ``2025_11_01-00_00_00``; naive times are UTC."""
    return _as_utc(run_ts).strftime(LOAD_STAMP)
