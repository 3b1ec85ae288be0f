"""Loads from text files, reloads of a day, differences between loads, and erasure."""

import datetime as dt
import os
from statuslake.operators.changes import changed_rows
from statuslake.plans import erasure

DAY = dt.date(2025, 10, 20)
RUN, LATER = "2025-11-01 00:00:00", "2025-11-02 00:00:00"


def _lines(spark, rows):
    """Made-up lines of normal day files: collect day and text."""
    rows = [(i, f"raw/a/output_json_tweets_{day}.txt", day, text) for i, (day, text) in enumerate(rows)]
    return spark.createDataFrame(rows, "line_id long, file_name string, collect_date date, line string")


def test_changed_rows_count_copies(spark):
    make = lambda rows: spark.createDataFrame(rows, "a string, b int, stamp string")
    before = make([("x", 1, "s"), ("x", 1, "s"), (None, None, "s"), ("gone", 2, "s")])
    after = make([("x", 1, "t"), (None, None, "t"), (None, None, "t"), ("new", 3, "t")])
    got = {tuple(r) for r in changed_rows(before, after, ["a", "b"]).collect()}
    assert got == {("x", 1, "removed", 1), (None, None, "added", 1), ("gone", 2, "removed", 1), ("new", 3, "added", 1)}
    assert changed_rows(before, before, ["a", "b"]).count() == 0
