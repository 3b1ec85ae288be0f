"""Differences between two loads of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(before: DataFrame, after: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows (by ``columns``) whose number of copies differs, with ``change`` and ``copies``.

    Nulls equal nulls.  Both loads are counted in one aggregation, so no side is joined.
    """
    both = before.select(*columns, F.lit(-1).alias("n")).unionByName(after.select(*columns, F.lit(1).alias("n")))
    counted = both.groupBy(*columns).agg(F.sum("n").alias("n")).where("n <> 0")
    return counted.select(*columns, F.when(F.col("n") > 0, "added").otherwise("removed").alias("change"), F.abs("n").alias("copies"))
