"""Distinct counts over spans of days from one small stored sketch per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Two to this power are a sketch's registers; 14 keep the standard error below 1 %.
REGISTERS = 14


def actor_sketches(statuses: DataFrame) -> DataFrame:
    """``collect_date, actors``: a HyperLogLog sketch of each day's acting accounts."""
    return statuses.groupBy("collect_date").agg(F.hll_sketch_agg("user.id_str", REGISTERS).alias("actors"))


def span_distinct_actors(sketches: DataFrame) -> DataFrame:
    """``first_day, last_day, actors`` for every pair of the days that have a sketch.

    For each first day the sketches of the following days are merged one after another, so
    every span costs one merge however long it is.
    """
    days = sketches.withColumn("all", F.collect_set("collect_date").over(Window.partitionBy()))
    spans = days.select(F.explode(F.filter("all", lambda d: d <= F.col("collect_date"))).alias("first_day"), F.col("collect_date").alias("last_day"), "actors")
    until = Window.partitionBy("first_day").orderBy("last_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return spans.select("first_day", "last_day", F.hll_sketch_estimate(F.hll_union_agg("actors").over(until)).alias("actors"))
