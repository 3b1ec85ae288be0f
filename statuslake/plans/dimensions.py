"""Keyed tables of users and posts, kept current by merging what was newly observed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statuslake.operators import dimensions
from statuslake.plans.versions import current_version, read_version, write_version
from statuslake.schema import USER_COLUMNS
from statuslake.session import new_work_dir


def merge_users_by_day(spark: SparkSession, snapshots: DataFrame, table: str) -> DataFrame:
    """Merge each day's user snapshots into the users table stored at ``table``.

    Days are merged in date order, each into a version of its own, named by the day.  A run
    goes on after the last day merged.  That day and earlier ones change nothing when they
    come again, so old profiles never replace newer ones.
    """
    last = current_version(spark, table)
    if last:
        snapshots = snapshots.where(F.col("collect_date") > F.lit(last).cast("date"))
    # One folder a day, so that each merge reads its own day only.
    staged = new_work_dir(spark, "day-snapshots") + "/table"
    dimensions.day_snapshots(snapshots).select("collect_date", *USER_COLUMNS).write.partitionBy("collect_date").parquet(staged)
    users = read_version(spark, table, last) if last else dimensions.empty_users_dimension(spark)
    days = [r[0] for r in snapshots.select("collect_date").distinct().orderBy("collect_date").collect()]
    if days:
        staged_days = spark.read.parquet(staged)
    for day in days:
        today = staged_days.where(F.col("collect_date") == F.lit(day))
        users = write_version(dimensions.merge_user_day(users, today, day), table, day.isoformat())
    return users


def merge_posts_table(spark: SparkSession, observations: DataFrame, table: str, origin: str) -> DataFrame:
    """Merge observed post counters into the posts table stored at ``table``.

    ``observations`` has ``id, collect_date, rt, fav``.  Merging the same ones again changes
    nothing.  ``origin`` names where they come from.
    """
    updates = dimensions.latest_post_counters(observations)
    last = current_version(spark, table)
    if last is None:
        return write_version(updates.withColumn("origin", F.lit(origin)), table, f"{0:08d}")
    merged = dimensions.merge_posts(read_version(spark, table, last), updates, origin)
    return write_version(merged, table, f"{int(last) + 1:08d}")
