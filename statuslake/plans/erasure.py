"""Erases accounts from the lake, as a privacy request demands."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statuslake.plans.daily import lake_schema, read_lake_table
from statuslake.plans.lake import write_day, write_lake
from statuslake.session import stored

#: Which column of each table names the account.
ACCOUNT = {"posts": "user_id", "users": "id", "retweets": "retweet_user_id"}


def erase_accounts(spark: SparkSession, lake: str, accounts: list[str]) -> DataFrame:
    """Remove every row of ``accounts``; returns ``table_name, collect_date, removed, kept``.

    Only days that hold such rows are written anew, from a copy of what stays.  A run that
    was cut off can be repeated.
    """
    reports = []
    for name, column in ACCOUNT.items():
        table = read_lake_table(spark, lake, name)
        named = F.coalesce(F.col(column).isin(accounts), F.lit(False))
        report = stored(table.groupBy("collect_date").agg(F.count_if(named).alias("removed"), F.count_if(~named).alias("kept")), f"erased-{name}")
        touched = report.where("removed > 0").collect()
        if touched:
            rest = table.where(F.col("collect_date").isin([r.collect_date for r in touched]) & ~named)
            write_lake(stored(rest, f"kept-{name}").repartition("collect_date"), f"{lake}/{name}")
        for r in touched:
            if not r.kept:
                write_day(spark.createDataFrame([], lake_schema(name)), f"{lake}/{name}", r.collect_date.isoformat())
        spark.catalog.refreshByPath(f"{lake}/{name}")
        reports.append(report.select(F.lit(name).alias("table_name"), "collect_date", "removed", "kept"))
    return functools.reduce(DataFrame.union, reports)
