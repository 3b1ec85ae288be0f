"""An archive stored for lookups by id.

Rows are sorted by id over all files, and each row group has a Bloom filter of its ids.  A
lookup compares ids with both, and reads only the row groups that may hold one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statuslake.operators.keys import id_key, join_small

KEY = "_key"
#: Up to so many ids are compared with the filters of the files; more are joined.
FEW = 512


def write_lookup(statuses: DataFrame, path: str, group_bytes: int = 16 << 20, ids_per_group: int = 50_000) -> None:
    """Write ``statuses`` for :func:`look_up`; smaller row groups skip more and list more."""
    rows = statuses.withColumn(KEY, id_key(F.col("id_str"))).repartitionByRange(KEY).sortWithinPartitions(KEY)
    filters = {f"parquet.bloom.filter.enabled#{KEY}": "true", f"parquet.bloom.filter.expected.ndv#{KEY}": str(ids_per_group)}
    rows.write.mode("overwrite").options(**filters, **{"parquet.block.size": str(group_bytes)}).parquet(path)


def look_up(spark: SparkSession, path: str, ids: DataFrame) -> DataFrame:
    """All stored rows whose id is among ``ids`` (``id_str``), compared as numbers."""
    wanted = ids.select(id_key(F.col("id_str")).alias(KEY)).where(F.col(KEY).isNotNull()).distinct()
    few = [r[0] for r in wanted.limit(FEW + 1).collect()]
    table = spark.read.parquet(path)
    found = table.where(_any_of(few)) if len(few) <= FEW else join_small(table, wanted, KEY, "left_semi")
    return found.drop(KEY)


def _any_of(keys: list[str]) -> Column:
    """Each id as a condition of its own: a long list would reach the files as a range only."""
    terms = [F.col(KEY) == k for k in keys] or [F.lit(False)]
    while len(terms) > 1:  # pairs, so that the expression stays flat
        terms = [reduce(Column.__or__, terms[i : i + 2]) for i in range(0, len(terms), 2)]
    return terms[0]
