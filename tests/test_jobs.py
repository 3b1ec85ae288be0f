"""Lake jobs: laws of the daily load, lossless round trips and stream-equals-batch."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import rows_of
from conftest import sf_dir
from statuslake.functions.json import status_json
from statuslake.queries import archive
from statuslake.schema import STATUS, STATUS_COLUMNS


def _lines(spark, size="sf0.01"):
    return spark.read.parquet(f"{sf_dir(size)}/status_lines.parquet")


def test_status_json_round_trip(spark):
    statuses = archive.statuses(spark, sf_dir("odd"))
    js = statuses.select(status_json(F.struct(*[F.col(c) for c in STATUS_COLUMNS])).alias("j"),
                         *[F.col(c) for c in STATUS_COLUMNS])
    assert js.where(F.col("j").contains("\n")).count() == 0
    back = js.select(F.from_json("j", STATUS).alias("s")).select("s.*")
    assert rows_of([tuple(r) for r in back.collect()]) == rows_of(
        [tuple(r) for r in statuses.select(*STATUS_COLUMNS).collect()])


def _landing(spark, tmp_dir, parts=4):
    """Split the landed lines into files by landing time, as they would arrive."""
    table = pq.read_table(f"{sf_dir('sf0.01')}/status_lines.parquet").sort_by([("landed_at", "ascending"),
                                                                                ("line_id", "ascending")])
    folder = f"{tmp_dir}/landing"
    os.makedirs(folder)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i:03d}.parquet")
    return folder
