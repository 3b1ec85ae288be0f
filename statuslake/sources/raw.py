"""Landed raw status text: the collector's day files and our raw archive.

The collector appends one JSON object per line to
``.../output_json_tweets_<yyyy-MM-dd>.txt`` (or ``output_json_error_<day>.txt``
after a failed fetch).  Our raw archive keeps lines byte for byte under
``<root>/collect_date=<day>/`` as text, so keys outside the declared schema
survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_DATE = r"output_json_(?:tweets|error)_(\d{4}-\d{2}-\d{2})"


def read_landed_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the normal day files below the folder ``path`` as ``(file_name, collect_date, line)``.

    ``file_name`` is relative to ``path``, and the day comes from it.  Lines end at LF, CR or
    CR LF; Spark splits large files across tasks.
    """
    reader = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "output_json_tweets_*.txt")
    below = path.split(":", 1)[-1].strip("/") + "/"
    rows = reader.text(path).select(F.substring_index("_metadata.file_path", below, -1).alias("file_name"), F.col("value").alias("line"))
    return rows.select("file_name", F.to_date(F.regexp_extract("file_name", FILE_DATE, 1)).alias("collect_date"), "line")


def write_raw_lines(lines: DataFrame, root: str, mode: str = "append") -> None:
    """Append raw lines, unchanged, under ``<root>/collect_date=<day>/``."""
    (lines.select("line", "collect_date")
     .write.mode(mode)
     .option("lineSep", "\n")
     .partitionBy("collect_date")
     .text(root))


def read_day(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Read the raw archive (all days, or one day with partition pruning)."""
    df = spark.read.option("lineSep", "\n").text(root).withColumnRenamed("value", "line")
    # an archive without lines has no folder that gives the day
    df = df.withColumn("collect_date", (F.col("collect_date") if "collect_date" in df.columns else F.lit(None)).cast("date"))
    if day is not None:
        df = df.where(F.col("collect_date") == F.lit(day).cast("date"))
    return df
