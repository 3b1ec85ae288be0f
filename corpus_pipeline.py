"""Turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, root)``, where ``docs`` is what the stage before it kept and
``root`` holds the tables ``documents``, ``labels`` and ``benchmark``.  Its result is written
as Parquet and read again as the next stage's ``docs``.  All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statuslake.llm import disclosure, leaks, near_copies, packing, toxicity
from statuslake.llm.tokens import tokenizer_file
from statuslake.session import stored
from statuslake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that a model of the labelled ones finds harmless."""
    model = toxicity.train_toxicity(docs, read_table(spark, root, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < 0.5)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs``, stored with a number of its own for each row, as ids may repeat or be null."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of near copies: one with the smallest id, nulls last."""
    rows = with_row_keys(docs)
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    copies = near_copies.group_near_copies(rows.select(key.alias("doc_id"), "text")).where("doc_id <> component_id").select("doc_id._row")
    return rows.join(copies, "_row", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that hold no passage of a benchmark item."""
    rows = with_row_keys(docs)
    found = leaks.find_leaks(rows.select(F.col("_row").alias("doc_id"), "text"), read_table(spark, root, "benchmark"))
    return rows.join(found.select(F.col("doc_id").alias("_row")), "_row", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask personal data and the words that reveal it; ``n_chars`` follows the new text."""
    clean = disclosure.sanitize(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Lay the texts into sequences of at most 2048 ids."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root), "corpus")
    return docs
