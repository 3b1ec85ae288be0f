"""Near-duplicate texts by MinHash locality-sensitive hashing.

A text's shingles are its sets of three consecutive white-space words, lower
cased (a text under three words uses its word set).  Similarity is the Jaccard
index of shingle sets.  Each distinct shingle set gets ``bands * rows``
MinHash values computed with Spark's 64-bit xxhash, inside higher-order
functions (no Python).  Sets that agree on every value of at least one band
become candidates; candidates are verified with the exact Jaccard index, so
every reported similarity is exact and recall at threshold ``t`` is
``1 - (1 - t^rows)^bands``.

Identical shingle sets are collapsed first, so a text posted many times is
hashed and banded once; the pairs among its copies are produced from the
group of ids sharing that set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statuslake.operators.keys import id_number
from statuslake.session import stored


def words(text: Column) -> Column:
    """Lower-cased white-space separated words of a text."""
    return F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")


def shingles(words: Column, k: int = 3) -> Column:
    """Distinct k-word shingles of a word array (a column reference: it is read
    once per position inside the lambda)."""
    n = F.size(words)
    grams = F.transform(F.sequence(F.lit(0), n - k), lambda i: F.array_join(F.slice(words, i + 1, k), " "))
    return F.array_sort(F.array_distinct(F.when(n >= k, grams).otherwise(words)))


def minhash(hashes: Column, num: int) -> Column:
    """``num`` MinHash values of a non-empty set given as 64-bit element hashes
    (a column reference); value ``i`` re-hashes every element with seed ``i``."""
    return F.transform(F.sequence(F.lit(0), F.lit(num - 1)),
                       lambda i: F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, i))))


def jaccard(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def pairs_within(rows: DataFrame, keys: list[str], item: str, block: int = 1000) -> DataFrame:
    """``keys, x, y``: every item beside every item with equal ``keys``, itself included.

    A group is cut into parts of about ``block`` items by a hash, and each part meets the
    whole group in a join key of its own, so a group of any size is spread over tasks.
    Groups of one are left out.
    """
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    sized = rows.join(sizes, keys).withColumn("parts", F.ceil(F.col("n") / block))
    x = sized.select(*keys, F.col(item).alias("x"), F.pmod(F.xxhash64(item), F.col("parts")).alias("part"))
    y = sized.select(*keys, F.col(item).alias("y"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    return x.join(y, [*keys, "part"]).drop("part")


def near_duplicates(docs: DataFrame, threshold: float = 0.8, bands: int = 16, rows: int = 4,
                    k: int = 3) -> DataFrame:
    """Pairs ``(id_a, id_b, similarity)`` of different docs with similarity >= threshold.

    ``docs`` has ``id``, no two alike, and ``text``; ``id_a < id_b`` as numbers.
    """
    tokens = docs.select("id", words(F.col("text")).alias("words"))
    sets = tokens.select("id", shingles(F.col("words"), k).alias("sh")).where(F.size("sh") > 0)
    # Sets and signatures are used by several branches below: each is computed and written once.
    sets = stored(sets.withColumn("set_key", F.md5(F.array_join("sh", "\n"))), "shingle-sets")
    hashed = (sets.groupBy("set_key").agg(F.first("sh").alias("sh"))
              .select("set_key", "sh", F.transform("sh", lambda x: F.xxhash64(x)).alias("hs")))
    sig = stored(hashed.select("set_key", "sh", minhash(F.col("hs"), bands * rows).alias("mh")), "signatures")
    banded = sig.select("set_key", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.xxhash64(F.slice(F.col("mh"), b * rows + 1, rows)))).alias("band", "bucket"))
    candidates = pairs_within(banded, ["band", "bucket"], "set_key").where("x < y").select(F.col("x").alias("ka"), F.col("y").alias("kb")).distinct()
    sh = sig.select("set_key", "sh")
    scored = (candidates.join(sh.withColumnRenamed("set_key", "ka").withColumnRenamed("sh", "sa"), "ka")
              .join(sh.withColumnRenamed("set_key", "kb").withColumnRenamed("sh", "sb"), "kb")
              .select("ka", "kb", jaccard(F.col("sa"), F.col("sb")).alias("similarity"))
              .where(F.col("similarity") >= threshold))
    members = sets.select("set_key", "id")
    across = (scored.join(members.withColumnRenamed("set_key", "ka").withColumnRenamed("id", "x"), "ka")
              .join(members.withColumnRenamed("set_key", "kb").withColumnRenamed("id", "y"), "kb")
              .select("x", "y", "similarity"))
    within = (pairs_within(members, ["set_key"], "id").where(id_number(F.col("x")) < id_number(F.col("y")))
              .select("x", "y", F.lit(1.0).alias("similarity")))
    # Two ids have one set each, so a pair comes once.
    pairs = across.unionByName(within)
    ordered = id_number(F.col("x")) < id_number(F.col("y"))
    return pairs.select(F.when(ordered, F.col("x")).otherwise(F.col("y")).alias("id_a"),
                        F.when(ordered, F.col("y")).otherwise(F.col("x")).alias("id_b"), "similarity")
