"""Nearest neighbours by cosine with a forest of sorted hash strings.

The rows are dealt to blocks, and each block gets a forest: per tree, every vector has a hash
string of 32 bits, one for each random plane, and the strings lie in a sorted array.  A query
descends each tree to the strings with the longest prefix in common with its own, then all
trees ascend together, a bit at a time, until the wanted share of the block has been met.
Exact cosines rank what was met.

Every block finds its best rows for every query, so a neighbour is missed only where no tree
of its own block met it, however many blocks there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BITS = 32
#: Rows of a block's forest, and queries that visit it together.
BLOCK_ROWS, BLOCK_QUERIES = 25_000, 10_000


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, trees: int = 24, share: float = 0.5, seed: int = 11) -> DataFrame:
    """``query_id, rank, vec_id, score``: up to ``k`` rows of ``vectors`` for each query.

    Both have ``vec_id`` (bigint) and ``embedding`` (array of numbers); other columns are
    ignored.  The score is the cosine in double precision; equal scores go to the smaller
    ``vec_id``.  A query never finds its own ``vec_id``.  Null and zero vectors, those with
    null or non-finite components and rows without an id take no part.  Repeated rows count once.
    If a table is empty, so is the result.

    ``share`` is the part of each block that a query meets at least; with 1, all of it.
    """
    vectors, queries = _usable(vectors), _usable(queries)
    n_rows, n_queries = vectors.count(), queries.count()
    row_blocks, query_blocks = 1 + n_rows // BLOCK_ROWS, 1 + n_queries // BLOCK_QUERIES
    every = F.sequence(F.lit(0), F.lit(query_blocks - 1))
    rows = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(row_blocks)).alias("row_block"), F.explode(every).alias("query_block"), "vec_id", "embedding")
    every = F.sequence(F.lit(0).cast("long"), F.lit(row_blocks - 1).cast("long"))
    asked = queries.select(F.explode(every).alias("row_block"), F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int").alias("query_block"), "vec_id", "embedding")

    def search(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        (ids, own), (query_ids, wanted) = _matrix(left), _matrix(right)
        if not len(ids) or not len(query_ids):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        forest = Forest(own, trees, seed)
        found = [_best(query_id, ids, forest.meet(q, share, k + 1), q, own, k) for query_id, q in zip(query_ids, wanted)]
        size = [len(f[0]) for f in found]
        return pa.Table.from_arrays(
            [pa.array(np.repeat(query_ids, size)), pa.array(np.concatenate([f[0] for f in found])), pa.array(np.concatenate([f[1] for f in found]))],
            names=["query_id", "vec_id", "score"],
        )

    met = rows.groupBy("row_block", "query_block").cogroup(asked.groupBy("row_block", "query_block")).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _usable(table: DataFrame) -> DataFrame:
    numbers = F.col("embedding").cast("array<double>")
    fine = F.forall(numbers, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))) & F.exists(numbers, lambda x: x != 0)
    return table.where(F.col("vec_id").isNotNull() & F.coalesce(fine, F.lit(False))).select("vec_id", numbers.alias("embedding")).dropDuplicates(["vec_id"])


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and unit vectors, in the order of the ids."""
    ids = table.column("vec_id").to_numpy()
    if not len(ids):
        return ids, np.empty((0, 0))
    own = table.column("embedding").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    own = own / np.abs(own).max(axis=1, keepdims=True)
    order = np.argsort(ids)
    return ids[order], (own / np.linalg.norm(own, axis=1, keepdims=True))[order]


def _best(query_id: int, ids: np.ndarray, met: np.ndarray, query: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    met = met[ids[met] != query_id]
    score = np.einsum("ij,j->i", own[met], query)
    if len(met) > k:
        near = np.flatnonzero(score >= np.partition(score, -k)[-k])
        met, score = met[near], score[near]
    order = np.lexsort((ids[met], -score))[:k]
    return ids[met[order]], score[order]


class Forest:
    """Sorted hash strings of unit vectors, one array for each tree."""

    def __init__(self, own: np.ndarray, trees: int, seed: int):
        rng = np.random.default_rng(seed)
        self._size = len(own)
        self._planes = rng.normal(size=(trees, own.shape[1], BITS))
        self._trees = []
        for planes in self._planes:
            strings = self._strings(own, planes)
            order = np.argsort(strings, kind="stable")
            self._trees.append((strings[order], order))

    @staticmethod
    def _strings(own: np.ndarray, planes: np.ndarray) -> np.ndarray:
        return np.packbits(own @ planes > 0, axis=1).view(">u4").ravel().astype(np.int64)

    def meet(self, query: np.ndarray, share: float, least: int) -> np.ndarray:
        """Rows whose strings share the longest prefixes with the query's, in any tree; ``least`` of them, if there are."""
        strings = [int(self._strings(query[None], planes)[0]) for planes in self._planes]
        met, count = np.zeros(self._size, bool), 0
        for free in range(BITS + 1):  # the last bits, which may differ
            for (own, order), string in zip(self._trees, strings):
                low = string >> free << free
                met[order[np.searchsorted(own, low) : np.searchsorted(own, low + (1 << free))]] = True
            count = np.count_nonzero(met)
            if count >= max(share * self._size, least):
                break
        return np.flatnonzero(met)
