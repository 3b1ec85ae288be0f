"""Ranks documents for texts by the terms they share, from an index in blocks.

A block holds some documents and, for each of their terms, where it stands and how often.  What
a term adds to a document's score is its impact, and each block knows the greatest impact of
every term that is asked for.  It also holds, for pairs of terms that several queries have, the
documents with both, and the greatest impact of the two together in one document.

A search keeps a threshold: the score of the last document that would still be listed.  Terms
whose impacts can't reach it together are left for later.  Greatest impacts of single terms
rarely meet in one document, so the bound takes a pair's own maximum wherever it is lower.
Documents that hold none of the other terms are skipped, and the rest are given up as soon as
the terms still to come can't lift them over the threshold.  Nothing that belongs in the list
is lost.

The first thresholds come from a search of about the square root of all blocks, so that the
blocks send on few documents that others beat.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from statuslake.session import stored

#: Terms of the documents that make a block.
BLOCK_TERMS = 400_000
#: Blocks in a file, and so in a task's memory, however long the table is.
FILE_BLOCKS = 8
#: Characters of queries that one pass over the index looks for.
PASS_CHARS = 5_000_000
#: Pairs of terms with a list of their own; others are bound by their single terms.
PAIRS = 2_000

#: ASCII letters in lower case, digits and all bytes of other characters; the rest parts terms.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters; only A to Z are lower-cased."""
    return (text or b"").translate(_TERM_BYTES).split()


def index_documents(docs: DataFrame) -> DataFrame:
    """Blocks of ``docs`` (``doc_id``, ``text``), stored for any number of searches.

    ``terms`` are in order; ``ends`` says where the places of each end in ``places``, which are
    numbers of documents in the block, and in ``times``.  Documents without a term are left out.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            own_kind = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text").cast(pa.binary())):
                if own := terms(text.as_py()):
                    ids.append(doc_id.as_py())
                    texts.append(own)
                    size += len(own)
                if size >= BLOCK_TERMS:
                    yield _block(block, pa.array(ids, own_kind), texts)
                    block, ids, texts, size = block + 1, [], [], 0
        if ids:
            yield _block(block, pa.array(ids, own_kind), texts)

    fields = f"block long, doc_ids array<{kind}>, sizes array<int>, terms array<string>, ends array<int>, places array<int>, times array<int>"
    return stored(docs.select("doc_id", "text").mapInArrow(build, fields), "terms", FILE_BLOCKS)


def _block(block: int, ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
    numbers = defaultdict()
    numbers.default_factory = numbers.__len__
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    own = np.concatenate([np.fromiter(map(numbers.__getitem__, t), np.int64, len(t)) for t in texts])
    keys, times = np.unique(own * len(texts) + np.repeat(np.arange(len(texts)), sizes), return_counts=True)
    ends = np.searchsorted(keys, np.arange(1, len(numbers) + 1) * len(texts))
    columns = {
        "block": pa.array([block]),
        "doc_ids": _listed(ids),
        "sizes": _listed(pa.array(sizes, pa.int32())),
        "terms": _listed(pa.array(list(numbers), pa.binary()).cast(pa.string())),
        "ends": _listed(pa.array(ends, pa.int32())),
        "places": _listed(pa.array(keys % len(texts), pa.int32())),
        "times": _listed(pa.array(times, pa.int32())),
    }
    return pa.RecordBatch.from_pydict(columns)


def _listed(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


@dataclass
class Queries:
    """Some queries: their terms with weights, by number, and the pairs that several have."""

    ids: list
    terms: list[np.ndarray]
    names: dict[str, int]
    weights: np.ndarray
    pairs: np.ndarray
    documents: int
    length: int


def rank_documents(index: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for each row of ``queries``.

    ``index`` comes from :func:`index_documents`; ``queries`` has ``item_id`` and ``text``.
    With N documents, L terms in all, and a term that ``df`` documents hold, the term weighs
    ``floor(1000 ln((2N+2) / (2df+1)))``.  A document of ``n`` terms that holds it ``tf`` times
    gets that weight times ``10**9 tf div (1000 tf + 20 m)``, where ``m`` is
    ``50 + 50 n N div L``.  Only scores above 0 are listed; of equal ones the smaller ``doc_id``
    comes first.

    A null or empty query finds nothing, and neither does any query in an empty index.
    Repeated documents are listed as often as they occur; queries of one ``item_id`` must not
    repeat.  Many queries are searched for in several passes.
    """
    counts = index.agg(F.sum(F.size("doc_ids")), F.sum(F.expr("aggregate(sizes, 0L, (a, x) -> a + x)")), F.count("*")).first()
    size = queries.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + size // PASS_CHARS
    found = None
    for turn in range(passes):
        some = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == turn).where("text is not null")
        part = _rank(index, _read(index, some, *counts[:2]), k, counts[2], queries.schema["item_id"].dataType.simpleString())
        found = part if found is None else found.union(part)
    return found


def _read(index: DataFrame, queries: DataFrame, documents: int | None, length: int | None) -> Queries:
    rows = [(r.item_id, sorted(set(terms(r.text.encode())))) for r in queries.select("item_id", "text").collect()]
    names = {name.decode(): i for i, name in enumerate(sorted({t for _, own in rows for t in own}))}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(names), np.int64)
        for batch in batches:
            for own, ends in zip(batch.column("terms"), batch.column("ends")):
                size = np.diff(ends.values.to_numpy(), prepend=0)
                asked, at = _asked(own.values, names)
                total[asked] += size[at]
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["term", "n"])

    holding = np.zeros(len(names), np.int64)
    for r in index.select("terms", "ends").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        holding[r.term] = r.n
    documents = documents or 0
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) if n else 0 for n in holding.tolist()], np.int64)
    own = [np.array([i for t in ts if weights[i := names[t.decode()]] > 0], np.int64) for _, ts in rows]
    # a list serves every query that has both terms
    shared = Counter()
    frequent = set(np.argsort(-holding, kind="stable")[:200].tolist())
    for some in own:
        shared.update(combinations([t for t in some.tolist() if t in frequent], 2))
    pairs = sorted((p for p, n in shared.items() if n > 1), key=lambda p: (-shared[p], p))[:PAIRS]
    return Queries([i for i, _ in rows], own, names, weights, np.array(pairs, np.int64).reshape(-1, 2), documents, length or 1)


def _asked(own: pa.Array, names: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the asked terms that a block has, and their places in it."""
    found = [(names[t], i) for i, t in enumerate(own.to_pylist()) if t in names]
    both = np.array(found, np.int64).reshape(-1, 2)
    return both[:, 0], both[:, 1]


def _rank(index: DataFrame, queries: Queries, k: int, blocks: int, kind: str) -> DataFrame:
    doc_kind = index.schema["doc_ids"].dataType.elementType.simpleString()
    spark = index.sparkSession
    prepared = stored(index.mapInArrow(_prepare(spark.sparkContext.broadcast(queries)), PREPARED.format(doc_kind)), "impacts", FILE_BLOCKS)
    light = spark.sparkContext.broadcast((queries.terms, queries.pairs))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")

    def search(part: DataFrame, least: np.ndarray) -> DataFrame:
        rows = part.mapInArrow(_search(light, spark.sparkContext.broadcast(least), k), f"query int, doc_id {doc_kind}, score long")
        return rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    least = np.ones(len(queries.ids), np.int64)
    some = prepared.where(F.pmod(F.xxhash64("block"), F.lit(math.isqrt(blocks) + 1)) == 0)
    for r in search(some, least).where(F.col("rank") == k).select("query", "score").collect():
        least[r.query] = r.score
    items = spark.createDataFrame(list(enumerate(queries.ids)), f"query int, item_id {kind}")
    return search(prepared, least).join(F.broadcast(items), "query").select("item_id", "rank", "doc_id", "score")


PREPARED = (
    "block long, doc_ids array<{}>, terms array<int>, ends array<int>, places array<int>, impacts array<bigint>,"
    " pairs array<int>, pair_ends array<int>, pair_places array<int>, pair_most array<bigint>"
)


def _prepare(shared):
    """Impacts of the asked terms in each block, and the lists of its pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries: Queries = shared.value
        for batch in batches:
            for row in range(batch.num_rows):
                part = {name: batch.column(name)[row].values for name in ("doc_ids", "sizes", "terms", "ends", "places", "times")}
                sizes, ends, places, times = (part[c].to_numpy().astype(np.int64) for c in ("sizes", "ends", "places", "times"))
                asked, at = _asked(part["terms"], queries.names)
                size = np.diff(ends, prepend=0)[at]
                own = np.repeat(ends[at] - np.cumsum(size), size) + np.arange(size.sum())
                m = 50 + 50 * sizes * queries.documents // queries.length
                places, times = places[own], times[own]
                impacts = np.repeat(queries.weights[asked], size) * (10**9 * times // (1000 * times + 20 * m[places]))
                ends = np.cumsum(size)
                lists = {t: (places[e - n : e], impacts[e - n : e]) for t, e, n in zip(asked.tolist(), ends.tolist(), size.tolist())}
                pairs, both, most = [], [], []
                for i, (a, b) in enumerate(queries.pairs.tolist()):
                    if a in lists and b in lists:
                        met, x, y = np.intersect1d(lists[a][0], lists[b][0], assume_unique=True, return_indices=True)
                        pairs.append(i)
                        both.append(met)
                        most.append(int((lists[a][1][x] + lists[b][1][y]).max(initial=0)))
                columns = {
                    "block": batch.column("block").slice(row, 1),
                    "doc_ids": _listed(part["doc_ids"]),
                    "terms": _listed(pa.array(asked, pa.int32())),
                    "ends": _listed(pa.array(ends, pa.int32())),
                    "places": _listed(pa.array(places, pa.int32())),
                    "impacts": _listed(pa.array(impacts)),
                    "pairs": _listed(pa.array(pairs, pa.int32())),
                    "pair_ends": _listed(pa.array(np.cumsum([len(x) for x in both]), pa.int32())),
                    "pair_places": _listed(pa.array(np.concatenate([np.empty(0, np.int64), *both]), pa.int32())),
                    "pair_most": _listed(pa.array(most, pa.int64())),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return run


def _search(shared, thresholds, k: int):
    """The documents of a task's blocks that may be among the best of each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (queries, pairs), least = shared.value, thresholds.value.copy()
        numbers = {(a, b): i for i, (a, b) in enumerate(pairs.tolist())}
        own_pairs = [[(a, b, numbers[a, b]) for a, b in combinations(q.tolist(), 2) if (a, b) in numbers] for q in queries]
        for batch in batches:
            for row in range(batch.num_rows):
                block = SearchBlock({name: batch.column(name)[row].values for name in batch.schema.names if name != "block"})
                found = []
                for i, query in enumerate(queries):
                    places, scores = block.best(query, own_pairs[i], int(least[i]), k)
                    if len(places) >= k:
                        least[i] = max(least[i], scores.min())
                    found.append((np.full(len(places), i), places, scores))
                query, places, scores = (np.concatenate([f[c] for f in found]) if found else np.empty(0, np.int64) for c in range(3))
                yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), block.doc_ids.take(pa.array(places)), pa.array(scores, pa.int64())], names=["query", "doc_id", "score"])

    return run


class SearchBlock:
    """A block with the impacts of the asked terms."""

    def __init__(self, part: dict[str, pa.Array]):
        self.doc_ids = part["doc_ids"]
        places, impacts = part["places"].to_numpy(), part["impacts"].to_numpy()
        ends = part["ends"].to_numpy().tolist()
        self.lists = {t: (places[a:b], impacts[a:b]) for t, a, b in zip(part["terms"].to_pylist(), [0, *ends], ends)}
        self.most = {t: int(own.max()) for t, (_, own) in self.lists.items()}
        self.together = dict(zip(part["pairs"].to_pylist(), part["pair_most"].to_pylist()))
        self._score = np.zeros(len(self.doc_ids), np.int64)

    def best(self, query: np.ndarray, pairs: list[tuple[int, int, int]], least: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of up to ``k`` documents, and those that equal the last, from ``least`` on."""
        own = sorted((t for t in query.tolist() if t in self.lists), key=lambda t: self.most[t])
        bounds = self.bounds(own, pairs)
        later = 0  # so many terms can't reach the threshold together
        while later < len(own) and bounds[later + 1] < least:
            later += 1
        score = self._score
        score[:] = 0
        for t in own[later:]:
            places, impacts = self.lists[t]
            score[places] += impacts
        met = np.flatnonzero(score)
        for left in range(later, 0, -1):
            met = met[score[met] + bounds[left] >= least]
            if not len(met):
                break
            places, impacts = self.lists[own[left - 1]]
            if len(places) > 8 * len(met):
                at = np.minimum(np.searchsorted(places, met), len(places) - 1)
                score[met] += np.where(places[at] == met, impacts[at], 0)
            else:
                score[places] += impacts
        scores = score[met]
        fine = scores >= max(least, 1)
        met, scores = met[fine], scores[fine]
        if len(met) > k:
            last = np.partition(scores, -k)[-k]
            met, scores = met[scores >= last], scores[scores >= last]
        return met, scores

    def bounds(self, own: list[int], pairs: list[tuple[int, int, int]]) -> list[int]:
        """The most that the first 0, 1, 2, ... terms can add to one document."""
        saved = []
        for a, b, i in pairs:
            if i in self.together:
                # one of them may stand alone
                joint = max(self.together[i], self.most[a], self.most[b])
                saved.append((self.most[a] + self.most[b] - joint, a, b))
        place = {t: i for i, t in enumerate(own)}
        less, used = [0] * (len(own) + 1), set()
        for gain, a, b in sorted(saved, reverse=True):
            if gain and a not in used and b not in used:
                used |= {a, b}
                less[max(place[a], place[b]) + 1] += gain
        return [0, *np.cumsum([self.most[t] - s for t, s in zip(own, less[1:])]).tolist()]
