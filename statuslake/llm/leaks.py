"""Finds passages of benchmark items in documents.

An item is compared with windows of a document that have as many five-word shingles as the item.
Windows and items get SimHash fingerprints, in which a shingle counts by its weight.  Eight
blocks of eight bits index the items of each length: of two fingerprints that differ in at most
23 bits, one block differs in at most two bits, so looking up each block with up to two changes
misses none of them.  The weighted similarity of the shingles then decides.

A window that shares no shingle with an item of its length has similarity zero, so no
fingerprint is made for it.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statuslake.llm.words import WordHashes

WORD = re.compile(r"\w+")
SHINGLE = 5
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)
#: Bits in which the fingerprints of an item and a window may differ.
RADIUS = 23
#: Pairs of a window and an item that are looked at together.
PAIRS = 2_000_000
#: Sums of weights in another order may differ by this share.
ROUNDING = 1e-9
#: Characters of items that one pass over the documents looks for.
PASS_CHARS = 30_000_000


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id, item_id, word, words, similarity``: the best window for each item found.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; other
    columns are ignored.  Words are runs of letters, digits and underscores, in lower case.
    ``word`` counts from 0.  A shingle weighs one over the number of items that hold it, and
    the similarity is the weight of what both have over the weight of what either has.  A
    document shorter than an item is compared as a whole.  Texts under five words, nulls
    included, have no shingle and match nothing.  Of items with equal text the one with the
    smallest id is named; repeated documents give repeated rows.

    A benchmark over ``PASS_CHARS`` characters is searched for in several passes, which weigh
    shingles alike.
    """
    items = benchmark.where("text is not null").groupBy("text").agg(F.min("item_id").alias("item_id"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + size // PASS_CHARS
    docs = docs.select("doc_id", "text")
    kinds = docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    weights = ShingleWeights(items)
    found = None
    for k in range(passes):
        some = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k)
        index = LeakIndex([(r.item_id, r.text) for r in some.collect()], weights, similarity)
        shared = docs.sparkSession.sparkContext.broadcast(index)
        part = docs.mapInArrow(_search(shared, kinds[1]), f"doc_id {kinds[0]}, item_id {kinds[1]}, word int, words int, similarity double")
        found = part if found is None else found.union(part)
    return found


def _search(shared, item_kind: str):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, hashes = shared.value, WordHashes()
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column("text")):
                for match in index.search(shingles(text.as_py(), hashes)):
                    rows.append(row)
                    found.append(match)
            if rows:
                columns = list(zip(*found))
                kinds = (pa.int64() if item_kind == "bigint" else None, pa.int32(), pa.int32(), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows)), *(pa.array(c, t) for c, t in zip(columns, kinds))],
                    names=["doc_id", "item_id", "word", "words", "similarity"],
                )

    return search


def shingles(text: str | None, hashes: WordHashes) -> np.ndarray:
    """A hash for each run of five words."""
    words = WORD.findall((text or "").lower())
    if len(words) < SHINGLE:
        return np.empty(0, np.uint64)
    own = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = len(own) - SHINGLE + 1
    mixed = sum((own[i : i + n] * FACTORS[i] for i in range(1, SHINGLE)), own[:n] * FACTORS[0])
    mixed ^= mixed >> np.uint64(32)
    mixed *= FACTORS[1]
    return mixed ^ (mixed >> np.uint64(29))


class ShingleWeights:
    """One over the number of items that hold a shingle; only those of several items are kept."""

    def __init__(self, items: DataFrame):
        def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hashes = WordHashes()
            for batch in batches:
                for text in batch.column("text"):
                    yield pa.RecordBatch.from_arrays([pa.array(np.unique(shingles(text.as_py(), hashes)).view(np.int64))], names=["shingle"])

        several = items.select("text").mapInArrow(distinct, "shingle long").groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").toArrow()
        keys = several.column("shingle").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        self._keys, self._weights = keys[order], 1 / several.column("n").to_numpy()[order]

    def of(self, text: np.ndarray) -> np.ndarray:
        if not len(self._keys):
            return np.ones(len(text))
        at = np.minimum(np.searchsorted(self._keys, text), len(self._keys) - 1)
        return np.where(self._keys[at] == text, self._weights[at], 1.0)


class LeakIndex:
    """The items of one pass, by the fingerprints of those with equal numbers of shingles."""

    def __init__(self, items: list[tuple[object, str]], weights: ShingleWeights, similarity: float):
        hashes = WordHashes()
        own = [(i, s) for i, t in sorted(items, key=lambda x: str(x[0])) if len(s := shingles(t, hashes))]
        self.ids, self.items = [i for i, _ in own], [s for _, s in own]
        self.weights, self.similarity = weights, similarity
        self.totals = [weights.of(item).sum() for item in self.items]
        self.sizes: dict[int, set[int]] = defaultdict(set)  # of the items that hold a shingle
        by_size = defaultdict(list)
        for k, item in enumerate(self.items):
            by_size[len(item)].append(k)
            for x in item.tolist():
                self.sizes[x].add(len(item))
        self.filter = np.zeros(1 << 24, bool)
        self.filter[np.array(list(self.sizes), np.uint64) >> np.uint64(40)] = True
        self.blocks = {n: Blocks(np.array(k), np.concatenate([fingerprints(self.items[i], weights.of(self.items[i]), n) for i in k])) for n, k in by_size.items()}

    def search(self, text: np.ndarray) -> list[tuple[object, int, int, float]]:
        """The best window of each item that reaches the similarity."""
        near = np.flatnonzero(self.filter[text >> np.uint64(40)])
        hits: dict[int, list[int]] = defaultdict(list)
        for at, shingle in zip(near.tolist(), text[near].tolist()):
            for size in self.sizes.get(shingle, ()):
                hits[size].append(at)
        if not hits:
            return []
        weight, best = self.weights.of(text), {}
        for size, own in hits.items():
            n, blocks = min(size, len(text)), self.blocks[size]
            step = max(1, PAIRS // max(len(blocks.items), 64))
            for first, last in _stretches(np.array(own), n, len(text)):
                for a in range(first, last + 1, step):
                    end = min(a + step - 1, last) + n
                    part, weights = text[a:end], weight[a:end]
                    for item, starts in blocks.near(fingerprints(part, weights, n)):
                        match = self._best(part, weights, item, n, starts)
                        if match and (item not in best or (match[0], -a - match[1]) > (best[item][0], -best[item][1])):
                            best[item] = match[0], a + match[1], n
        return [(self.ids[i], start, n + SHINGLE - 1, value) for i, (value, start, n) in sorted(best.items())]

    def _best(self, text: np.ndarray, weight: np.ndarray, item: int, n: int, starts: np.ndarray) -> tuple[float, int] | None:
        """Similarity and start of the best of some windows; running sums bound each of them."""
        own, total = self.items[item], self.totals[item]
        sums = np.cumsum([np.zeros(2), *np.stack([weight, weight * np.isin(text, own)], 1)], axis=0)
        whole, both = (sums[starts + n] - sums[starts]).T
        bound = both / (whole + total - both)
        able = np.flatnonzero(bound >= self.similarity * (1 - ROUNDING))
        best = None
        for k in able[np.argsort(-bound[able], kind="stable")].tolist():
            start = int(starts[k])
            if best and bound[k] < best[0] * (1 - ROUNDING):
                break
            if best and bound[k] <= best[0] * (1 + ROUNDING) and start > best[1]:
                continue
            value = self._similarity(text[start : start + n], own)
            if value >= self.similarity and (not best or (value, -start) > (best[0], -best[1])):
                best = value, start
        return best

    def _similarity(self, window: np.ndarray, item: np.ndarray) -> float:
        a, b = Counter(window.tolist()), Counter(item.tolist())

        def weigh(bag: Counter) -> float:
            return math.fsum(self.weights.of(np.array(list(bag.keys()), np.uint64)) * np.array(list(bag.values())))

        return weigh(a & b) / weigh(a | b)


def _stretches(hits: np.ndarray, n: int, size: int) -> list[tuple[int, int]]:
    """First and last start of the windows of length ``n`` that hold one of the ``hits``, which ascend."""
    low, high = np.maximum(hits - n + 1, 0), np.minimum(hits, size - n)
    apart = np.flatnonzero(low[1:] > high[:-1] + 1)
    return list(zip(low[np.append(0, apart + 1)].tolist(), high[np.append(apart, len(hits) - 1)].tolist()))


def fingerprints(text: np.ndarray, weight: np.ndarray, size: int) -> np.ndarray:
    """SimHash of every run of ``size`` shingles: a bit is set if shingles of over half the weight have it."""
    bits = np.unpackbits(text.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    total = np.zeros((len(text) + 1, 65))
    np.cumsum(np.column_stack([bits * weight[:, None], weight]), axis=0, out=total[1:])
    own = total[size:] - total[:-size]
    return np.packbits(2 * own[:, :64] > own[:, 64:] * (1 + ROUNDING), axis=1, bitorder="little").view("<u8").ravel()


class Blocks:
    """Fingerprints of items, listed by the value of each block and by all values up to two bits away."""

    CHANGES = np.array([a | b for i, a in enumerate([0, *(1 << k for k in range(8))]) for b in [0, *(1 << k for k in range(8))][i + (i > 0) :]], np.uint8)

    def __init__(self, items: np.ndarray, marks: np.ndarray):
        self.items, self.marks = items, marks
        self._lists = []
        for block in marks.view(np.uint8).reshape(-1, 8).T:
            values = (block[:, None] ^ self.CHANGES).ravel()
            order = np.argsort(values, kind="stable")
            self._lists.append((np.searchsorted(values[order], np.arange(257)), order // len(self.CHANGES)))

    def near(self, marks: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """Each item with the places in ``marks`` that differ from it in at most ``RADIUS`` bits."""
        pairs = []
        for block, (start, own) in zip(marks.view(np.uint8).reshape(-1, 8).T, self._lists):
            low, size = start[block], start[block.astype(int) + 1] - start[block]
            at = np.repeat(np.arange(len(marks)), size)
            k = own[np.repeat(low - np.cumsum(size) + size, size) + np.arange(len(at))]
            close = np.bitwise_count(marks[at] ^ self.marks[k]) <= RADIUS
            pairs.append(k[close] * len(marks) + at[close])
        item, at = np.divmod(np.unique(np.concatenate(pairs)), len(marks))
        parts = np.flatnonzero(np.diff(item)) + 1
        return [(int(self.items[k[0]]), a) for k, a in zip(np.split(item, parts), np.split(at, parts)) if len(k)]
