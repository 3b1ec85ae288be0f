"""Finds stretches of text that repeat a passage over and over.

A run is a stretch of words that repeats with a smallest period, as long as it goes.  Texts are
read word by word, and each level ``k`` sets up a catcher whenever another ``2**k`` words are
complete.  It holds the last ``2**(k+1)`` words, and the stretch that each later word completes
is compared with the one catcher that is as far back as the periods of the level.  Where they
agree, the words between make a square: a passage and its repetition.  Squares of one period
from neighbouring catchers merge into a run, whose ends are then compared word by word.

A run of four periods spans at least one catcher and its match, so none is missed.  Comparing
takes a hash for each word and level; numpy does so for many texts at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least so many words, and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Words of the texts that are searched together.
BLOCK_WORDS = 200_000
RUN = "struct<start:bigint,length:bigint,period:bigint>"
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def find_word_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``docs`` (``doc_id``, ``text``).

    ``runs`` lists ``start, length, period`` in words from 0, by start and then period.
    Words are parted by ASCII white space.  ``collapsed`` is the text without the repetitions:
    of each run the first period stays, words are joined by one space, and a word that any run
    repeats is dropped.

    Null and empty texts have no runs and collapse to an empty text.  Repeated rows come back
    as often as they occur; other columns are ignored; an empty table gives no rows.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, texts, size = 0, [], 0
            for text in batch.column("text").cast(pa.binary()):
                texts.append((text.as_py() or b"").split())
                size += len(texts[-1])
                if size >= BLOCK_WORDS:
                    yield _found(batch.column("doc_id").slice(rows, len(texts)), texts)
                    rows, texts, size = rows + len(texts), [], 0
            yield _found(batch.column("doc_id").slice(rows), texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {kind}, runs array<{RUN}>, collapsed string")


def _found(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
    numbers = defaultdict()
    numbers.default_factory = numbers.__len__
    runs = runs_of([np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in texts])
    kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    listed = [[dict(zip(("start", "length", "period"), r)) for r in own] for own in runs]
    collapsed = [b" ".join(collapse(words, own)) for words, own in zip(texts, runs)]
    return pa.RecordBatch.from_arrays([ids, pa.array(listed, pa.list_(kind)), pa.array(collapsed, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "collapsed"])


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run repeats."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0).tolist()]


def runs_of(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """``start, length, period`` of the runs in each text, whose words are numbers from 0."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    # each text ends with a number of its own, so nothing matches across texts
    stream = np.concatenate([np.empty(0, np.int64), *(np.append(texts[i], -1 - i) for i in order)])
    sizes = np.array([len(texts[i]) for i in order], np.int64)
    ends = np.cumsum(sizes + 1)
    period_of: dict[tuple[int, int], int] = {}
    for start, end, period in _squares(stream, sizes, ends):
        start -= _agree(stream[::-1], len(stream) - start, len(stream) - start - period)
        end += _agree(stream, end - period, end)
        if end - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
            # small periods come first, and their multiples give the same stretch again
            period_of.setdefault((start, end), period)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (start, end), period in period_of.items():
        text = int(np.searchsorted(ends, start, "right"))
        found[order[text]].append((start - int(ends[text] - sizes[text] - 1), end - start, period))
    return [sorted(own, key=lambda r: (r[0], r[2])) for own in found]


def _squares(stream: np.ndarray, sizes: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``start, end, period`` of merged squares, small periods first; texts are sorted by size."""
    hashes, width = _mixed(stream.view(np.uint64), np.zeros(1, np.uint64)), 1
    while True:
        block = max(1, width // 2)  # the level's periods are longer than this, up to the width
        nearest = 1 if width == 1 else block + 1
        long_enough = np.searchsorted(-sizes, -max(LEAST_WORDS, LEAST_PERIODS * nearest), "right")
        if not long_enough:
            return
        hashes = hashes[: ends[long_enough - 1] - width + 1]
        catchers = np.repeat(hashes[::block], block)[: max(0, len(hashes) - nearest)]
        hits = np.flatnonzero(hashes[nearest:] == catchers)
        if len(hits):
            catcher = hits // block
            first = np.flatnonzero(np.diff(catcher, prepend=-1))  # the nearest match of each catcher
            catcher, period = catcher[first], hits[first] % block + nearest
            apart = np.flatnonzero((np.diff(catcher) != 1) | (np.diff(period) != 0)) + 1
            begins, lasts = np.concatenate([[0], apart]), np.append(apart, len(catcher)) - 1
            yield from zip((catcher[begins] * block).tolist(), (catcher[lasts] * block + width + period[lasts]).tolist(), period[begins].tolist())
        hashes = _mixed(hashes[: len(hashes) - width], hashes[width:])
        width *= 2


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * FACTORS[0] + right
    mixed ^= mixed >> np.uint64(29)
    mixed *= FACTORS[1]
    mixed ^= mixed >> np.uint64(32)
    return mixed


def _agree(stream: np.ndarray, a: int, b: int) -> int:
    """How many words from ``a`` on equal those from ``b`` on."""
    same, size = 0, 16
    while True:
        x, y = stream[a + same : a + same + size], stream[b + same : b + same + size]
        n = min(len(x), len(y))
        differ = np.flatnonzero(x[:n] != y[:n])
        if len(differ) or n < size:
            return same + int(differ[0] if len(differ) else n)
        same, size = same + n, 2 * size


def summary(found: DataFrame) -> DataFrame:
    """One row per text: how many runs it has, the one with most periods, and digests of all.

    Of equal numbers of periods the earliest run counts, then the one with the shorter period.
    """
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    top = F.reduce("runs", F.expr(f"cast(null as {RUN})"), lambda best, r: F.when(best.isNull() | more(r, best), r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("top", top).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.*",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
