"""Groups documents whose SimHash fingerprints differ in few bits.

Fingerprints at most three bits apart are found by meeting in the middle.  If one of three
blocks of bits is left out, one that holds a difference, at most two differences remain, so
the two fingerprints share a variant with at most one bit changed.  Every distinct
fingerprint emits those variants for each block; after a shuffle on the variant, neighbours
that share one are compared bit by bit.

Where many different fingerprints share a variant, comparing all of them would grow with the
square of their number.  These emit variants of all 64 bits instead, with up to one and with
up to two changes.  Whoever shares such a variant with a fingerprint that reaches it by one
change is at most three bits from it, so one link each is enough to join them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statuslake.operators.components import connected_components
from statuslake.session import stored

ONE = np.uint64(1)
BITS = ONE << np.arange(64, dtype=np.uint64)
#: The bits left out in turn.
BLOCKS = [np.bitwise_or.reduce(b) for b in np.array_split(BITS, 3)]
#: So many fingerprints of one variant are compared pair by pair.
COMPARED = 24


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """A bit is set if it is set in over half of the hashes of the text's word shingles.

    Letters A to Z are lower-cased, ASCII white space parts words, and repeated shingles
    count each time.  A shorter text is one shingle; one without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = [words] if len(words) < shingle else zip(*(words[i:] for i in range(shingle)))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs), "<u8")
    count = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 8192):
        bytes_ = hashes[part : part + 8192].view(np.uint8).reshape(-1, 8)
        count += np.unpackbits(bytes_, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.bitwise_or.reduce(BITS[2 * count > len(hashes)], initial=np.uint64(0)))


def group_near_copies(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked if their fingerprints differ in at most three bits;
    ``component_id`` is the smallest ``doc_id`` reachable over links.  ``fingerprint`` is a
    bigint with the 64 bits.  Null and empty texts have fingerprint zero and are linked like
    any other.  A null ``doc_id`` keeps its row and never names a group unless all of the
    group are null.  Repeated rows come back as often as they occur; other columns are
    ignored; an empty table gives no rows.
    """

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = stored(docs.select("doc_id", "text").mapInArrow(fingerprints, f"doc_id {kind}, fingerprint long"), "fingerprints")
    known = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "known")
    groups = connected_components(close_fingerprints(known.select("fingerprint")))
    known = known.join(groups, F.col("fingerprint") == F.col("node"), "left").withColumn("component", F.coalesce("component", "fingerprint"))
    # stored, so that the join below can split a large group
    least = stored(known.groupBy("component").agg(F.min("least").alias("component_id")), "least")
    names = known.join(least, "component").select("fingerprint", "component_id")
    return rows.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")


def close_fingerprints(known: DataFrame) -> DataFrame:
    """Links ``a, b`` that join all of the distinct fingerprints in reach of one another."""
    near = [np.concatenate([[np.uint64(0)], BITS[(BITS & b) == 0]]) for b in BLOCKS]
    changes = np.concatenate(near)
    kept = np.repeat([~b for b in BLOCKS], [len(n) for n in near])
    met = stored(_meet(_variants(known, changes, kept, np.zeros(len(kept), np.int8)), _compare), "met")
    crowded = met.where("b is null").select(F.col("a").alias("fingerprint")).distinct()
    pairs = np.array([x | y for i, x in enumerate(BITS) for y in BITS[i + 1 :]])
    changes = np.concatenate([[np.uint64(0)], BITS, pairs])
    all_bits = np.full(len(changes), ~np.uint64(0))
    far = np.repeat(np.array([0, 1], np.int8), [65, len(pairs)])
    return met.where("b is not null").union(_meet(_variants(crowded, changes, all_bits, far), _join)).distinct()


def _variants(known: DataFrame, changes: np.ndarray, kept: np.ndarray, far: np.ndarray) -> DataFrame:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            for part in range(0, len(own), 1000):
                some = own[part : part + 1000]
                variants = ((some[:, None] ^ changes) & kept).ravel()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(variants.view(np.int64)), pa.array(np.repeat(some, len(changes)).view(np.int64)), pa.array(np.tile(far, len(some)))],
                    names=["variant", "fingerprint", "far"],
                )

    return known.mapInArrow(emit, "variant long, fingerprint long, far byte")


def _meet(variants: DataFrame, link: Callable) -> DataFrame:
    """Applies ``link(variants, fingerprints, far)`` to whole runs of equal variants."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int8)]
        parts: list[list[np.ndarray]] = []
        for batch in batches:
            parts.append([batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)])
            if sum(len(p[0]) for p in parts) < 200_000:
                continue
            rest = [np.concatenate([r, *(p[i] for p in parts)]) for i, r in enumerate(rest)]
            parts = []
            end = int(np.searchsorted(rest[0], rest[0][-1]))  # the last run may go on
            if end:
                yield _links(*link(*(r[:end] for r in rest)))
                rest = [r[end:] for r in rest]
        rest = [np.concatenate([r, *(p[i] for p in parts)]) for i, r in enumerate(rest)]
        if len(rest[0]):
            yield _links(*link(*rest))

    return variants.repartition("variant").sortWithinPartitions("variant", "far").mapInArrow(scan, "a long, b long")


def _links(a: np.ndarray, b: np.ndarray, alone: np.ndarray) -> pa.RecordBatch:
    both = np.unique(np.stack([a, b], 1), axis=0) if len(a) else np.empty((0, 2), np.int64)
    alone = np.unique(alone)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([both[:, 0], alone])), pa.array(np.concatenate([both[:, 1], np.zeros_like(alone)]), mask=np.repeat([False, True], [len(both), len(alone)]))],
        names=["a", "b"],
    )


def _compare(variant: np.ndarray, own: np.ndarray, far: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of a run at most three bits apart; of a crowded run, the fingerprints alone."""
    start = np.flatnonzero(np.concatenate([[True], variant[1:] != variant[:-1]]))
    size = np.diff(np.append(start, len(variant)))
    many = np.repeat(size > COMPARED, size)
    a, b = [], []
    rows = np.flatnonzero(np.repeat(size > 1, size) & ~many)
    for step in range(1, COMPARED):
        rows = rows[rows + step < len(variant)]
        rows = rows[variant[rows + step] == variant[rows]]
        if not len(rows):
            break
        close = rows[np.bitwise_count((own[rows] ^ own[rows + step]).view(np.uint64)) <= 3]
        a.append(own[close])
        b.append(own[close + step])
    none = np.empty(0, np.int64)
    return np.concatenate([none, *a]), np.concatenate([none, *b]), own[many]


def _join(variant: np.ndarray, own: np.ndarray, far: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links a run to its first fingerprint, if that is one change away at most."""
    start = np.flatnonzero(np.concatenate([[True], variant[1:] != variant[:-1]]))
    first = np.repeat(start, np.diff(np.append(start, len(variant))))
    linked = (far[first] == 0) & (own != own[first])
    return own[first][linked], own[linked], np.empty(0, np.int64)
