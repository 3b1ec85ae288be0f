"""Packs documents into training sequences of a fixed length.

Documents are laid end to end in order, and dynamic programming chooses where to cut the
stream into windows.  A cut may fall at the end of a document or a sentence; inside a
longer stretch without a sentence end, also at regular steps.  The cost of a window is its
padding, plus a charge where it splits a document or a sentence.  A window is padded up to
the full length, except that a window as long as a power of two stays as it is.

The cheapest start for a window that ends at ``p`` minimises ``cost(q) + q`` over the
starts ``q`` in reach, which a monotone queue yields in constant time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from statuslake.llm.tokens import END_ID, ByteEncoder, shared_encoder

#: Longest stretch of ids without a place to cut.
STEP = 64
#: Ids that are planned together, or so many windows if they are more; the last windows of a plan
#: are planned again with what follows.
PLANNED, WINDOWS, REPLANNED = 400_000, 32, 8

PIECES = "doc_id {}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, document_cut: float = 4, sentence_cut: float = 24) -> DataFrame:
    """Cut ``docs`` (``doc_id``, ``text``; other columns are ignored) into sequences.

    Returns one row per piece of a document: the ids (little-endian unsigned 32-bit) from
    ``start``, and the place in its sequence.  Every document ends with the id 1, which is
    all that a null or empty text has.  Repeated rows are packed as often as they occur.
    An empty table gives no rows.

    Each partition is sorted by ``doc_id`` and packed by itself, so nothing is shuffled; the
    one sequence that can't be filled ends a partition.  ``document_cut`` and
    ``sentence_cut`` are the charges for splitting, counted in ids of padding.
    """
    rows = docs.select("doc_id", "text").sortWithinPartitions("doc_id")
    schema = PIECES.format(docs.schema["doc_id"].dataType.simpleString())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(ByteEncoder, tokenizer)
        ends = tuple(x.encode() for x in (".", "!", "?", "\n", "。", "！", "？"))
        ends_sentence = np.array([t.endswith(ends) for t in encoder.token_bytes()])
        stream = _Stream(length, document_cut, sentence_cut, ends_sentence)
        kind = None
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                stream.add(doc_id, encoder.encode(text.as_py()) + END_ID.to_bytes(4, "little"))
                if stream.size >= max(PLANNED, WINDOWS * length):
                    yield stream.cut(kind, last=False)
        if stream.size:
            yield stream.cut(kind, last=True)

    return rows.mapInArrow(pack, schema)


class _Stream:
    """Documents of a partition that are not yet cut."""

    def __init__(self, length: int, document_cut: float, sentence_cut: float, ends_sentence: np.ndarray):
        self._length, self._document_cut, self._sentence_cut = length, document_cut, sentence_cut
        self._ends_sentence = ends_sentence
        self._docs: list[tuple[object, bytes, int, int]] = []  # id, ids that are left, start of these, ids in all
        self._next = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 33
        self.size = 0

    def add(self, doc_id: object, ids: bytes) -> None:
        self._docs.append((doc_id, ids, 0, len(ids) // 4))
        self.size += len(ids) // 4

    def cut(self, kind: pa.DataType, last: bool) -> pa.RecordBatch:
        """The pieces of all windows, but for the last few if more documents follow."""
        blob = b"".join(d[1] for d in self._docs)
        bounds = np.cumsum([0, *(len(d[1]) // 4 for d in self._docs)])
        points, charges = self._places(np.frombuffer(blob, "<u4"), bounds)
        cuts = points[best_cuts(points, charges, self._length)]
        if not last:
            cuts = cuts[: -REPLANNED or None]
        end = cuts[-1]
        at = np.union1d(bounds[bounds < end], cuts)
        start, size = at[:-1], np.diff(at)
        doc, window = np.searchsorted(bounds, start, "right") - 1, np.searchsorted(cuts, start, "right") - 1
        skipped = np.array([d[2] for d in self._docs])
        out = pa.RecordBatch.from_arrays(
            [
                pa.array([self._docs[i][0] for i in doc], kind),
                pa.array(start - bounds[doc] + skipped[doc], pa.int64()),
                pa.array(size, pa.int64()),
                pa.array([blob[4 * a : 4 * (a + n)] for a, n in zip(start.tolist(), size.tolist())], pa.binary()),
                pa.array([self._docs[i][3] for i in doc], pa.int64()),
                pa.array(window + self._next, pa.int64()),
                pa.array(start - cuts[window], pa.int64()),
            ],
            names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
        )
        self._next += len(cuts) - 1
        first = int(np.searchsorted(bounds, end, "right")) - 1
        rest = self._docs[first:]
        if rest:
            doc_id, ids, skip, total = rest[0]
            done = int(end - bounds[first])
            rest[0] = (doc_id, ids[4 * done :], skip + done, total)
        self._docs, self.size = rest, int(bounds[-1] - end)
        return out

    def _places(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the stream may be cut, and the charge for it; both ends are among them."""
        sentences = np.flatnonzero(self._ends_sentence[np.minimum(ids, len(self._ends_sentence) - 1)]) + 1
        sure = np.union1d(sentences, bounds)
        gap = np.diff(sure)
        wide = np.flatnonzero(gap > STEP)
        more = [np.arange(sure[i] + STEP, sure[i + 1], STEP) for i in wide]
        points = np.union1d(sure, np.concatenate(more)) if more else sure
        charges = np.full(len(points), self._sentence_cut, float)
        charges[np.searchsorted(points, sentences)] = self._document_cut
        charges[np.searchsorted(points, bounds)] = 0
        return points, charges


def best_cuts(points: np.ndarray, charges: np.ndarray, length: int) -> list[int]:
    """Indices of the cheapest cuts of ``points``, from the first to the last of them.

    Neighbouring points lie at most ``length`` apart.  Equal costs go to the longer window.
    """
    exact = _powers(points, length)
    place, charge = points.tolist(), charges.tolist()
    cost, came = [0.0] * len(place), [0] * len(place)
    key = [0.0] * len(place)  # cost + place: what a window's start adds to its padding
    key[0] = place[0]
    queue = deque([0])
    turn, power = 0, exact[0] if exact else (-1, -1)
    for i in range(1, len(place)):
        p = place[i]
        while place[queue[0]] < p - length:
            queue.popleft()
        start = queue[0]
        least = key[start] + length - p
        while power[0] == i:
            if cost[power[1]] < least:
                least, start = cost[power[1]], power[1]
            turn += 1
            power = exact[turn] if turn < len(exact) else (-1, -1)
        # a little for each window, or equal costs would favour many short ones
        cost[i], came[i] = least + charge[i] + 1, start
        k = key[i] = cost[i] + p
        while queue and key[queue[-1]] > k:
            queue.pop()
        queue.append(i)
    cuts = [len(place) - 1]
    while cuts[-1]:
        cuts.append(came[cuts[-1]])
    return cuts[::-1]


def _powers(points: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Pairs of indices whose points lie a power of two apart, below ``length``."""
    index = np.full(int(points[-1] - points[0]) + 1, -1, np.int64)
    index[points - points[0]] = np.arange(len(points))
    found = []
    for k in range(int(length).bit_length()):
        if 1 << k < length:
            back = points - points[0] - (1 << k)
            start = np.where(back >= 0, index[back], -1)
            here = np.flatnonzero(start >= 0)
            found.append(np.stack([here, start[here]], 1))
    pairs = np.concatenate(found) if found else np.empty((0, 2), np.int64)
    return list(map(tuple, pairs[np.argsort(pairs[:, 0], kind="stable")].tolist()))
