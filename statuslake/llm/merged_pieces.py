"""Encodes and decodes texts by the merge rules of a ``sentencepiece`` file.

A word starts as single characters.  An agenda holds every pair of neighbours that makes a
piece, the best score first and the leftmost of equal scores, and the pair on top is merged
until none is left.  A character that is no piece becomes its UTF-8 bytes.  The agendas of
short words are the rows of a matrix, whose top pairs are merged together; a long word has a
heap.

No piece of such a file runs from one word into the next, so words are merged one by one, and
the tasks of a process share those that they have seen.  The new words of each Arrow batch are
also given to the library, and a difference stops the job.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"
#: Characters of the words that are merged together, and how many words at a time.
SHORT, TOGETHER = 24, 5_000


class MergeEncoder:
    """Encodes with a merge-type ``sentencepiece`` file; ``keep`` bounds the words remembered."""

    def __init__(self, path: str, keep: int = 500_000):
        import sentencepiece

        self.library = model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self._pieces = {model.id_to_piece(i): (-model.get_score(i), i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        self._bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)] if any(map(model.is_byte, ids)) else None
        if any(SPACE in piece.lstrip(SPACE) for piece in self._pieces):
            raise ValueError("the file has pieces that join words")
        self._first = SPACE if model.normalize("a").startswith(SPACE) else ""
        self._words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self._keep, self._known = keep, {}
        self._pairs = PairTable(self._pieces, self._character)

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text between the begin and end ids, as little-endian unsigned 32-bit numbers."""
        known = self._known
        if len(known) > self._keep:
            known.clear()
        parts = [self._words.findall(self.library.normalize(t)) if t else [] for t in texts]
        new = list(set().union(*parts).difference(known))
        merged = self.merge_all(new)
        # the library puts a space before every text but the empty one
        checked = [(w, ids) for w, ids in zip(new, merged) if w != self._first and w.startswith(self._first)]
        expected = self.library.encode([w.removeprefix(self._first).replace(SPACE, " ") for w, _ in checked], num_threads=1)
        if b"".join(ids for _, ids in checked) != _packed(chain.from_iterable(expected)):
            word = next(w for (w, ids), other in zip(checked, expected) if ids != _packed(other))
            raise ValueError(f"the library encodes {word[:100]!r} in another way")
        known.update(zip(new, merged))
        first, last = (i.to_bytes(4, "little") for i in (self.library.bos_id(), self.library.eos_id()))
        return [b"".join([first, *map(known.__getitem__, p), last]) for p in parts]

    def merge_all(self, words: list[str]) -> list[bytes]:
        """Ids of normalized words."""
        short = sorted((i for i, w in enumerate(words) if len(w) <= SHORT), key=lambda i: len(words[i]))
        found = [b""] * len(words)
        for a in range(0, len(short), TOGETHER):
            some = short[a : a + TOGETHER]
            for i, ids in zip(some, self._pairs.merge([words[i] for i in some])):
                found[i] = ids
        for i, word in enumerate(words):
            if not found[i]:
                found[i] = _packed(self.merge(word))
        return found

    def merge(self, word: str) -> list[int]:
        """Ids of one normalized word, of any length and with any characters."""
        pieces, size = self._pieces, len(word)
        end = list(range(1, size + 1))  # of the symbol that starts at a place; 0 once it is merged away
        before = list(range(-1, size))
        agenda = [(*pieces[pair], a, a + 2) for a in range(size - 1) if (pair := word[a : a + 2]) in pieces]
        agenda = [(cost, a, a + 1, b) for cost, _, a, b in agenda]
        heapify(agenda)
        while agenda:
            _, a, middle, b = heappop(agenda)
            if end[a] != middle or end[middle] != b:
                continue  # one of the two has been merged since
            end[a], end[middle] = b, 0
            if b < size:
                before[b] = a
                if pair := pieces.get(word[a : end[b]]):
                    heappush(agenda, (pair[0], a, b, end[b]))
            if a and (pair := pieces.get(word[before[a] : b])):
                heappush(agenda, (pair[0], before[a], a, b))
        ids, a = [], 0
        while a < size:
            symbol = word[a : end[a]]
            ids += [pieces[symbol][1]] if symbol in pieces else self._character(symbol)
            a = end[a]
        return ids

    def _character(self, symbol: str) -> list[int]:
        """Ids of a character that is no piece."""
        return [self._bytes[b] for b in symbol.encode()] if self._bytes else [self.library.unk_id()]


def _packed(ids: Iterable[int]) -> bytes:
    return np.fromiter(ids, "<u4").tobytes()


class PairTable:
    """What two neighbouring symbols merge into, for all pairs that make a piece.

    Symbols are numbers: those of the pieces come first, then the characters that are no piece.
    """

    def __init__(self, pieces: dict[str, tuple[float, int]], other: Callable[[str], list[int]]):
        names = [*pieces, *sorted(set("".join(pieces)).difference(pieces))]
        number = {name: i for i, name in enumerate(names)}
        self._ids = np.array([pieces[n][1] if n in pieces else -1 for n in names] + [-1], np.int32)
        self._character = other
        self._other = len(names)  # any other character: it merges with nothing
        self._characters = np.full(max(map(ord, (n for n in names if len(n) == 1))) + 2, self._other)
        for name in names:
            if len(name) == 1:
                self._characters[ord(name)] = number[name]
        parts = [(number[n[:k]], number[n[k:]], number[n]) for n in pieces for k in range(1, len(n)) if n[:k] in number and n[k:] in number]
        left, right, whole = np.array(parts or np.empty((0, 3)), np.int64).T
        self._base = len(names) + 1
        # the last key lies above all others
        key = np.append(left * self._base + right, np.iinfo(np.int64).max)
        order = np.argsort(key)
        self._none = len(names)
        # equal scores get equal ranks, so that the leftmost pair wins
        rank = np.unique([pieces[n][0] for n in pieces], return_inverse=True)[1]
        self._keys, self._wholes, self._ranks = key[order], np.append(whole, 0)[order], np.append(rank[whole], self._none)[order].astype(np.int32)

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank and the symbol that each pair makes."""
        key = left * self._base + right
        at = self._keys.searchsorted(key)
        return np.where(self._keys[at] == key, self._ranks[at], self._none), self._wholes[at]

    def merge(self, words: list[str]) -> list[bytes]:
        """Ids of each word."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        width = int(size.max(initial=0)) + 2  # a word lies between two symbols that merge with nothing
        start = np.arange(len(words)) * width
        column = np.arange(width)
        inside = (column > 0) & (column <= size[:, None])
        at = np.flatnonzero(inside)
        symbols = np.full(inside.size, self._other)
        code = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        symbols[at] = self._characters[np.minimum(code, len(self._characters) - 1)]
        after, before = np.arange(1, inside.size + 1), np.arange(-1, inside.size - 1)
        rank, whole = np.full(inside.shape, self._none, np.int32), np.zeros(inside.size, np.int64)
        agenda, kept = rank.ravel(), inside.ravel()
        agenda[at], whole[at] = self._look_up(symbols[at], symbols[at + 1])
        row = np.arange(len(words))
        while len(row):
            a = rank[row].argmin(axis=1) + row * width
            more = agenda[a] < self._none
            row, a = row[more], a[more]
            b = after[a]
            c, z = after[b], before[a]
            symbols[a], kept[b], agenda[b] = whole[a], False, self._none
            after[a], before[c] = c, a
            made = symbols[a]
            agenda[a], whole[a] = self._look_up(made, symbols[c])
            agenda[z], whole[z] = self._look_up(symbols[z], made)
        ids = self._ids[symbols[kept]]
        ends = np.cumsum(inside.sum(axis=1))
        unknown = np.flatnonzero(ids < 0)
        if len(unknown):
            own = [np.fromiter(self._character(chr(c)), np.int32) for c in code[kept[at]][unknown].tolist()]
            more = np.array(list(map(len, own))) - 1
            spread = np.ones(len(ids), np.int64)
            spread[unknown] += more
            there = np.repeat(ids < 0, spread)
            ids = np.repeat(ids, spread)
            ids[there] = np.concatenate(own)
            ends = np.concatenate([[0], np.cumsum(spread)])[ends]
        blob, ends = ids.astype("<u4").tobytes(), (4 * ends).tolist()
        return [blob[a:b] for a, b in zip([0, *ends], ends)]


@functools.lru_cache(maxsize=2)
def _shared(path: str) -> MergeEncoder:
    return MergeEncoder(path)


def encode(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs`` (``doc_id``, ``text``).

    ``ids`` are little-endian unsigned 32-bit numbers, the begin and end ids included; a null
    or empty text has only these.  Strings that name control pieces are ordinary text.
    Repeated rows come back as often as they occur; other columns are ignored; an empty table
    gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _shared(model)
        for batch in batches:
            for part in _slices(batch, 1000):
                ids = encoder.encode_batch(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id, ids, text`` for every row of ``encoded``; the library joins the pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _shared(model).library
        for batch in batches:
            for part in _slices(batch, 1000):
                texts = [library.decode(np.frombuffer(i.as_buffer(), "<u4").tolist()) for i in part.column("ids")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids binary, text string")


def _slices(batch: pa.RecordBatch, rows: int) -> Iterator[pa.RecordBatch]:
    return (batch.slice(a, rows) for a in range(0, batch.num_rows, rows))
