"""Counts the tokens of whole texts under a unigram vocabulary, without making the tokens.

The pieces come from a ``sentencepiece`` file.  Those of a BPE file are scored by their rank,
which is no probability, so each piece gets the log of its share in a corpus instead, as the
file's own rules segment it.

An Aho-Corasick automaton finds every piece of the vocabulary in a word, and dynamic
programming carries the best score and its number of pieces to each end.  Ties are settled as
unigram tokenizers do: of equal scores, the one whose last piece is longest stays.  A
character that no piece covers costs ten less than the worst piece, and counts as its UTF-8
bytes where the vocabulary has byte pieces, or else as one token.

No piece runs from one word into the next, so words are solved one by one, and the tasks of a
process share the counts of those they have seen.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
UNKNOWN_COST = 10.0
#: Distinct words that a task counts before it parts them; it changes speed only.
KEPT_WORDS = 500_000


def is_piece(model, i: int) -> bool:
    """True if the id stands for text, not for a control sign, a byte or the unknown."""
    return not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))


def piece_scores(docs: DataFrame, path: str) -> np.ndarray:
    """The natural log of each piece's share in the texts of ``docs``; zero for other ids.

    Each piece counts once more than seen, so those that no text has keep a score.
    """
    import sentencepiece

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, words = sentencepiece.SentencePieceProcessor(model_file=path), Counter()
        parts, total = word_pattern(model), np.zeros(model.get_piece_size(), np.int64)
        for batch in batches:
            for text in batch.column("text"):
                words.update(parts.findall(model.normalize(text.as_py() or "")))
                if len(words) > KEPT_WORDS:
                    total += _pieces_of(words, model)
                    words.clear()
        total += _pieces_of(words, model)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], names=["piece", "n"])

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    counts = np.ones(model.get_piece_size())
    for r in docs.select("text").mapInArrow(count, "piece int, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect():
        counts[r.piece] += r.n
    pieces = np.array([is_piece(model, i) for i in range(len(counts))])
    return np.where(pieces, np.log(counts / counts[pieces].sum()), 0.0)


def word_pattern(model) -> re.Pattern:
    """Words of normalized texts, each with the spaces before it."""
    if any(SPACE in model.id_to_piece(i).lstrip(SPACE) for i in range(model.get_piece_size()) if is_piece(model, i)):
        return re.compile("(?s).+")  # pieces with a space inside join words, and then a text is solved as one
    return re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def _pieces_of(words: Counter, model) -> np.ndarray:
    """How often each piece occurs in ``words``; each distinct word is parted once."""
    total = np.zeros(model.get_piece_size(), np.int64)
    first = SPACE if model.normalize("a").startswith(SPACE) else ""  # the library adds it to every text but the empty one
    if words.get(first):
        total[model.piece_to_id(first)] += words[first]
    names = [w for w in words if w != first]
    for a in range(0, len(names), 10_000):
        some = names[a : a + 10_000]
        ids = model.encode([w.removeprefix(first).replace(SPACE, " ") for w in some], num_threads=1)
        times = np.repeat([words[w] for w in some], list(map(len, ids)))
        np.add.at(total, np.fromiter(chain.from_iterable(ids), np.int64), times)
    return total


class PieceCounter:
    """Counts by the pieces of a ``sentencepiece`` model file and a score for each id."""

    def __init__(self, path: str, by_id: np.ndarray, keep: int = 1_000_000):
        import ahocorasick
        import sentencepiece

        self._model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        self._automaton = ahocorasick.Automaton()
        scores = []
        for i in range(model.get_piece_size()):
            if is_piece(model, i):
                piece, score = model.id_to_piece(i), float(by_id[i])
                self._automaton.add_word(piece, (len(piece), score))
                scores.append(score)
        self._automaton.make_automaton()
        self._unknown = min(scores) - UNKNOWN_COST
        self._bytes = any(model.is_byte(i) for i in range(model.get_piece_size()))
        self._words = word_pattern(model)
        self._keep, self._known = keep, {}

    def count(self, text: str | None) -> int:
        total = 0
        for word in self._words.findall(self._model.normalize(text or "")):
            if word not in self._known:
                if len(self._known) >= self._keep:
                    self._known.clear()
                self._known[word] = self.count_word(word)
            total += self._known[word]
        return total

    def count_word(self, word: str) -> int:
        """Tokens of the best segmentation."""
        found: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, piece in self._automaton.iter(word):
            found[end].append(piece)
        best, pieces, unknown = [0.0] * (len(word) + 1), [0] * (len(word) + 1), [False] * (len(word) + 1)
        for end, options in enumerate(found, 1):
            score = None
            for size, own in sorted(options, reverse=True):
                total = best[end - size] + own
                if score is None or total > score:
                    score, pieces[end], unknown[end] = total, pieces[end - size] + 1, False
            if not options or options[-1][0] != 1 and all(size != 1 for size, _ in options):
                total = best[end - 1] + self._unknown
                if score is None or total > score:
                    # without byte pieces, neighbouring unknown characters are one token
                    more = len(word[end - 1].encode()) if self._bytes else int(not unknown[end - 1])
                    score, pieces[end], unknown[end] = total, pieces[end - 1] + more, True
            best[end] = score
        return pieces[-1]


_counters: dict[str, PieceCounter] = {}


def _shared_counter(name: str, model: str, scores: np.ndarray) -> PieceCounter:
    """The counter that the tasks of a process share: it knows the words of earlier tasks."""
    if name not in _counters:
        _counters.clear()
        _counters[name] = PieceCounter(model, scores)
    return _counters[name]


def count_tokens(docs: DataFrame, model: str, scores: np.ndarray | None = None) -> DataFrame:
    """``doc_id, n_tokens`` for every row of ``docs`` (``doc_id``, ``text``).

    ``scores`` are those of :func:`piece_scores`, by default learned from ``docs``.  Null and
    empty texts have no token.  Repeated rows come back as often as they occur;
    other columns are ignored; an empty table gives no rows.
    """

    scores = piece_scores(docs, model) if scores is None else scores
    name = f"{model} {uuid.uuid4().hex}"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _shared_counter(name, model, scores)
        for batch in batches:
            sizes = [counter.count(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64())], names=["doc_id", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_tokens long")
