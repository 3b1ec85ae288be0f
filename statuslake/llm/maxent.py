"""A hashed maximum-entropy language model over words.

The probability of a word is that of its class given the words before it, times that of its
slot within the class given the same words, times its share of the slot.  The most frequent
words and the end of a text are classes of their own; the others share classes by their last
letters, and each class deals its words to slots by their hashes.

Classes and slots come from two softmaxes.  The features of a class are hashes of the word
before, of the word before that (skipping one), the pair of their classes, and the pair of the
classes of the two words further back.  The features of a slot are hashes of its class with
the word before and with the one before that, and the pair of its class and the class before.
Hashes have more room the larger the vocabulary is.  Tasks learn both by gradient steps on
their own texts, and the weights are averaged by how often each feature was seen.

Within a slot, words follow their counts plus one, so unseen words have a share too.  The
counts of frequent words go to every task; those of all others stay in a table that the words
of the texts are joined with, so no task holds the vocabulary.

Texts are split once, by ``hash_words``; learning and scoring read the hashes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statuslake.session import stored

#: Classes: the end, the most frequent words, and groups of words by their ending.
OWN, GROUPS = 11, 20
CLASSES = 1 + OWN + GROUPS
#: Slots of a class; as many as classes, so that both softmaxes share one table of weights.
SLOTS = CLASSES
#: Words whose counts every task has.
FREQUENT = 1 << 16
#: Words that are handled at a time.
BLOCK = 100_000
#: Stand for the end of a text and for what comes before its start; no word has these hashes.
END, START = -1, -2


@dataclass
class LanguageModel:
    """``words`` counts the training words by hash; ``tokens`` and ``distinct`` include the ends."""

    words: DataFrame | None
    tokens: int
    distinct: int
    #: Hashes of the frequent words in ascending order, and their counts.
    frequent: np.ndarray
    counts: np.ndarray
    #: Hashes of the words that are their own class and of the end, ascending, and their classes.
    own: np.ndarray
    own_class: np.ndarray
    #: Counts plus one of all words of a class and slot, and one for an unseen word.
    slot_total: np.ndarray
    #: Bits of a hashed feature.
    bits: int
    weights: np.ndarray

    def classes(self, words: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.own, words), len(self.own) - 1)
        return np.where(self.own[at] == words, self.own_class[at], 1 + OWN + (words & 31))

    def seen(self, words: np.ndarray) -> np.ndarray:
        """Counts of frequent words; -1 for all others."""
        if not len(self.frequent):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.frequent, words), len(self.frequent) - 1)
        return np.where(self.frequent[at] == words, self.counts[at], -1)


class WordKeys(dict):
    """The hash of each word; its last five bits are the group of the word's ending."""

    def __init__(self, keep: int = 1_000_000):
        super().__init__()
        self._keep, self._endings = keep, {}

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self._keep:
            self.clear()
        end = word.rstrip(b".,;:!?")[-2:]
        group = self._endings.get(end)
        if group is None:
            group = self._endings[end] = zlib.crc32(end) % GROUPS
        value = self[word] = (xxhash.xxh64_intdigest(word, 42) >> 1 & ~31) | group
        return value


def hash_words(docs: DataFrame) -> DataFrame:
    """``doc_id, words`` for every row of ``docs`` (``doc_id``, ``text``), stored.

    ``words`` holds the hashes of the text's words, lower-cased in A-Z, and ``END``.  A null or
    empty text is just an end.  Repeated rows stay, and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = WordKeys()
        for batch in batches:
            for a in range(0, len(batch), 500):
                part, found, ends = batch.slice(a, 500), [], [0]
                for text in part.column("text"):
                    found += map(keys.__getitem__, (text.as_py() or "").encode("utf-8", "replace").lower().split())
                    found.append(END)
                    ends.append(len(found))
                words = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.array(found, np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), words], names=["doc_id", "words"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return stored(docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, words array<long>"), "hashed")


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """The ids, sizes and words of some whole texts at a time."""
    for batch in batches:
        ids, texts = batch.column("doc_id"), batch.column("words")
        ends, words = texts.offsets.to_numpy(), texts.values.to_numpy()
        a = 0
        while a < len(ids):
            b = max(a + 1, int(np.searchsorted(ends, ends[a] + BLOCK, "right")) - 1)
            yield ids[a:b], np.diff(ends[a : b + 1]).astype(np.int64), words[ends[a] : ends[b]]
            a = b


def train(texts: DataFrame, passes: int = 1) -> LanguageModel:
    """Learn from all rows of ``texts``, as ``hash_words`` gives them."""
    words = stored(texts.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n")), "words")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = words.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    hashes, counts = (top.column(c).to_numpy() for c in ("word", "n"))
    single = np.concatenate([[END], hashes[hashes != END][:OWN]]).astype(np.int64)
    # a slot has its words, each counted once more than seen, and one unseen word
    total = np.ones((CLASSES, SLOTS))
    low = F.col("word").bitwiseAND(1023).alias("low")
    for r in words.where(~F.col("word").isin(single.tolist())).groupBy(low).agg(F.sum(F.col("n") + 1).alias("n")).collect():
        total[1 + OWN + (r.low & 31), r.low >> 5] += r.n
    order, by_hash = np.argsort(single), np.argsort(hashes)
    bits = max(13, int(np.ceil(np.log2(4 * np.sqrt(distinct + 1)))))
    weights = np.zeros(((4 << bits) + 3 * CLASSES**2, CLASSES), np.float32)
    model = LanguageModel(words, tokens, distinct, hashes[by_hash], counts[by_hash], single[order], order, total, bits, weights)
    # every word has one nearest pair of classes: with these weights each class, and each slot, starts at its share
    share = total.sum(axis=1)
    share[: len(single)] += np.maximum(model.seen(single), 0)
    pairs = weights[4 << bits :].reshape(3, CLASSES, CLASSES, CLASSES)
    pairs[0] = np.log(share / share.sum())
    pairs[2] = np.log(total / total.sum(axis=1, keepdims=True))[:, None]
    for _ in range(passes):
        learned = texts.select("doc_id", "words").mapInArrow(_learner(model), "row int, seen float, weights array<float>")
        mean = [F.sum(F.col("seen") * F.col("weights")[k]) / F.sum("seen") for k in range(CLASSES)]
        table = learned.groupBy("row").agg(F.array(*[m.cast("float") for m in mean]).alias("weights")).toArrow()
        if len(table):
            new = table.column("weights").combine_chunks().flatten().to_numpy().reshape(-1, CLASSES)
            weights[table.column("row").to_numpy()] = new
    return model


def score(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for every row that ``hash_words`` gave.

    Scores are log10 probabilities of the whole text and its end: ``score`` by the model,
    ``base_score`` by the counts plus one of single words.  ``n_known`` counts the tokens seen
    in training.  Repeated rows come back as often as they occur; an empty table gives no rows.
    """
    kind = texts.schema["doc_id"].dataType.simpleString()
    scored = stored(
        texts.select("doc_id", "words").mapInArrow(
            _scorer(replace(model, words=None)), f"row long, doc_id {kind}, n_tokens long, n_known long, counted double, shift double, words array<long>, times array<int>"
        ),
        "texts",
    )
    rare = scored.select("row", F.explode(F.arrays_zip("words", "times")).alias("x")).select("row", F.col("x.words").alias("word"), F.col("x.times").alias("times"))
    # a word that no training text has adds nothing: log10(0 + 1) = 0
    found = rare.join(model.words, "word").groupBy("row").agg(F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more"))
    counted = F.col("counted") + F.coalesce("more", F.lit(0.0))
    return scored.drop("words", "times").join(found, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (counted - F.col("n_tokens") * F.lit(float(np.log10(model.tokens + model.distinct + 1)))).alias("base_score"),
        (counted + F.col("shift")).alias("score"),
    )


def features(words: np.ndarray, sizes: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The class of each word, and the rows of the weights that speak for its class and for its slot."""
    kinds, size = model.classes(words), 1 << model.bits
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)

    def before(values: np.ndarray, k: int, start: int) -> np.ndarray:
        return np.where(place >= k, np.concatenate([np.full(k, start), values])[: len(values)], start)

    def hashed(values: np.ndarray) -> np.ndarray:
        return (values.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - model.bits)).astype(np.int64)

    last, skipped = before(words, 1, START), before(words, 2, START)
    back = [before(kinds, k, 0) for k in (1, 2, 3, 4)]
    pairs = 4 * size + np.arange(3) * CLASSES**2
    of_class = [hashed(last), hashed(skipped) + size, back[0] * CLASSES + back[1] + pairs[0], back[2] * CLASSES + back[3] + pairs[1]]
    apart = kinds << 40  # the same word before speaks for other slots in each class
    of_slot = [hashed(last ^ apart) + 2 * size, hashed(skipped ^ apart) + 3 * size, kinds * CLASSES + back[0] + pairs[2]]
    return kinds, np.stack(of_class), np.stack(of_slot)


def slots(words: np.ndarray) -> np.ndarray:
    return words >> 5 & 31


def _probabilities(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    logits = weights.take(rows[0], axis=0)
    for r in rows[1:]:
        logits += weights.take(r, axis=0)
    np.exp(np.clip(logits, -60, 60, out=logits), out=logits)
    logits /= (logits @ np.ones(CLASSES, np.float32))[:, None]
    return logits


def _learner(model: LanguageModel, batch: int = 8192, rate: float = 0.15):
    model = replace(model, words=None)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = model.weights.copy()
        past, seen, place = np.ones(len(w), np.float32), np.zeros(len(w), np.float32), np.zeros(len(w), np.int64)
        # numpy adds numbers at given places one by one; as complex numbers, two at a time
        half = np.arange(CLASSES // 2)

        def step(rows: np.ndarray, answers: np.ndarray) -> None:
            error = -_probabilities(w, rows)
            error[np.arange(len(error)), answers] += 1
            times = np.bincount(rows.ravel(), minlength=len(w))
            used = np.flatnonzero(times)
            place[used] = np.arange(len(used)) * len(half)
            total = np.zeros(len(used) * len(half), np.complex64)
            for r in rows:
                np.add.at(total, (place[r][:, None] + half).ravel(), error.view(np.complex64).ravel())
            slope = total.view(np.float32).reshape(-1, CLASSES)
            # one learning rate for each row, so that a row's past is a single number
            past[used] += np.einsum("ij,ij->i", slope, slope) / CLASSES
            slope *= (rate / np.sqrt(past[used]))[:, None]
            slope += w.take(used, axis=0)
            w[used] = slope
            seen[used] += times[used]

        size = 128  # grows with what was learned, so that small corpora get many steps too
        for _, sizes, words in blocks(batches):
            kinds, of_class, of_slot = features(words, sizes, model)
            a = 0
            while a < len(words):
                b = a + size
                step(of_class[:, a:b], kinds[a:b])
                shared = a + np.flatnonzero(kinds[a:b] > OWN)
                if len(shared):
                    step(of_slot[:, shared], slots(words[shared]))
                a, size = b, min(batch, size + size // 32)
        used = np.flatnonzero(seen)
        for part in np.array_split(used, 1 + len(used) // 5000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int32()), pa.array(seen[part]), pa.ListArray.from_arrays(np.arange(0, CLASSES * len(part) + 1, CLASSES, dtype=np.int32), w[part].ravel())],
                names=["row", "seen", "weights"],
            )

    return learn


def _chances(weights: np.ndarray, rows: np.ndarray, answers: np.ndarray, some: int = 8192) -> np.ndarray:
    """Log10 of the probability of each answer."""
    parts = [_probabilities(weights, rows[:, a : a + some])[np.arange(min(some, len(answers) - a)), answers[a : a + some]] for a in range(0, len(answers), some)]
    return np.log10(np.maximum(np.concatenate([np.zeros(0, np.float32), *parts]), 1e-30).astype(np.float64))


def _scorer(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        within = np.log10(model.slot_total)
        row = TaskContext.get().partitionId() << 33
        for ids, sizes, words in blocks(batches):
            count = model.seen(words)
            kinds, of_class, of_slot = features(words, sizes, model)
            counted = np.log10(np.maximum(count, 0) + 1.0)
            shift = _chances(model.weights, of_class, kinds)
            # a word that is its own class is certain within it
            shared = kinds > OWN
            slot = slots(words[shared])
            shift[~shared] -= counted[~shared]
            shift[shared] += _chances(model.weights, of_slot[:, shared], slot) - within[kinds[shared], slot]
            start = np.cumsum(sizes) - sizes
            add = lambda x: np.add.reduceat(x, start)
            at = np.repeat(np.arange(len(ids)), sizes)
            rare = np.flatnonzero(count < 0)
            order = rare[np.lexsort((words[rare], at[rare]))]
            doc, word = at[order], words[order]
            first = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(word, prepend=-1) != 0))
            times = np.diff(first, append=len(order))
            ends = np.concatenate([[0], np.searchsorted(doc[first], np.arange(len(ids)), "right")]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(row, row + len(ids))),
                    ids,
                    pa.array(sizes),
                    pa.array(add((count > 0).astype(np.int64))),
                    pa.array(add(counted)),
                    pa.array(add(shift)),
                    pa.ListArray.from_arrays(ends, word[first]),
                    pa.ListArray.from_arrays(ends, times.astype(np.int32)),
                ],
                names=["row", "doc_id", "n_tokens", "n_known", "counted", "shift", "words", "times"],
            )
            row += len(ids)

    return run
