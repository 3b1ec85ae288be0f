"""Scores the toxicity of whole texts with a factorization machine over hashed terms.

Terms are the distinct words of a text and their first four, five and six letters, so that
inflected forms count too.  Besides a weight for each term, the machine learns a short
vector; the product of two vectors is the weight of the pair.  That catches texts that only
a combination makes toxic, such as an insult beside the mention of a group, and spares
texts that hold just one of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


WORD = re.compile(r"\w+")
STEMS = (4, 5, 6)


@dataclass
class ToxicityModel:
    """``terms`` (sorted hashes) with their values, weights and pair vectors."""

    terms: np.ndarray
    value: np.ndarray
    weight: np.ndarray
    vector: np.ndarray
    bias: float

    def logits(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log-odds of texts given as indices into ``terms``."""
        size = np.array([len(t) for t in texts])
        index = np.concatenate([np.empty(0, np.int64), *texts]).astype(np.int64)
        at = np.repeat(np.arange(len(texts)), size)
        x = self.value[index]
        vx = self.vector[index] * x[:, None]
        linear = np.bincount(at, self.weight[index] * x, len(texts))
        pairs = np.zeros(len(texts))
        for k in range(self.vector.shape[1]):
            pairs += np.bincount(at, vx[:, k], len(texts)) ** 2 - np.bincount(at, vx[:, k] ** 2, len(texts))
        return self.bias + linear + pairs / 2


def terms_of(word: str) -> list[int]:
    """Hashes of a word and of its stems, below 2**63."""
    stems = [f"{word[:n]}-" for n in STEMS if len(word) > n]
    return [xxhash.xxh64_intdigest(t, 42) >> 1 for t in (word, *stems)]


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> ToxicityModel:
    """Fit on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    Learns from at most ``sample`` rows of either label, chosen by a hash of ``doc_id``, and
    corrects for the share of each label among all rows.  Rows whose label or ``doc_id`` is
    null are left out.  Without rows of both labels, every score is the share of toxic rows.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
    total = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    chosen = [labels.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for y in (0, 1)]
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("text", "toxic")

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = ({t for w in set(WORD.findall((x.as_py() or "").lower())) for t in terms_of(w)} for x in batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(map(list, found), pa.list_(pa.int64())), batch.column("toxic")], names=["terms", "toxic"])

    table = rows.mapInArrow(terms, "terms array<long>, toxic int").toArrow()
    toxic = table.column("toxic").to_numpy()
    found = [t.values.to_numpy() for t in table.column("terms")]
    if len(set(toxic.tolist())) < 2:
        share = np.clip(total.get(1, 0) / max(1, sum(total.values())), 1e-6, 1 - 1e-6)
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), np.empty(0), np.empty((0, 1)), float(np.log(share / (1 - share))))
    model = _fit(found, toxic)
    # the sample holds the labels in another ratio than the rows do
    model.bias += float(np.log(total[1] / total[0]) - np.log(toxic.mean() / (1 - toxic.mean())))
    return model


def _fit(found: list[np.ndarray], toxic: np.ndarray, factors: int = 4, rounds: int = 20, seed: int = 7) -> ToxicityModel:
    every = np.concatenate(found)
    terms, index = np.unique(every, return_inverse=True)
    at = np.repeat(np.arange(len(found)), [len(t) for t in found])
    seen = np.bincount(index, minlength=len(terms))
    bad = np.bincount(index, toxic[at], len(terms))
    # terms that lean to one label beyond chance, and common ones, whose pairs may tell more
    share = toxic.mean()
    lean = np.abs(bad - share * seen) / np.sqrt(share * (1 - share) * seen + 1)
    kept = np.flatnonzero((lean >= 4) | (seen >= 0.01 * len(found)))
    place = np.full(len(terms), -1)
    place[kept] = np.arange(len(kept))
    texts = [p[p >= 0] for p in np.split(place[index], np.cumsum([len(t) for t in found])[:-1])]
    rng = np.random.default_rng(seed)
    model = ToxicityModel(terms[kept], np.where(lean[kept] >= 4, 1.0, 0.2), np.zeros(len(kept)), rng.normal(0, 0.05, (len(kept), factors)), 0.0)
    past_w, past_v = np.full(len(kept), 1e-2), np.full((len(kept), factors), 1e-2)
    for _ in range(rounds):
        for some in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // 64)):
            batch = [texts[i] for i in some]
            size = np.array([len(t) for t in batch])
            if not size.sum():
                continue
            error = 1 / (1 + np.exp(-np.clip(model.logits(batch), -30, 30))) - toxic[some]
            i, row = np.concatenate(batch), np.repeat(np.arange(len(batch)), size)
            x, e = model.value[i], error[row] / len(batch)
            used, back = np.unique(i, return_inverse=True)
            grad = np.bincount(back, e * x) + 1e-4 * model.weight[used]
            past_w[used] += grad**2
            moves = []
            for k in range(factors):
                v = model.vector[i, k] * x
                own = np.bincount(back, e * x * (np.bincount(row, v, len(batch))[row] - v)) + 1e-4 * model.vector[used, k]
                past_v[used, k] += own**2
                moves.append(own / np.sqrt(past_v[used, k]))
            model.weight[used] -= 0.1 * grad / np.sqrt(past_w[used])
            model.vector[used] -= 0.03 * np.stack(moves, 1)
            model.bias -= 0.1 * error.mean()
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of a text column; a null text scores like an empty one."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        none = np.empty(0, np.int64)
        known = {int(t): i for i, t in enumerate(model.terms)}
        telling: dict[str, list[int]] = {}
        plain: set[str] = set()  # words without a term of the model
        for batch in batches:
            texts = []
            for text in batch:
                found: set[int] = set()
                for word in set(WORD.findall((text.as_py() or "").lower())) - plain:
                    if word not in telling:
                        own = [known[t] for t in terms_of(word) if t in known]
                        if not own:
                            plain.add(word)
                            continue
                        telling[word] = own
                    found.update(telling[word])
                texts.append(np.fromiter(found, np.int64) if found else none)
            if len(plain) + len(telling) > 1_000_000:
                plain.clear()
                telling.clear()
            yield pa.array(1 / (1 + np.exp(-np.clip(model.logits(texts), -500, 500))))

    return score(text)
