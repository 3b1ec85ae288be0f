"""Runs of words against a search of all periods, on made-up texts."""

import hashlib
import random

import numpy as np

from statuslake.llm import word_runs


def plain_runs(words):
    """Every period is tried at every place."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((a, b - a, q) for (a, b), q in found.items()), key=lambda r: (r[0], r[2]))


def made_up_words(rng, letters="abcdefghi"):
    words = []
    for _ in range(rng.randint(0, 8)):
        part = [rng.choice(letters[: rng.choice([2, 3, 9])]) for _ in range(rng.randint(1, 20))]
        words += (part * 9)[: int(len(part) * rng.choice([1, rng.uniform(2, 8)]))]
    return words


def test_runs_equal_a_search_of_all_periods():
    rng, total = random.Random(1), 0
    for _ in range(400):
        texts = [made_up_words(rng) for _ in range(rng.randint(1, 4))]
        want = [plain_runs(t) for t in texts]
        assert word_runs.runs_of([np.array([ord(w) for w in t], np.int64) for t in texts]) == want
        total += sum(map(len, want))
    assert total > 500


def test_tables(spark, monkeypatch):
    rng = random.Random(2)
    texts = [None, "", " \n", "a", "a " * 5, "a " * 6, "É é " * 4, "a\x1cb " * 7, "x y z " * 20_000, *(rng.choice([" ", "\n\t"]).join(made_up_words(rng)) for _ in range(80))]
    rows = [*enumerate(texts), (3, "b " * 9), (3, "b " * 9), (None, "c " * 9)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, runs string, start int").repartition(3)
    got = word_runs.summary(word_runs.find_word_runs(docs)).collect()

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    def expected(doc_id, text):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words) if len(words) < 10_000 else [(0, 60_000, 3)]
        repeated = {i for a, n, q in runs for i in range(a + q, a + n)}
        top = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2])) if runs else (None,) * 3
        return (
            str(doc_id), len(runs), *map(str, top), str(1000 * top[1] // top[2] if runs else None),
            digest("".join(f"{a},{n},{q}\n" for a, n, q in runs)), digest(" ".join(w for i, w in enumerate(words) if i not in repeated)),
        )

    assert sorted((str(r[0]), r[1], *map(str, r[2:6]), *r[6:]) for r in got) == sorted(expected(*r) for r in rows)
    assert word_runs.find_word_runs(docs.limit(0)).count() == 0
