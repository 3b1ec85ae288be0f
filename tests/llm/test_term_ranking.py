"""Ranked documents against the scores of all documents, on made-up texts."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from statuslake.llm import term_ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def bag(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def plain_ranks(docs, items, k):
    held = [(i, c) for i, t in docs if (c := bag(t))]
    n, length, holding = len(held), sum(c.total() for _, c in held), Counter(t for _, c in held for t in c)
    ranks = []
    for item, text in items:
        scores = []
        for doc_id, c in held:
            m = 50 + 50 * c.total() * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in bag(text) if t in c)
            if score > 0:
                scores.append((-score, doc_id))
        ranks += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(ranks)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["Tree", "river", "stone", "cloud", "É", "é", "日本", "x1", *(f"w{i}" for i in range(60))]
    some = lambda n: rng.choice([" ", ", ", "\x7f"]).join(rng.choices(words, weights=range(len(words), 0, -1), k=n))
    docs = [(i, some(rng.randint(1, 80))) for i in range(600)] + [(900 + i, "tree river w3") for i in range(40)] + [(990, "stone " * 30_000), (991, None), (992, ""), (993, "...")]
    items = [(i, some(rng.randint(1, 25))) for i in range(40)] + [(50, None), (51, "!"), (52, "unseen"), (53, "unseen river")]
    return docs, items


@pytest.mark.parametrize("block_terms, pass_chars", [(400_000, 5_000_000), (700, 300)])
def test_ranks_equal_the_scores_of_all(spark, texts, monkeypatch, block_terms, pass_chars):
    monkeypatch.setattr(term_ranking, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(term_ranking, "PASS_CHARS", pass_chars)
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in texts[0]], "doc_id long, text string, terms string, block int").repartition(3)
    items = spark.createDataFrame([(i, t, 7) for i, t in texts[1]], "item_id long, text string, rank int")
    index = term_ranking.index_documents(docs)
    assert sorted(map(tuple, term_ranking.rank_documents(index, items, k=7).collect())) == plain_ranks(*texts, 7)


def test_a_long_index_is_read_in_short_files(spark, texts, monkeypatch):
    monkeypatch.setattr(term_ranking, "BLOCK_TERMS", 200)
    docs = spark.createDataFrame(texts[0], "doc_id long, text string").coalesce(1)
    files = term_ranking.index_documents(docs).groupBy(F.input_file_name()).count().collect()
    assert len(files) > 5 and max(r["count"] for r in files) <= term_ranking.FILE_BLOCKS


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "c"), (3, "d"), (4, "e"), (None, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "A")], "item_id long, text string")
    got = term_ranking.rank_documents(term_ranking.index_documents(docs), items).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3] and sorted(str(r.doc_id) for r in got) == ["1", "1", "None"]
    assert term_ranking.rank_documents(term_ranking.index_documents(docs.limit(0)), items).count() == 0
    assert term_ranking.rank_documents(term_ranking.index_documents(docs), items.limit(0)).count() == 0


def test_bounds_hold_for_every_document():
    """A pair's own maximum lowers the bound, but never below a document's score."""
    import pyarrow as pa

    part = {
        "doc_ids": pa.array([1, 2, 3]), "terms": pa.array([0, 1], pa.int32()), "ends": pa.array([2, 4], pa.int32()),
        "places": pa.array([0, 1, 1, 2], pa.int32()), "impacts": pa.array([9, 1, 2, 8]), "pairs": pa.array([0], pa.int32()), "pair_most": pa.array([3]),
    }
    block = term_ranking.SearchBlock(part)
    assert block.bounds([1, 0], [(0, 1, 0)]) == [0, 8, 9] and block.bounds([1, 0], []) == [0, 8, 17]
