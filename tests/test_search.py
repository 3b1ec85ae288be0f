"""Searches from stored indexes against a plain reading of every text."""

import datetime as dt
import math
import re
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from conftest import sf_dir
from statuslake.operators import searches, word_index
from statuslake.queries import search

SIZES = ["sf0.01", "odd"]


def is_word(c):
    return c == "_" or unicodedata.category(c)[0] in "LN"


def words(text):
    return "".join(c if is_word(c) else " " for c in text).split(" ")


def words_of(text):
    return [w.lower() for w in words(text) if w]


def posts(root):
    """Id, text and hashtags of the post that each status refers to."""
    rows = pq.read_table(f"{root}/statuses.parquet", columns=["id_str", "full_text", "entities", "retweeted_status"]).to_pylist()
    for r in rows:
        p = r["retweeted_status"] or r
        yield p["id_str"], p["full_text"], [h["text"] for h in ((p["entities"] or {}).get("hashtags") or []) if h]


def holds(own, phrase):
    return any(own[i : i + len(phrase)] == phrase for i in range(len(own) - len(phrase) + 1))


@pytest.mark.parametrize("size", SIZES)
def test_phrases(spark, size):
    root = sf_dir(size)
    seen = [(i, words_of(t)) for i, t in {(i, t) for i, t, _ in posts(root)} if i is not None and t is not None]
    some = [w for _, w in sorted(seen)[:: max(1, len(seen) // 6)]]
    phrases = [*search.PHRASES, *{" ".join(w[a : a + n]) for w in some for a, n in ((0, 2), (3, 3), (1, 4), (2, 5)) if len(w) >= a + n}, "", "!"]
    want = {(p, i) for p in phrases for i, own in seen if words_of(p) and holds(own, words_of(p))}
    got = [tuple(r) for r in search.phrase_search(spark, root, phrases).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 5


def test_phrase_with_a_repeated_word(spark):
    # Made-up posts.
    rows = [("1", "No, no! Não NO no"), ("2", "no não no"), ("3", "no\nno"), ("4", "nono no"), ("5", None), (None, "no no")]
    table = spark.createDataFrame([(i, t, None) for i, t in rows], "id_str string, full_text string, retweeted_status struct<id_str:string,full_text:string>")
    found = word_index.find_phrases(word_index.position_index(table), ["no no"])
    assert sorted(r.post_id for r in found.collect()) == ["1", "3"]


@pytest.mark.parametrize("size", SIZES)
@pytest.mark.parametrize("query", [search.QUERY, "VELDRA disse", "de", "nowhere"])
def test_ranks(spark, size, query):
    root, texts = sf_dir(size), {}
    for i, text, _ in posts(root):
        if i is not None and text is not None:
            texts[i] = min(texts.get(i, text), text)
    bags = {i: Counter(words_of(t)) for i, t in texts.items()}
    mean = sum(b.total() for b in bags.values()) / len(bags)
    scores = defaultdict(float)
    for word in set(words_of(query)):
        n = sum(word in b for b in bags.values())
        for i, b in bags.items():
            if f := b[word]:
                scores[i] += math.log(1 + (len(bags) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * b.total() / mean))
    want = sorted(((round(s, 6), int(i)) for i, s in scores.items()), reverse=True)[:100]
    got = search.ranked_search(spark, root, query).collect()
    assert [r["rank"] for r in got] == list(range(1, len(want) + 1))
    assert [r.score for r in got] == pytest.approx([s for s, _ in want], abs=2e-6)
    assert sum(int(r.post_id) == i for r, (_, i) in zip(got, want)) >= len(want) - 2  # a rounding may swap neighbours


@pytest.mark.parametrize("size", SIZES)
def test_untagged_mentions(spark, size):
    root, tagged, texts = sf_dir(size), defaultdict(set), defaultdict(set)
    for i, text, tags in posts(root):
        for tag in tags:
            if tag:
                tagged[tag.lower()].add(i)
        if i is not None and text is not None:
            texts[i].add(text.lower())
    words_in = {i: {w for t in own for w in words(t)} for i, own in texts.items()}

    def mentions(i, tag):
        if all(map(is_word, tag)):
            return tag in words_in[i]
        around = lambda t, a: [c for c in (t[a - 1 : a], t[a + len(tag) : a + len(tag) + 1]) if c]
        return any(not any(map(is_word, around(t, m.start()))) for t in texts[i] for m in re.finditer(f"(?={re.escape(tag)})", t))

    want = {(tag, len(own - {None}), sum(i not in own and mentions(i, tag) for i in texts)) for tag, own in tagged.items()}
    assert {tuple(r) for r in search.untagged_mentions(spark, root).collect()} == want


def test_tags_with_other_signs(spark):
    # Made-up posts whose tags are no single words.
    schema = "id_str string, full_text string, entities struct<hashtags:array<struct<text:string>>>, retweeted_status struct<id_str:string,full_text:string,entities:struct<hashtags:array<struct<text:string>>>>"
    posts = [("1", "x", ["C++", "🎉", "a-b", "Rio"]), ("2", "love c++!", None), ("3", "c+++ and xc++", None), ("4", "so🎉", None), ("5", "🎉", None), ("6", "A-B, a-bc", None), ("7", "#RIO rios", [None, ""]), ("8", "b-a", None)]
    rows = [(i, t, {"hashtags": tags and [{"text": x} for x in tags]}, None) for i, t, tags in posts]
    got = {r.tag: (r.tagged, r.untagged) for r in word_index.untagged_mentions(spark.createDataFrame(rows * 2, schema)).collect()}
    assert got == {"c++": (1, 2), "🎉": (1, 1), "a-b": (1, 1), "rio": (1, 1)}


def test_shortfall_over_whole_days(spark):
    # Made-up statuses, one every six hours; the search returned the first and the last of them.
    at = lambda h: dt.datetime(2025, 9, 1) + dt.timedelta(hours=h)
    rows = [(str(i), "a Veldra!", at(6 * i).strftime("%a %b %d %H:%M:%S +0000 %Y"), None) for i in range(20)]
    archive_rows = spark.createDataFrame(rows * 2, "id_str string, full_text string, created_at string, retweeted_status struct<id_str:string,full_text:string>")
    schema = "id_str string, term string, collect_date date, searched_at timestamp"
    hits = spark.createDataFrame([("01", "VELDRA", at(0).date(), at(110)), ("18", "veldra", at(0).date(), at(110)), ("19", "veldra", at(0).date(), at(3))], schema)
    got = {r.searched_at: (r.span_start, r.expected, r.missed) for r in searches.search_shortfall(hits, archive_rows).collect()}
    assert got == {at(110): (at(6), 18, 16), at(3): (at(114), 0, 0)}
    assert searches.search_shortfall(hits.limit(0), archive_rows).count() == searches.search_shortfall(hits, archive_rows.limit(0)).count() == 0
