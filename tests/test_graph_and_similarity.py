"""Iterative graph jobs and near-duplicate search against brute-force answers."""

import itertools
import re

import numpy as np

from conftest import sf_dir
from statuslake.operators import graph, similarity
from statuslake.queries import archive, graphs, models


def _edges(spark):
    return graph.retweet_edges(archive.statuses(spark, sf_dir("sf0.01"))).toPandas()


def test_pagerank_matches_linear_solve(spark):
    e = _edges(spark)
    nodes = sorted(set(e.src) | set(e.dst))
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, d, wt in e.itertuples(index=False):
        w[idx[s], idx[d]] += wt
    out = w.sum(1)
    m = np.where(out[:, None] > 0, w / np.where(out[:, None] > 0, out[:, None], 1), 1.0 / n).T
    exact = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    got = {r.user_id: r.rank for r in graphs.retweet_pagerank(spark, sf_dir("sf0.01")).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[k] - exact[idx[k]]) / exact[idx[k]] for k in nodes) < 1e-4


def test_components_match_union_find(spark):
    e = _edges(spark)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in zip(e.src, e.dst):
        a, b = find(s), find(d)
        if a != b:
            parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    want = {}
    for members in groups.values():
        smallest = min(members, key=int)
        for m in members:
            want[m] = (smallest, len(members))
    got = {r.user_id: (r.component_id, r.component_size)
           for r in graphs.retweet_components(spark, sf_dir("sf0.01")).collect()}
    assert got == want


def test_label_propagation_on_two_cliques(spark):
    # Two made-up groups of accounts that retweet within the group, joined by one light edge.
    rows = [(a, b, 5) for a, b in itertools.permutations(["1", "2", "3"], 2)]
    rows += [(a, b, 5) for a, b in itertools.permutations(["7", "8", "9"], 2)]
    rows += [("3", "7", 1)]
    edges = spark.createDataFrame(rows, "src string, dst string, weight long")
    got = {r.node: r.community for r in graph.label_propagation(edges).collect()}
    assert got["1"] == got["2"] == got["3"]
    assert got["7"] == got["8"] == got["9"]
    assert got["1"] != got["7"]


def _shingles(text):
    words = [w for w in re.split(r"\s+", text.lower()) if w]
    if len(words) < 3:
        return set(words)
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}


def test_near_duplicates_against_all_pairs(spark):
    docs = models.original_texts(spark, sf_dir("sf0.01")).toPandas()
    sets = {r.id: _shingles(r.text) for r in docs.itertuples()}
    sets = {k: v for k, v in sets.items() if v}
    want = {}
    for a, b in itertools.combinations(sorted(sets, key=int), 2):
        sim = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if sim >= 0.8:
            want[(a, b)] = sim
    got = {(r.id_a, r.id_b): r.similarity for r in models.near_duplicate_texts(spark, sf_dir("sf0.01")).collect()}
    found = [k for k in want if k in got]
    assert len(found) >= 0.95 * len(want)
    for k, sim in got.items():
        a, b = k
        assert int(a) < int(b)
        true = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        assert true >= 0.7 and abs(true - sim) <= 0.05


def test_shingles_of_short_and_padded_text(spark):
    # Made-up texts: a short one, one with padding and repeated words.
    df = spark.createDataFrame([("1", "Hello  World"), ("2", "  a b a b a  ")], "id string, text string")
    words = df.select("id", similarity.words(df.text).alias("w"))
    got = {r.id: sorted(r.sh) for r in words.select("id", similarity.shingles(words.w).alias("sh")).collect()}
    assert got == {"1": ["hello", "world"], "2": ["a b a", "b a b"]}


def test_pairs_of_a_large_group_are_complete(spark):
    rows = spark.range(95).selectExpr("cast(id as string) id", "if(id < 90, 0, id) k")
    got = similarity.pairs_within(rows, ["k"], "id", block=7).where("x < y")
    assert got.count() == got.distinct().count() == 90 * 89 // 2


def test_copies_of_one_text_are_all_paired(spark):
    docs = spark.range(40).selectExpr("cast(id as string) id", "if(id < 30, 'one text that many accounts posted', concat('word ', id, ' alone')) text")
    got = {(int(r.id_a), int(r.id_b)) for r in similarity.near_duplicates(docs).collect()}
    assert got == {(a, b) for b in range(30) for a in range(b)}
