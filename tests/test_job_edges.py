"""Cases at the edges of the jobs: long chains, recovery files, empty days, folder tables, odd text."""

import datetime as dt

import pytest
from statuslake.operators import graph, quality

DAY = dt.date(2025, 10, 20)


def test_long_chain_is_one_component(spark):
    # A made-up chain whose smallest id is at its end, beside a pair of its own.
    pairs = [(str(i), str(i + 1), 1) for i in range(2, 300)] + [("300", "1", 1), ("900", "901", 1)]
    found = graph.connected_components(spark.createDataFrame(pairs, "src string, dst string, weight long"))
    got = {int(r.node): int(r.component) for r in found.collect()}
    assert got == {**{i: 1 for i in range(1, 301)}, 900: 900, 901: 900}


def test_pagerank_of_a_slow_graph_converges(spark):
    # Two accounts that retweet one another keep their equal ranks; a third feeds them.
    edges = spark.createDataFrame([("1", "2", 1), ("2", "1", 1), ("3", "1", 1)], "src string, dst string, weight long")
    got = {r.node: r["rank"] for r in graph.pagerank(edges).collect()}
    low = 0.05
    one = (low + 0.85 * low + 0.85 * low) / (1 - 0.85**2)
    assert got["3"] == pytest.approx(low)
    assert got["1"] == pytest.approx(one, rel=1e-4)
    assert got["2"] == pytest.approx(low + 0.85 * one, rel=1e-4)


def _lines(spark, rows):
    """Made-up landed lines: folder, kind of file, day and text."""
    rows = [(i, f"raw/{folder}/output_json_{kind}_{day}.txt", day, text) for i, (folder, kind, day, text) in enumerate(rows)]
    return spark.createDataFrame(rows, "line_id long, file_name string, collect_date date, line string")


@pytest.mark.parametrize("line, verdict", [
    ('{"id_str": "9"}] tail', "malformed"), ('{"id_str": "9"} tail', "malformed"), ("{'id_str': '9'}", "malformed"),
    ('{"id_str": 9}', "malformed"), ('{"id_str": "9", "lang": 5}', "malformed"), ('{"id_str": "9", "user": {"name": true}}', "malformed"),
    ('{"id_str": "9"}, {"a": 1}', "malformed"), ('{"id_str": "9", "lang": null}', "accepted"), (' {"id_str": "9"} ', "accepted"),
    ('{"id_str": "9", "other": {"lang": 5}}', "accepted"), ('{"id_str": "9", "full_text": "\\"lang\\": 5"}', "accepted"), ('{"id_str": ""}', "no_id"),
])
def test_strict_verdicts(spark, line, verdict):
    # Made-up lines, some deliberately corrupted.
    lines = spark.createDataFrame([(line,)], "line string")
    assert quality.classify_lines(lines).first().verdict == verdict
