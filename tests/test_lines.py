"""Raw-line validation against an independent Python reading of each line."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from statuslake.operators import quality
from statuslake.queries import lines as line_reports

COUNTERS = ("retweet_count", "favorite_count", "friends_count", "followers_count", "favourites_count")
FLAGS = ("verified", "geo_enabled", "is_quote_status", "favorited", "retweeted")


def _well_typed(value, key=None) -> bool:
    if isinstance(value, dict):
        return all(_well_typed(v, k) for k, v in value.items() if k not in ("geo", "coordinates", "contributors"))
    if key in COUNTERS:
        return value is None or (isinstance(value, int) and not isinstance(value, bool))
    if key in FLAGS:
        return value is None or isinstance(value, bool)
    if key in ("user", "retweeted_status", "place", "entities"):
        return value is None or isinstance(value, dict)
    return True


def python_verdict(line: str) -> str:
    if not line.strip():
        return "blank"
    try:
        obj = json.loads(line)
    except ValueError:
        return "malformed"
    if not isinstance(obj, dict) or not _well_typed(obj):
        return "malformed"
    return "accepted" if isinstance(obj.get("id_str"), str) and obj["id_str"] else "no_id"


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_verdicts_match_python_reading(spark, size):
    path = f"{sf_dir(size)}/status_lines.parquet"
    table = pq.read_table(path, columns=["line_id", "line"]).to_pylist()
    want = {r["line_id"]: python_verdict(r["line"]) for r in table}
    got = {r.line_id: r.verdict for r in quality.classify_lines(spark.read.parquet(path)).select("line_id", "verdict").collect()}
    diff = [(k, want[k], got[k]) for k in want if want[k] != got[k]]
    assert not diff, diff[:10]
    assert Counter(want.values())["accepted"] > 0


def test_odd_lines(spark):
    # Made-up lines covering each verdict.
    rows = [
        (1, '{"id_str": "10", "retweet_count": 3}'),
        (2, '{"id_str": "11", "retweet_count": "100+"}'),
        (3, '{"id_str": "12"} {"id_str": "13"}'),
        (4, "{}"),
        (5, '{"errors": [{"code": 144}]}'),
        (6, "<html><body>503</body></html>"),
        (7, '{"id_str": "14", "text": "cut'),
        (8, " \t "),
        (9, ""),
        (10, '{"id_str": ""}'),
        (11, '{"id_str": "15", "retweeted_status": {"id_str": "1", "retweet_count": "x"}}'),
        (12, '  {"id_str": "16", "geo": {"type": "Point", "coordinates": [1.5, 2.25]}}  '),
    ]
    df = spark.createDataFrame(rows, "line_id long, line string")
    got = dict(quality.classify_lines(df).select("line_id", "verdict").collect())
    assert got == {1: "accepted", 2: "malformed", 3: "malformed", 4: "no_id", 5: "no_id", 6: "malformed",
                   7: "malformed", 8: "blank", 9: "blank", 10: "no_id", 11: "malformed", 12: "accepted"}
    geo = quality.accepted_statuses(quality.classify_lines(df), keep=("line_id",)).where("line_id = 12").first().geo
    assert geo == '{"type":"Point","coordinates":[1.5,2.25]}'


def test_strict_mode_fails_on_malformed(spark):
    with pytest.raises(Exception, match="malformed status line"):
        line_reports.parse_statuses(spark, sf_dir("sf0.01"), strict=True).collect()


def test_quarantine_law(spark):
    c = quality.classify_lines(spark.read.parquet(f"{sf_dir('sf0.01')}/status_lines.parquet"))
    counts = dict(c.groupBy("verdict").count().collect())
    accepted, rejects = quality.quarantine(spark.read.parquet(f"{sf_dir('sf0.01')}/status_lines.parquet"))
    non_blank = c.where(F.col("verdict") != "blank").count()
    assert accepted.count() + rejects.count() == non_blank == sum(v for k, v in counts.items() if k != "blank")
