"""Opaque fields come as written: cut out of the line by a plain reading and compared."""

import json
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from statuslake.functions.exact_json import exact_values, value_at
from statuslake.operators import quality
from statuslake.queries import lines

FIELDS = ("geo", "coordinates", "contributors")


class Written(str):
    """A number with its own spelling."""


def compact(value):
    """JSON text of a value that was read with numbers kept as text."""
    if isinstance(value, Written):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{compact(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def read(line):
    return json.loads(line, parse_float=Written, parse_int=Written)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_tables(spark, size):
    root = sf_dir(size)
    text = dict(zip(*pq.read_table(f"{root}/status_lines.parquet", columns=["line_id", "line"]).to_pydict().values()))
    rows = lines.opaque_fields(spark, root).collect()
    given = 0
    for r in rows:
        status = read(text[r.line_id])
        post = status.get("retweeted_status") or status
        want = [compact(post[f]) if post.get(f) is not None else None for f in FIELDS]
        assert [r[f] for f in FIELDS] == want
        given += want != [None] * 3
    assert given


def test_spelling_is_kept(spark):
    # Made-up lines with odd numbers, escapes, nesting and look-alike keys.
    cases = {
        '{"id_str":"1","geo" : {"a": [1.50, 1e3, -0.0E-2] , "b" : "\\u00e9 , }  \\" x"}}': '{"a":[1.50,1e3,-0.0E-2],"b":"\\u00e9 , }  \\" x"}',
        '{"geo":[[], {} ],"id_str":"1","x":{"geo":7}}': "[[],{}]",
        '{"id_str":"1","x":[{"geo":7}],"full_text":"\\"geo\\":8"}': None,
        '{"id_str":"1","geo":null}': None,
        '{"id_str":"1","geo":"null"}': '"null"',
        '{"id_str":"1","geo":" a  b "}': '" a  b "',
        '{"id_str":"1","geo":1.10,"retweeted_status":{"id_str":"2","user":{"geo":5},"geo":  2.20 }}': "2.20",
        '{"id_str":"1","geo":1.10,"retweeted_status":{"id_str":"2"}}': None,
        '{"id_str":"1","geo":1.10,"retweeted_status":null}': "1.10",
        '{"id_str":"1","geo":12345678901234567890.10}': "12345678901234567890.10",
    }
    df = spark.createDataFrame(list(enumerate(cases)), "line_id long, line string")
    got = quality.accepted_statuses(quality.classify_lines(df), keep=("line_id",))
    post_geo = F.when(F.col("retweeted_status").isNull(), F.col("geo")).otherwise(F.col("retweeted_status.geo"))
    assert dict(got.select("line_id", post_geo).collect()) == dict(enumerate(cases.values()))


def test_nested_values_of_any_shape(spark):
    rng = random.Random(3)

    def value(depth):
        kind = rng.randrange(6 if depth < 5 else 4)
        if kind == 4:
            return [value(depth + 1) for _ in range(rng.randrange(4))]
        if kind == 5:
            return {rng.choice(["a", "b", "{", '"', "k", "é\\"]) + str(i): value(depth + 1) for i in range(rng.randrange(4))}
        return [True, rng.choice([1, 2.5]), rng.choice(["", "a,b", "}]", 'q"\\', "\n"]), None][kind]

    values = [{"before": value(1), "k": value(1), "after": {"k": value(2)}} for _ in range(300)]
    texts = [(i, json.dumps(v, indent=rng.choice([None, 1]))) for i, v in enumerate(values)]
    found = exact_values(F.col("line"), ["k", "after.k"])
    rows = spark.createDataFrame(texts, "i long, line string").select("i", value_at(found, "k").alias("k"), value_at(found, "after.k").alias("deep")).collect()
    plain = lambda v: None if v is None else json.dumps(v, separators=(",", ":"))
    assert [(r.k, r.deep) for r in sorted(rows)] == [(plain(v["k"]), plain(v["after"]["k"])) for v in values]
