"""Run attempts, nested fields and day sketches against plain readings of the tables."""

import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from conftest import sf_dir
from statuslake.queries import lines

SIZES = ["sf0.01", "odd"]
EVENT = re.compile(r"\[ (.+?) \] \[(\d{4}-\d\d-\d\d)\] -> (?:Time (Start|End) +at|(ERROR) (?:Collect Full Data|Spark to S3 at) \d{4}-\d\d-\d\d) (\d\d:\d\d:\d\d)")


def plain_attempts(rows):
    runs = defaultdict(list)
    for path, _, line in sorted(rows):
        if m := EVENT.fullmatch(line.rstrip()):
            job, day, kind, error, clock = m.groups()
            own = runs[path, job, day]
            if kind == "Start":
                own.append([clock, None, 0])
            elif own and error:
                own[-1][2] += 1
            elif own and own[-1][1] is None:
                own[-1][1] = clock
    second = lambda c: sum(int(x) * n for x, n in zip(c.split(":"), (3600, 60, 1)))
    return {(*key, i, a, b, n, (second(b) - second(a)) % 86400 if b else None) for key, own in runs.items() for i, (a, b, n) in enumerate(own, 1)}


def plain_fields(value, path=()):
    kinds = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}
    inside = value.items() if isinstance(value, dict) else [(None, v) for v in value]
    for key, v in inside:
        own = (*path[:-1], path[-1] + "[]") if key is None else (*path, key)
        yield ".".join(own), kinds[type(v)]
        if isinstance(v, (dict, list)):
            yield from plain_fields(v, own)


def expected_fields(rows):
    count = Counter()
    for day, line in rows:
        try:
            value = json.loads(line)
        except ValueError:
            continue
        if isinstance(value, dict):
            count.update((str(day), *f) for f in set(plain_fields(value)))
    return {(*k, n) for k, n in count.items()}


@pytest.mark.parametrize("size", SIZES)
def test_nested_fields(spark, size):
    rows = [tuple(r.values()) for r in pq.read_table(f"{sf_dir(size)}/status_lines.parquet", columns=["collect_date", "line"]).to_pylist()]
    assert {(str(r[0]), *r[1:]) for r in lines.nested_field_inventory(spark, sf_dir(size)).collect()} == expected_fields(rows)
