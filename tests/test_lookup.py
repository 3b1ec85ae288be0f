"""Lookups by id read few rows; a hub's links are shared out."""

from pyspark.sql import functions as F

from conftest import sf_dir
from statuslake.operators import components
from statuslake.plans import lookup
from statuslake.queries import archive


def scanned_rows(df):
    """Rows that the scan of a plan without shuffles gave, after running it."""
    plan = df._jdf.queryExecution().executedPlan()
    while not plan.children().isEmpty():
        plan = plan.children().head()
    return plan.metrics().get("numOutputRows").get().value()


def test_lookup_skips_most_row_groups(spark, tmp_dir):
    table = archive.statuses(spark, sf_dir("sf0.01"))
    rows = table.unionByName(table.withColumn("id_str", F.concat(F.lit("7"), "id_str"))).unionByName(table.withColumn("id_str", F.concat(F.lit("8"), "id_str")))
    lookup.write_lookup(rows, f"{tmp_dir}/t", group_bytes=50_000)
    ids = table.where("id_str is not null").select("id_str").distinct().orderBy(F.xxhash64("id_str")).limit(40)
    for some, share in ((ids.limit(2), 0.2), (ids, 1)):
        found = lookup.look_up(spark, f"{tmp_dir}/t", some)
        assert sorted(map(str, found.collect())) == sorted(map(str, rows.join(some, "id_str", "left_semi").select(rows.columns).collect()))
        assert scanned_rows(found) <= share * rows.count()
    assert lookup.look_up(spark, f"{tmp_dir}/t", ids.limit(0)).count() == 0


def test_many_ids_are_joined(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(lookup, "FEW", 3)
    table = archive.statuses(spark, sf_dir("sf0.001"))
    lookup.write_lookup(table, f"{tmp_dir}/t")
    assert lookup.look_up(spark, f"{tmp_dir}/t", table).count() == table.where("id_str is not null").count()


def test_links_of_a_hub_are_split(spark):
    # A made-up hub with most of the links.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        hub = spark.range(1, 300_000).repartition(8).select(F.lit(10**9).alias("a"), F.col("id").alias("b"))
        joined = components._small_star(components.stored(hub, "hub"))
        joined.collect()
        assert "isSkew=true" in joined._jdf.queryExecution().executedPlan().toString().replace("skew=true", "isSkew=true")
        assert components.connected_components(hub).where("component <> 1").count() == 0
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
