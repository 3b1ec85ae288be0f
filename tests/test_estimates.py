"""Approximate and learned reports meet their stated error bounds."""

import math
import random
import time
from collections import Counter

import numpy as np
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import functions as F

from conftest import sf_dir
from statuslake.operators import language
from statuslake.queries import archive, models


def test_distinct_actor_estimates_within_five_percent(spark):
    s = archive.statuses(spark, sf_dir("sf0.1"))
    exact = dict(s.groupBy("collect_date").agg(F.countDistinct("user.id_str")).collect())
    for r in archive.approx_distinct_actors_daily(spark, sf_dir("sf0.1")).collect():
        assert abs(r.actors - exact[r.collect_date]) <= 0.05 * exact[r.collect_date]


def test_sample_size_within_bounds(spark):
    s = archive.statuses(spark, sf_dir("sf0.1"))
    units = dict(s.select("collect_date", "id_str").distinct().groupBy("collect_date").count().collect())
    sample = archive.sample_statuses(spark, sf_dir("sf0.1"))
    got = dict(sample.groupBy("collect_date").count().collect())
    for day, n in units.items():
        k = got.get(day, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    assert sample.join(s.select("collect_date", "id_str"), ["collect_date", "id_str"], "left_anti").count() == 0
    assert sample.count() == sample.distinct().count()


def test_language_model_holdout_accuracy(spark):
    units = models.language_units(spark, sf_dir("sf0.01"))
    labelled = units.where(F.col("lang").isin(*language.LANGUAGES) & F.col("text").isNotNull())
    assert language.holdout_accuracy(labelled) >= 0.9
    preds = models.lang_prediction(spark, sf_dir("sf0.01"))
    assert preds.where(~F.col("lang").isin(*language.LANGUAGES)).count() == 0
    assert preds.count() == preds.select("id_str").distinct().count()


def test_language_model_equals_one_that_reads_every_text(spark, monkeypatch):
    monkeypatch.setattr(language, "HELD_GRAMS", 300)
    # Made-up texts.
    rng = random.Random(4)
    rows = [("en" if i % 3 else "pt", "".join(rng.choices("abcÉ 😀\n日", k=rng.randint(0, 60)))) for i in range(300)] + [("ja", ""), ("es", "x"), ("es", "x")]
    texts = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    grams = language.with_grams(texts, ["lang"])
    plain = Counter((r.lang, g) for r in grams.collect() for g in r.grams)
    assert {(r.lang, r.gram): r.n for r in language.gram_totals(texts).collect()} == plain
    model = language.train(texts, num_features=512)
    index, hashing, bayes, _ = model.stages
    every = NaiveBayes(featuresCol="features", labelCol="label", smoothing=0.5).fit(hashing.transform(index.transform(grams)))
    assert np.allclose(bayes.theta.toArray(), every.theta.toArray()) and np.allclose(bayes.pi.toArray(), every.pi.toArray())


def test_long_texts_take_no_more_time_per_character(spark):
    def seconds(texts):
        table = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
        start = time.monotonic()
        language.with_grams(table, []).selectExpr("sum(size(grams)) n", "max(grams[7]) g").collect()
        return time.monotonic() - start

    short = ["ab cd" * 200] * 200
    seconds(short)
    assert seconds(["".join(short)]) < 10 * seconds(short) + 5


def test_quantiles_rank_error(spark):
    from statuslake.operators.analytics import latest_value
    from statuslake.functions.fields import post_of
    s = archive.statuses(spark, sf_dir("sf0.1"))
    values = sorted(r.v for r in s.select(post_of("id_str").alias("p"), "collect_date", post_of("retweet_count").alias("rt"))
                    .groupBy("p").agg(latest_value("collect_date", F.col("rt")).alias("v")).where("v is not null").collect())
    n = len(values)
    for r in archive.approx_counter_quantiles(spark, sf_dir("sf0.1")).collect():
        lo = sum(1 for v in values if v < r.value)
        hi = sum(1 for v in values if v <= r.value)
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n
