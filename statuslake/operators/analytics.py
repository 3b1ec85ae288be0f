"""Aggregate reports over the status archive.

All of them aggregate with partial (map-side) combining, so a hot key such as
a viral post holding a tenth of all rows is reduced inside each task before
the shuffle.  Distinct counts use Spark's two-level plan, whose first shuffle
is keyed by the distinct value as well and therefore spreads hot groups.
Top-k per group uses a rank filter, which Spark executes as a per-partition
group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statuslake.functions.fields import RETWEETED, is_retweet, post_of
from statuslake.functions.text import client_name, fold_tag, mentions_term
from statuslake.functions.time import created_day, epoch_day, parse_created_at
from statuslake.operators.keys import id_number


def status_tags(statuses: DataFrame, keep=("collect_date", "id_str")) -> DataFrame:
    """One row per non-null hashtag entry of the outer status, folded to ``tag``."""
    return (statuses.select(*keep, F.explode("entities.hashtags.text").alias("text"))
            .where(F.col("text").isNotNull())
            .select(*keep, fold_tag(F.col("text")).alias("tag")))


def hashtag_daily_counts(statuses: DataFrame) -> DataFrame:
    """Per day and folded tag: distinct statuses using it and total list entries."""
    return (status_tags(statuses)
            .groupBy("collect_date", "tag")
            .agg(F.countDistinct("id_str").alias("statuses"), F.count(F.lit(1)).alias("mentions")))


def top_hashtags_per_day(statuses: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tags used by the most distinct statuses each day (ties by tag)."""
    daily = (status_tags(statuses).groupBy("collect_date", "tag")
             .agg(F.countDistinct("id_str").alias("statuses")))
    order = Window.partitionBy("collect_date").orderBy(F.desc("statuses"), F.asc("tag"))
    return (daily.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("collect_date", F.col("rank").cast("int"), "tag", "statuses"))


def hashtag_pairs(statuses: DataFrame) -> DataFrame:
    """Distinct statuses per unordered pair of different tags used together.

    A status's tag set is the union over its rows; pairs are generated inside
    each (small, text-bounded) set with array functions.
    """
    sets = (status_tags(statuses, keep=("id_str",)).distinct()
            .groupBy("id_str").agg(F.array_sort(F.collect_list("tag")).alias("tags")))
    pairs = sets.select(
        "id_str",
        F.explode(F.filter(
            F.flatten(F.transform("tags", lambda a: F.transform("tags", lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b"))))),
            lambda p: p["tag_a"] < p["tag_b"],
        )).alias("pair"),
    )
    return (pairs.groupBy(F.col("pair.tag_a").alias("tag_a"), F.col("pair.tag_b").alias("tag_b"))
            .agg(F.count(F.lit(1)).alias("statuses")))


def client_share(statuses: DataFrame) -> DataFrame:
    """Rows per day and posting client, with the client's share of the day."""
    counts = (statuses.select("collect_date", client_name(F.col("source")).alias("client"))
              .groupBy("collect_date", "client").agg(F.count(F.lit(1)).alias("rows")))
    day = Window.partitionBy("collect_date")
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(day))


def lang_daily(statuses: DataFrame) -> DataFrame:
    """Rows and distinct statuses per day and stored language code (null is a group)."""
    return (statuses.groupBy("collect_date", "lang")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("id_str").alias("statuses")))


def user_activity(statuses: DataFrame) -> DataFrame:
    """Per acting account: statuses, retweets, originals, active days and span."""
    acts = statuses.where(F.col("user.id_str").isNotNull()).select(
        F.col("user.id_str").alias("user_id"), "id_str", "collect_date",
        F.when(is_retweet(), F.col("id_str")).alias("rt_id"))
    out = acts.groupBy("user_id").agg(
        F.countDistinct("id_str").alias("statuses"),
        F.countDistinct("rt_id").alias("retweets"),
        F.countDistinct("collect_date").alias("active_days"),
        F.min("collect_date").alias("first_collect_date"),
        F.max("collect_date").alias("last_collect_date"))
    return out.select("user_id", "statuses", "retweets", (F.col("statuses") - F.col("retweets")).alias("originals"),
                      "active_days", "first_collect_date", "last_collect_date")


def place_counts(statuses: DataFrame) -> DataFrame:
    """Distinct posts and referring rows per tagged place name of the referred post."""
    return (statuses.select(post_of("place.full_name").alias("place"), post_of("id_str").alias("post_id"))
            .where(F.col("place").isNotNull())
            .groupBy("place").agg(F.countDistinct("post_id").alias("posts"), F.count(F.lit(1)).alias("rows")))


def late_statuses(statuses: DataFrame, late_days: int = 2) -> DataFrame:
    """Per collect day: distinct timed statuses, those collected ``late_days`` or more
    days after posting, and the largest lag."""
    pairs = (statuses.select("collect_date", "id_str", created_day(F.col("created_at")).alias("created_day"))
             .where(F.col("created_day").isNotNull())
             .groupBy("collect_date", "id_str").agg(F.max("created_day").alias("created_day")))
    lag = F.datediff("collect_date", "created_day")
    return pairs.groupBy("collect_date").agg(
        F.count(F.lit(1)).alias("timed"),
        F.count(F.when(lag >= late_days, True)).alias("late"),
        F.max(lag).cast("int").alias("max_lag"))


def term_matches(statuses: DataFrame, terms, keep=("collect_date", "id_str")) -> DataFrame:
    """One row per status row and watched term its referred post mentions as a word."""
    text = post_of("full_text")
    hits = F.array_compact(F.array(*[F.when(mentions_term(text, t), F.lit(t)) for t in terms]))
    return statuses.select(*keep, post_of("id_str").alias("post_id"), F.explode(hits).alias("term"))


def term_daily_mentions(statuses: DataFrame, terms) -> DataFrame:
    """Per day and watched term: matching rows, distinct statuses and distinct posts."""
    return (term_matches(statuses, terms)
            .groupBy("collect_date", "term")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("id_str").alias("statuses"),
                 F.countDistinct("post_id").alias("posts")))


def daily_volume(statuses: DataFrame) -> DataFrame:
    """Per day: rows, distinct statuses, retweet rows, distinct actors and referred posts."""
    return statuses.groupBy("collect_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("id_str").alias("statuses"),
        F.count(F.when(is_retweet(), True)).alias("retweets"),
        F.countDistinct("user.id_str").alias("actors"),
        F.countDistinct(post_of("id_str")).alias("posts"))


def retweets_per_post(statuses: DataFrame) -> DataFrame:
    """Per original post: retweet rows, distinct retweets and retweeters, and span."""
    return (statuses.where(is_retweet())
            .groupBy(F.col(f"{RETWEETED}.id_str").alias("post_id"))
            .agg(F.count(F.lit(1)).alias("retweet_rows"),
                 F.countDistinct("id_str").alias("retweets"),
                 F.countDistinct("user.id_str").alias("retweeters"),
                 F.min("collect_date").alias("first_collect_date"),
                 F.max("collect_date").alias("last_collect_date")))


def top_retweeted_posts(statuses: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` posts retweeted by the most distinct statuses (ties by id as a number)."""
    daily = (statuses.where(is_retweet())
             .groupBy("collect_date", F.col(f"{RETWEETED}.id_str").alias("post_id"))
             .agg(F.countDistinct("id_str").alias("retweets")))
    order = Window.partitionBy("collect_date").orderBy(
        F.desc("retweets"), id_number(F.col("post_id")).asc_nulls_last(), F.asc("post_id"))
    return (daily.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("collect_date", F.col("rank").cast("int"), "post_id", "retweets"))


def self_retweets(statuses: DataFrame) -> DataFrame:
    """Rows where an account retweets its own post (repeats kept)."""
    actor, author = F.col("user.id_str"), F.col(f"{RETWEETED}.user.id_str")
    return (statuses.where(actor.isNotNull() & author.isNotNull() & (actor == author))
            .select("id_str", "collect_date", actor.alias("user_id"), F.col(f"{RETWEETED}.id_str").alias("post_id")))


def post_counter_timeline(statuses: DataFrame) -> DataFrame:
    """Per post and day: observations, largest counters and the retweet gain since
    the post's previous observed day (the window spans one post's days only)."""
    daily = (statuses.select(post_of("id_str").alias("post_id"), "collect_date",
                             post_of("retweet_count").alias("rt"), post_of("favorite_count").alias("fav"))
             .groupBy("post_id", "collect_date")
             .agg(F.count(F.lit(1)).alias("observations"), F.max("rt").alias("retweet_count"),
                  F.max("fav").alias("fav_count")))
    prev = F.lag("retweet_count").over(Window.partitionBy("post_id").orderBy("collect_date"))
    return daily.withColumn("retweet_gain", F.col("retweet_count") - prev)


def latest_value(date_col: str, value) -> F.Column:
    """Aggregate: the largest non-null ``value`` on the latest ``date_col`` of the group.

    Structs compare field by field with nulls lowest, so the maximum of
    ``(date, value)`` is the latest date and, within it, the largest value;
    it is null only if every value on that date is null.  Being a plain
    ``max`` it combines partially inside each task.
    """
    return F.max(F.struct(F.col(date_col).alias("d"), value.alias("v"))).getField("v")


def day_maxima(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The largest ``values`` per ``keys`` and collect day, with the number of ``rows``.

    Numbers are reduced by a hash aggregation, so the struct comparisons that pick the
    latest day sort few rows.
    """
    return rows.groupBy(*keys, "collect_date").agg(*[F.max(v).alias(v) for v in values], F.count(F.lit(1)).alias("rows"))


def posts_latest(statuses: DataFrame) -> DataFrame:
    """One row per referred post with its latest counters and observation span."""
    obs = statuses.select(post_of("id_str").alias("id"), post_of("user.id_str").alias("user_id"), "collect_date",
                          post_of("retweet_count").alias("rt"), post_of("favorite_count").alias("fav"))
    return day_maxima(obs, ["id", "user_id"], ["rt", "fav"]).groupBy("id").agg(
        # Latest observation's author; among same-day observations the largest non-null id.
        F.max_by("user_id", F.struct("collect_date", "user_id")).alias("user_id"),
        F.sum("rows").alias("observations"),
        F.min("collect_date").alias("first_collect_date"),
        F.max("collect_date").alias("last_collect_date"),
        latest_value("collect_date", F.col("rt")).alias("retweet_count"),
        latest_value("collect_date", F.col("fav")).alias("fav_count"))


def actor_weekly_retention(statuses: DataFrame) -> DataFrame:
    """Weekly cohorts of acting accounts (weeks start on Monday) and their return."""
    activity = (statuses.where(F.col("user.id_str").isNotNull())
                .select(F.col("user.id_str").alias("actor"),
                        F.date_trunc("week", F.col("collect_date")).cast("date").alias("week"))
                .distinct())
    cohort = F.min("week").over(Window.partitionBy("actor"))
    counts = (activity.withColumn("cohort_week", cohort)
              .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
              .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("users")))
    size = F.max(F.when(F.col("week_offset") == 0, F.col("users"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_size", size)


def approx_distinct_actors_daily(statuses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct acting accounts per day (relative sd ``rsd``)."""
    return statuses.groupBy("collect_date").agg(
        F.approx_count_distinct("user.id_str", rsd).alias("actors"))


def top_hashtags(statuses: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most mentioned tags over the archive.

    Counts are exact: the per-tag aggregate combines map-side, so its shuffle
    is bounded by distinct tags per task, and the top-k runs as a partial
    per-task limit.
    """
    return (status_tags(statuses, keep=()).groupBy("tag").agg(F.count(F.lit(1)).alias("mentions"))
            .orderBy(F.desc("mentions"), F.asc("tag")).limit(k))


def counter_quantiles(statuses: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of each post's last observed retweet count.

    ``percentile_approx`` with ``accuracy`` keeps rank error below N/accuracy.
    """
    values = (statuses.select(post_of("id_str").alias("post_id"), "collect_date",
                              post_of("retweet_count").alias("rt"))
              .groupBy("post_id").agg(latest_value("collect_date", F.col("rt")).alias("value"))
              .where(F.col("value").isNotNull()))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = values.agg(F.percentile_approx("value", qs, accuracy).alias("values"))
    return agg.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("values").alias("value")))).select(
        F.col("q").cast("double"), F.col("value").cast("bigint"))


def sample_units(statuses: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Bernoulli sample of distinct (collect_date, id_str) units.

    The draw is a hash of the unit and ``seed``, so every row of a unit gets the
    same draw, rows are filtered before the (then tiny) de-duplication, and a
    rerun with the same seed returns the same sample.
    """
    bits = F.xxhash64(F.lit(seed), F.col("collect_date"), F.col("id_str")).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    draw = bits / F.lit(float(2 ** 63))
    return statuses.where(draw < fraction).select("collect_date", "id_str").distinct()


def created_at_parse(statuses: DataFrame) -> DataFrame:
    """Parsed ``created_at`` with its UTC day and lag to the collect day."""
    ts = parse_created_at(F.col("created_at"))
    return statuses.select("id_str", "collect_date", ts.alias("created_ts")).select(
        "id_str", "collect_date", "created_ts", epoch_day(F.col("created_ts")).alias("created_day")
    ).withColumn("lag_days", F.datediff("collect_date", "created_day").cast("int"))


def hashtag_trend_changes(statuses: DataFrame) -> DataFrame:
    """Per collect day but the first, and tag used on it or the day before: how many more
    distinct statuses used the tag than on the previous day that has any status."""
    counts = hashtag_daily_counts(statuses).select("collect_date", "tag", "statuses")
    # one row per collect day: the window holds as many rows as there are days
    days = statuses.select("collect_date").distinct().select(
        "collect_date", F.lead("collect_date").over(Window.orderBy("collect_date")).alias("next"),
        F.lag("collect_date").over(Window.orderBy("collect_date")).alias("before"))
    none = F.lit(0).cast("long")
    now = counts.join(days.where("before is not null"), "collect_date").select("collect_date", "tag", "statuses", none.alias("previous"))
    past = counts.join(days.where("next is not null"), "collect_date").select(
        F.col("next").alias("collect_date"), "tag", none.alias("statuses"), F.col("statuses").alias("previous"))
    both = now.union(past).groupBy("collect_date", "tag").agg(F.sum("statuses").alias("statuses"), F.sum("previous").alias("previous_statuses"))
    return both.withColumn("change", F.col("statuses") - F.col("previous_statuses"))
