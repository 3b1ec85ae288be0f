"""Keyed tables built from repeated observations: users, posts and the archive itself.

A user or post is observed many times (every status carries a snapshot of its
user; every retweet carries its original).  The reductions here pick the
winning observation with ``max``/``max_by`` over an ordering struct, which
combine partially inside each task, so a hot key (a viral post, a bot) does not
land whole in one task.  Windows only ever run over one key's days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statuslake.functions.fields import post_of
from statuslake.functions.time import parse_created_at
from statuslake.operators.analytics import day_maxima, latest_value
from statuslake.operators.keys import id_key
from statuslake.operators.normalize import users
from statuslake.schema import USER, USER_COLUMNS, USERS_MAP


def user_snapshots(statuses: DataFrame, run_ts="2000-01-01 00:00:00") -> DataFrame:
    """Every author and actor users row, dated by collect day and status time."""
    rows = users(statuses.withColumn("_created_ts", parse_created_at(F.col("created_at"))), run_ts,
                 keep=["collect_date", "_created_ts"])
    return rows.withColumnRenamed("_created_ts", "status_ts").drop("request_datetime")


def _snapshot_order() -> Column:
    return F.struct(F.col("status_ts"), F.col("followers_count"), F.col("favourites_count"), F.col("friends_count"))


def day_snapshots(snapshots: DataFrame) -> DataFrame:
    """One snapshot per user and day: from the latest status, ties by larger
    followers, favourites and friends counts."""
    payload = F.struct(*[F.col(c) for c in USER_COLUMNS])
    return (snapshots.groupBy("id", "collect_date")
            .agg(F.max_by(payload, _snapshot_order()).alias("u"), F.count(F.lit(1)).alias("rows"))
            .select("id", "collect_date", "rows", *[F.col(f"u.{c}").alias(c) for c in USER_COLUMNS if c != "id"]))


def users_latest(snapshots: DataFrame) -> DataFrame:
    """One row per user id with its span, snapshot count and last day's profile."""
    order = F.struct(F.col("collect_date"), _snapshot_order())
    last = F.max_by(F.struct("followers_count", "screen_name", "description"), order)
    return (snapshots.groupBy("id")
            .agg(F.min("collect_date").alias("first_seen"), F.max("collect_date").alias("last_seen"),
                 F.count(F.lit(1)).alias("snapshots"), last.alias("u"))
            .select("id", "first_seen", "last_seen", "snapshots",
                    F.col("u.followers_count").alias("followers_count"),
                    F.col("u.screen_name").alias("screen_name"), F.col("u.description").alias("description")))


def follower_growth(snapshots: DataFrame) -> DataFrame:
    """Follower change between each user's first and last day with a known count."""
    days = day_snapshots(snapshots).where(F.col("followers_count").isNotNull())
    out = days.groupBy("id").agg(
        F.min("collect_date").alias("first_day"), F.max("collect_date").alias("last_day"),
        F.min_by("followers_count", "collect_date").alias("followers_first"),
        F.max_by("followers_count", "collect_date").alias("followers_last"))
    return out.withColumn("change", F.col("followers_last") - F.col("followers_first"))


PROFILE_COLUMNS = ["name", "screen_name", "description", "location"]


def profile_history(snapshots: DataFrame, columns=PROFILE_COLUMNS) -> DataFrame:
    """Versioned profile history: a new version on each day whose profile differs
    (null-safe) from the previous day's.  Windows span one user's days."""
    days = day_snapshots(snapshots).select("id", "collect_date", *columns)
    by_day = Window.partitionBy("id").orderBy("collect_date")
    same = F.lit(True)
    for c in columns:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(by_day))
    changed = F.when(F.lag("collect_date").over(by_day).isNull(), F.lit(1)).when(same, F.lit(0)).otherwise(F.lit(1))
    versions = (days.withColumn("_new", changed)
                .withColumn("version", F.sum("_new").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
                .where(F.col("_new") == 1))
    return (versions.withColumn("valid_to", F.lead("collect_date").over(Window.partitionBy("id").orderBy("version")))
            .select("id", F.col("version").cast("int"), F.col("collect_date").alias("valid_from"), "valid_to", *columns))


def merge_user_day(dim: DataFrame, day: DataFrame, day_value) -> DataFrame:
    """Merge one day's user snapshots into the users dimension keyed by ``id``.

    New ids are inserted; an existing id is replaced when any user column
    differs (null-safe) from the stored row.  Merging the same day again finds
    no differences and changes nothing.
    """
    incoming = day.select(*USER_COLUMNS).alias("n")
    stored = dim.alias("o")
    joined = stored.join(incoming, F.col("o.id") == F.col("n.id"), "full_outer")
    differs = F.lit(False)
    for c in USER_COLUMNS[1:]:
        differs = differs | ~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    is_new = F.col("o.id").isNull()
    replaced = F.col("n.id").isNotNull() & F.col("o.id").isNotNull() & differs
    day_lit = F.lit(day_value).cast("date")
    cols = [F.coalesce(F.col("o.id"), F.col("n.id")).alias("id")]
    for c in USER_COLUMNS[1:]:
        cols.append(F.when(is_new | replaced, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c))
    cols += [
        F.when(is_new, day_lit).otherwise(F.col("o.inserted_on")).alias("inserted_on"),
        F.when(is_new | replaced, day_lit).otherwise(F.col("o.updated_on")).alias("updated_on"),
        F.when(is_new, F.lit(0)).when(replaced, F.col("o.updates") + 1).otherwise(F.col("o.updates"))
        .cast("bigint").alias("updates"),
    ]
    return joined.select(*cols)


def empty_users_dimension(spark) -> DataFrame:
    """An empty users dimension with the merge bookkeeping columns."""
    fields = ", ".join(f"CAST(NULL AS {USER[f].dataType.simpleString()}) AS {n}" for n, f in USERS_MAP)
    return spark.sql(f"SELECT {fields}, CAST(NULL AS DATE) AS inserted_on, CAST(NULL AS DATE) AS updated_on, "
                     f"CAST(NULL AS BIGINT) AS updates").where("false")


def status_dedup(statuses: DataFrame) -> DataFrame:
    """One row per status id (ids compare as numbers): its latest collection.

    The row kept is a status from the latest collect day, with that day's
    largest counters; ``copies`` counts every row of the id.
    """
    order = F.struct(F.col("collect_date"), F.col("retweet_count"), F.col("favorite_count"))
    fields = [c for c in statuses.columns if c not in ("_key",)]
    keyed = statuses.withColumn("_key", id_key(F.col("id_str")))
    agg = keyed.groupBy("_key").agg(
        F.max_by(F.struct(*fields), order).alias("s"),
        latest_value("collect_date", F.col("retweet_count")).alias("_rt"),
        latest_value("collect_date", F.col("favorite_count")).alias("_fav"),
        F.count(F.lit(1)).alias("copies"))
    cols = []
    for c in fields:
        if c == "retweet_count":
            cols.append(F.col("_rt").alias(c))
        elif c == "favorite_count":
            cols.append(F.col("_fav").alias(c))
        else:
            cols.append(F.col(f"s.{c}").alias(c))
    return agg.select(*cols, "copies")


def latest_post_counters(observations: DataFrame) -> DataFrame:
    """Per post id: latest observation day and the largest counters on that day.

    ``observations`` has ``id, collect_date, rt, fav``.
    """
    return day_maxima(observations, ["id"], ["rt", "fav"]).groupBy("id").agg(
        F.max("collect_date").alias("last_collect_date"),
        latest_value("collect_date", F.col("rt")).alias("retweet_count"),
        latest_value("collect_date", F.col("fav")).alias("fav_count"))


def post_observations(statuses: DataFrame) -> DataFrame:
    return statuses.select(post_of("id_str").alias("id"), "collect_date",
                           post_of("retweet_count").alias("rt"), post_of("favorite_count").alias("fav"))


def merge_posts(base: DataFrame, updates: DataFrame, update_origin: str) -> DataFrame:
    """Upsert per-post latest counters from ``updates`` into ``base``.

    Both inputs have ``id, last_collect_date, retweet_count, fav_count``, and ``base`` also
    ``origin``, which names the source of a post's last change.  The later day wins; on the same day the
    larger counters win and the row is marked as refreshed.  Because it is a
    maximum, merging the same batch again changes nothing, and a post only in
    the base keeps its values.
    """
    b = base.select("id", "last_collect_date", "retweet_count", "fav_count", "origin").alias("b")
    u = updates.select("id", "last_collect_date", "retweet_count", "fav_count").alias("u")
    j = b.join(u, F.col("b.id") == F.col("u.id"), "full_outer")
    bd, ud = F.col("b.last_collect_date"), F.col("u.last_collect_date")
    take_u = bd.isNull() | (ud.isNotNull() & (ud > bd))
    same = bd.isNotNull() & ud.isNotNull() & (ud == bd)

    def pick(c):
        return (F.when(take_u, F.col(f"u.{c}"))
                .when(same, F.greatest(F.col(f"b.{c}"), F.col(f"u.{c}")))
                .otherwise(F.col(f"b.{c}")))

    return j.select(
        F.coalesce(F.col("b.id"), F.col("u.id")).alias("id"),
        F.greatest(bd, ud).alias("last_collect_date"),
        pick("retweet_count").alias("retweet_count"),
        pick("fav_count").alias("fav_count"),
        F.when(take_u | same, F.lit(update_origin)).otherwise(F.col("b.origin")).alias("origin"))


def refetch_changes(archive: DataFrame, refetched: DataFrame) -> DataFrame:
    """Counter changes of statuses fetched again, against their archived copies.

    The archive is cut down to the ids fetched again before it is aggregated.
    """
    def latest(df, date_name, value_name):
        return day_maxima(df, ["id_str"], ["retweet_count"]).groupBy("id_str").agg(
            F.max("collect_date").alias(date_name),
            latest_value("collect_date", F.col("retweet_count")).alias(value_name))

    new = latest(refetched, "refetched_on", "new_retweets")
    old = latest(archive.join(new.select("id_str"), "id_str", "left_semi"), "archived_on", "old_retweets")
    return (old.join(new, "id_str")
            .select("id_str", "archived_on", "old_retweets", "refetched_on", "new_retweets",
                    (F.col("new_retweets") - F.col("old_retweets")).alias("gain")))
