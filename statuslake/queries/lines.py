"""Reports and loads over landed raw lines (the ``status_lines`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statuslake.functions.fields import is_retweet, post_of
from statuslake.operators import audit, dimensions, normalize, quality
from statuslake.plans.dimensions import merge_posts_table
from statuslake.queries import RUN_TS
from statuslake.session import new_work_dir, stored
from statuslake.sources.tables import read_table


def status_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "status_lines")


def classified(spark, root, tweets_only: bool = False) -> DataFrame:
    lines = status_lines(spark, root)
    if tweets_only:
        lines = quality.tweets_files_only(lines)
    return quality.classify_lines(lines)


def accepted(spark, root, tweets_only: bool = True) -> DataFrame:
    return quality.accepted_statuses(classified(spark, root, tweets_only))


def parse_statuses(spark, root, strict: bool = False):
    """Typed statuses of accepted lines (both file kinds), with their referred post.

    ``strict=True`` fails on the first malformed line instead of skipping it.
    """
    c = classified(spark, root)
    if strict:
        c = quality.strict(c)
    s = quality.accepted_statuses(c)
    return s.select(
        "line_id", "id_str", "created_at", is_retweet().alias("is_rt"), post_of("id_str").alias("post_id"),
        F.col("geo"), F.coalesce(F.size("entities.hashtags"), F.lit(0)).cast("int").alias("n_hashtags"))


def quarantine_lines(spark, root):
    """Write the rejected lines, with their reason and raw text, to a rejects table; returns that."""
    return stored(quality.rejects(classified(spark, root)).select("line_id", "collect_date", "reason", "raw"), "rejects")


def rejects_by_reason(spark, root):
    return audit.rejects_by_reason(classified(spark, root))


def file_inventory(spark, root):
    return audit.file_inventory(classified(spark, root))


def raw_key_inventory(spark, root):
    return audit.raw_key_inventory(status_lines(spark, root))


def nested_field_inventory(spark, root):
    """Every field of the landed objects at any depth, with its types, per collect day."""
    return audit.nested_field_inventory(status_lines(spark, root))


def lines_posts_table(spark, root):
    """posts rows straight from accepted lines of the normal day files."""
    p = normalize.posts(accepted(spark, root), RUN_TS, keep=["line_id", "collect_date"])
    return p.select("line_id", "collect_date", "id", "user_id", "text", "place", "urls", "retweet_count",
                    "fav_count", "is_quote", "geo", "request_datetime")


def lines_users_table(spark, root):
    """users rows (author, then actor) straight from accepted lines, with their role."""
    u = normalize.users(accepted(spark, root), RUN_TS, keep=["line_id"], with_role=True)
    return u.select("line_id", "role", "id", "screen_name", "followers_count", "profile_color",
                    "background_color", "request_datetime")


def lines_retweets_table(spark, root):
    """retweets rows straight from accepted lines."""
    return normalize.retweets(accepted(spark, root), RUN_TS, keep=["line_id"])


def opaque_fields(spark, root):
    """The referred post's geo, coordinates and contributors as compact JSON text."""
    s = accepted(spark, root, tweets_only=False)
    return s.select("line_id", post_of("geo").alias("geo"), post_of("coordinates").alias("coordinates"),
                    post_of("contributors").alias("contributors"))


def refetch_changes(spark, root):
    """Counter changes of archived statuses fetched again in landed lines."""
    from statuslake.queries.archive import statuses
    return dimensions.refetch_changes(statuses(spark, root), accepted(spark, root))


def posts_merge_upsert(spark, root):
    """Posts table built from the archive, then merged with the posts of landed lines."""
    from statuslake.queries.archive import statuses
    table = new_work_dir(spark, "posts-dimension")
    merge_posts_table(spark, dimensions.post_observations(statuses(spark, root)), table, "statuses")
    return merge_posts_table(spark, dimensions.post_observations(accepted(spark, root)), table, "status_lines")
