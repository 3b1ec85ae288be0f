"""Flatten statuses into the ``posts``, ``users`` and ``retweets`` tables.

Every operator is a single projection (plus a generator for ``users`` and
hashtags): no shuffle, no Python, nested-column pruning down to the scan.
Input is any DataFrame with the status columns at top level (the archive, or
parsed raw lines); ``keep`` carries extra columns such as ``line_id`` or
``collect_date`` in front.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statuslake.functions.fields import RETWEETED, is_retweet, join_urls, place_name, post_of, url_list
from statuslake.functions.time import format_request_stamp
from statuslake.schema import RETWEETS_MAP, USERS_MAP


def _keep(keep) -> list[Column]:
    return [F.col(c) for c in (keep or [])]


def request_stamp(run_ts) -> Column:
    """Constant ``request_datetime`` column of a run."""
    return F.lit(format_request_stamp(run_ts)).alias("request_datetime")


def resolve_post(statuses: DataFrame, originals: str = "self", keep=("id_str", "collect_date")) -> DataFrame:
    """Name the post each status refers to.

    ``originals='self'``: a non-retweet is its own post.  ``originals='skip'``
    keeps only retweets.
    """
    df = statuses if originals == "self" else statuses.where(is_retweet())
    return df.select(
        *_keep(keep),
        is_retweet().alias("is_rt"),
        post_of("id_str").alias("post_id"),
        post_of("user.id_str").alias("post_user_id"),
    )


def post_columns(missing: str | None = "None") -> list[Column]:
    """The twelve ``posts`` columns, read from the referred post."""
    return [
        post_of("id_str").alias("id"),
        post_of("user.id_str").alias("user_id"),
        post_of("geo").alias("geo"),
        post_of("full_text").alias("text"),
        F.when(is_retweet(), place_name(F.col(f"{RETWEETED}.place"), missing))
        .otherwise(place_name(F.col("place"), missing)).alias("place"),
        post_of("source").alias("source"),
        post_of("coordinates").alias("coordinates"),
        post_of("contributors").alias("contributors"),
        post_of("retweet_count").alias("retweet_count"),
        post_of("favorite_count").alias("fav_count"),
        post_of("is_quote_status").alias("is_quote"),
        F.when(is_retweet(), join_urls(url_list(F.col(f"{RETWEETED}.entities")), missing))
        .otherwise(join_urls(url_list(F.col("entities")), missing)).alias("urls"),
    ]


def posts(statuses: DataFrame, run_ts, missing: str | None = "None", keep=None) -> DataFrame:
    """One ``posts`` row per status, from the post it refers to (repeats kept)."""
    return statuses.select(*_keep(keep), *post_columns(missing), request_stamp(run_ts))


def _user_struct(user: Column) -> Column:
    return F.struct(*[user.getField(field).alias(name) for name, field in USERS_MAP])


def author_struct() -> Column:
    """The original author of a retweet as a users row, null otherwise."""
    author = F.col(f"{RETWEETED}.user")
    return F.when(is_retweet() & author.isNotNull(), _user_struct(author))


def actor_struct() -> Column:
    """The acting user of a status as a users row, null if the user is null."""
    return F.when(F.col("user").isNotNull(), _user_struct(F.col("user")))


def authors(statuses: DataFrame, run_ts, keep=None) -> DataFrame:
    """One users row per retweet with a non-null author."""
    return (statuses.where(is_retweet() & F.col(f"{RETWEETED}.user").isNotNull())
            .select(*_keep(keep), *[F.col(f"{RETWEETED}.user.{field}").alias(name) for name, field in USERS_MAP],
                    request_stamp(run_ts)))


def actors(statuses: DataFrame, run_ts, keep=None) -> DataFrame:
    """One users row per status with a non-null acting user."""
    return (statuses.where(F.col("user").isNotNull())
            .select(*_keep(keep), *[F.col(f"user.{field}").alias(name) for name, field in USERS_MAP],
                    request_stamp(run_ts)))


def users(statuses: DataFrame, run_ts, keep=None, with_role: bool = False) -> DataFrame:
    """Author then actor rows of every status, duplicates kept, in one scan.

    Equivalent to ``authors(...).unionByName(actors(...))`` but reads the input
    once: each status yields an array of at most two user structs, which is
    inlined.  Each row keeps its own user's fields.
    """
    author, actor = author_struct(), actor_struct()
    if with_role:
        author = F.when(author.isNotNull(), author.withField("role", F.lit("author")))
        actor = F.when(actor.isNotNull(), actor.withField("role", F.lit("actor")))
    rows = statuses.select(*_keep(keep), F.inline(F.array_compact(F.array(author, actor))))
    names = list(keep or []) + (["role"] if with_role else []) + [n for n, _ in USERS_MAP]
    return rows.select(*names, request_stamp(run_ts))


def retweet_columns() -> list[Column]:
    return [F.col(field).alias(name) for name, field in RETWEETS_MAP]


def retweets(statuses: DataFrame, run_ts, link: bool = False, keep=None) -> DataFrame:
    """One ``retweets`` row per status from its own (outer) level, retweet or not.

    ``link=True`` adds ``original_post_id`` so that a retweet joins to its post.
    """
    cols = [*_keep(keep), *retweet_columns(), request_stamp(run_ts)]
    if link:
        cols.append(F.col(f"{RETWEETED}.id_str").alias("original_post_id"))
    return statuses.select(*cols)


def hashtags(statuses: DataFrame, keep=("id_str", "collect_date")) -> DataFrame:
    """One row per hashtag entry of the outer status: ``pos`` (0-based) and ``hashtag``."""
    return statuses.select(
        *_keep(keep),
        F.posexplode(F.col("entities.hashtags.text")).alias("pos", "hashtag"),
    )


def normalize(statuses: DataFrame, run_ts, missing: str | None = "None", keep=None) -> dict[str, DataFrame]:
    """All three flat tables from one parsed input (persist it if it is reused)."""
    return {
        "posts": posts(statuses, run_ts, missing, keep=keep),
        "users": users(statuses, run_ts, keep=keep),
        "retweets": retweets(statuses, run_ts, keep=keep),
    }
