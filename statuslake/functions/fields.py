"""Field access on statuses: the referred post, link lists and place names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RETWEETED = "retweeted_status"


def is_retweet() -> Column:
    """True when the status embeds the post it reshares."""
    return F.col(RETWEETED).isNotNull()


def post_of(path: str) -> Column:
    """Field ``path`` of the post a status refers to.

    For a retweet that is the embedded original; any other status is its own
    post (it never borrows another row's post).  Built per field so that
    Parquet reads only the nested columns a query uses.
    """
    return F.when(is_retweet(), F.col(f"{RETWEETED}.{path}")).otherwise(F.col(path))


def url_list(entities: Column) -> Column:
    """Ordered ``url`` values of ``entities.urls``; duplicates and nulls kept."""
    return F.transform(entities.getField("urls"), lambda u: u.getField("url"))


def join_urls(urls: Column, missing: str | None = "None") -> Column:
    """Links joined by ``', '``; ``missing`` when the list is empty or null.

    Null entries are skipped.  A link that merely contains the text 'None' is
    kept as it is.
    """
    default = F.lit(missing) if missing is not None else F.lit(None).cast("string")
    return F.when(F.size(urls) > 0, F.array_join(urls, ", ")).otherwise(default)


def place_name(place: Column, missing: str | None = "None") -> Column:
    """``place.full_name``, or ``missing`` when the place or its name is null."""
    default = F.lit(missing) if missing is not None else F.lit(None).cast("string")
    return F.coalesce(place.getField("full_name"), default)
