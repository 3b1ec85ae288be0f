"""Search-hit bookkeeping: coverage of each search, whether hits really match, and what searches missed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statuslake.functions.fields import post_of
from statuslake.functions.time import parse_created_at
from statuslake.operators.keys import id_key, join_small
from statuslake.operators.word_index import mentions_of
from statuslake.session import stored


def _archive_keys(archive: DataFrame, hit_keys: DataFrame, max_rows=None) -> DataFrame:
    """Distinct archive id keys among the hit keys (the hits are the small side)."""
    kwargs = {} if max_rows is None else {"max_rows": max_rows}
    keys = archive.select(id_key(F.col("id_str")).alias("key"))
    return join_small(keys, hit_keys, "key", "left_semi", **kwargs).distinct()


def hit_coverage(hits: DataFrame, archive: DataFrame) -> DataFrame:
    """Per search (day, folded term, time): hits, distinct ids, found and missing."""
    keyed = hits.select("collect_date", F.lower("term").alias("term"), "searched_at", "id_str",
                        id_key(F.col("id_str")).alias("key"))
    found = _archive_keys(archive, keyed.select("key").distinct()).withColumn("_found", F.lit(True))
    flagged = keyed.join(found, "key", "left")
    out = flagged.groupBy("collect_date", "term", "searched_at").agg(
        F.count(F.lit(1)).alias("hits"),
        F.countDistinct("id_str").alias("distinct_ids"),
        F.countDistinct(F.when(F.col("_found"), F.col("id_str"))).alias("found"))
    return out.select("collect_date", "term", "searched_at", "hits", "distinct_ids", "found",
                      (F.col("distinct_ids") - F.col("found")).alias("missing"),
                      (F.col("hits") - F.col("distinct_ids")).alias("repeated"))


def term_regex(term) -> F.Column:
    """Whole-word, Unicode case-insensitive pattern for a term held in a column."""
    # Every character that is not a letter or digit is escaped, so it matches itself.
    quoted = F.regexp_replace(term, r"([^\p{L}\p{N}])", r"\\$1")
    return F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}_])"), quoted, F.lit(r"(?![\p{L}\p{N}_])"))


def hit_match_check(hits: DataFrame, archive: DataFrame) -> DataFrame:
    """For each distinct (folded term, id) hit held by the archive: does any copy of
    the status's referred post mention the term as a whole word?"""
    pairs = hits.select(F.lower("term").alias("term"), "id_str").distinct().withColumn("key", id_key(F.col("id_str")))
    wanted = pairs.select("key").distinct()
    texts = join_small(archive.select(id_key(F.col("id_str")).alias("key"), post_of("full_text").alias("text")),
                       wanted, "key", "left_semi").distinct()
    joined = pairs.join(texts, "key")
    matched = F.coalesce(F.regexp_like(F.col("text"), term_regex(F.col("term"))), F.lit(False))
    return joined.groupBy("term", "id_str").agg(F.bool_or(matched).alias("matches"))


def search_shortfall(hits: DataFrame, archive: DataFrame) -> DataFrame:
    """Per search, the archived statuses that it should have returned, and how many it didn't.

    A search returns the newest statuses first and stops at a cap, so it answers for the span
    from its oldest matching hit (``span_start``) to the search itself.  ``expected`` counts the
    statuses posted in that span that mention the term, and ``missed`` those not among the hits.
    Searches without a matching hit have no span and give no row.

    Statuses are counted per term and second, and per term and day.  A span adds up its whole
    days, and the seconds of its first and last day only, so its cost doesn't grow with the
    number of statuses.
    """
    search = ["collect_date", "term", "searched_at"]
    asked = hits.select("collect_date", F.lower("term").alias("term"), "searched_at", id_key(F.col("id_str")).alias("key")).distinct()
    own = archive.select(id_key(F.col("id_str")).alias("post_id"), F.lower(post_of("full_text")).alias("text"),
                         parse_created_at(F.col("created_at")).alias("created"))
    posted = own.groupBy("post_id").agg(F.min("created").alias("created")).where("created is not null")
    mentions = mentions_of(own.select("post_id", "text").distinct(), asked.select(F.col("term").alias("tag")).where("tag <> ''").distinct())
    matching = stored(mentions.join(posted, "post_id").select(F.col("tag").alias("term"), F.col("post_id").alias("key"), "created"), "matching")

    spans = asked.join(matching, ["term", "key"]).groupBy(*search).agg(
        F.min("created").alias("span_start"), F.count(F.when(F.col("created") <= F.col("searched_at"), True)).alias("returned"))
    second = matching.select("term", F.unix_seconds("created").alias("second")).groupBy("term", "second").agg(F.count("*").alias("n"))
    seconds = second.select("term", F.floor(F.col("second") / 86400).alias("day"), F.lit(False).alias("whole"), "second", "n")
    days = seconds.groupBy("term", "day").agg(F.sum("n").alias("n")).select("term", "day", F.lit(True).alias("whole"), F.lit(None).cast("long").alias("second"), "n")
    start, end = F.unix_seconds("span_start"), F.unix_seconds("searched_at")
    first, last = F.floor(start / 86400), F.floor(end / 86400)
    parts = (spans.where("span_start <= searched_at").select(*search, start.alias("start"), end.alias("end"), first.alias("first"), last.alias("last"), F.explode(F.sequence(first, last)).alias("day"))
             .withColumn("whole", (F.col("day") > F.col("first")) & (F.col("day") < F.col("last"))))
    counted = (parts.join(seconds.union(days), ["term", "day", "whole"]).where(F.col("whole") | F.col("second").between(F.col("start"), F.col("end")))
               .groupBy(*search).agg(F.sum("n").alias("expected")))
    expected = F.coalesce("expected", F.lit(0))
    return spans.join(counted, search, "left").select(*search, "span_start", expected.alias("expected"), (expected - F.col("returned")).alias("missed"))
