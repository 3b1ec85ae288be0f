"""Reports that use similarity search, a learned model or behaviour heuristics."""

from __future__ import annotations

from pyspark.sql import functions as F

from statuslake.functions.fields import RETWEETED, post_of
from statuslake.operators import behaviour, language, similarity
from statuslake.queries.archive import statuses


def original_texts(spark, root):
    """One text per distinct original post (non-retweets with text)."""
    s = statuses(spark, root)
    return (s.where(F.col(RETWEETED).isNull() & F.col("full_text").isNotNull())
            .groupBy(F.col("id_str").alias("id")).agg(F.max("full_text").alias("text")))


def near_duplicate_texts(spark, root):
    """Pairs of different original posts whose 3-word shingle sets have Jaccard >= 0.8."""
    return similarity.near_duplicates(original_texts(spark, root), threshold=0.8)


def language_units(spark, root):
    return language.language_units(statuses(spark, root), post_of("full_text"))


def lang_prediction(spark, root):
    """Predicted language of statuses whose language is missing or undetermined."""
    return language.fill_languages(language_units(spark, root))


def bot_like_accounts(spark, root):
    """Accounts whose posting looks automated, with the signals behind the flag."""
    return behaviour.bot_like(statuses(spark, root))
