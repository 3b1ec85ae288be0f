"""Searches over the texts of collected posts, each from an index that is written first."""

from __future__ import annotations

from statuslake.operators import word_index
from statuslake.queries.archive import statuses
from statuslake.session import stored

PHRASES = ("ele disse", "porto alto", "fechada nos dois sentidos")
QUERY = "disse veldra"


def phrase_search(spark, root, phrases=PHRASES):
    """Posts that hold a phrase word for word, from an index of word positions."""
    return word_index.find_phrases(stored(word_index.position_index(statuses(spark, root)), "positions"), list(phrases))


def ranked_search(spark, root, query: str = QUERY):
    """The hundred posts that fit a query best, from stored word and length statistics."""
    return word_index.rank_posts(stored(word_index.frequency_index(statuses(spark, root)), "frequencies"), query)


def untagged_mentions(spark, root):
    """Per hashtag, the posts that carry it and those that mention its word without it."""
    return word_index.untagged_mentions(statuses(spark, root))
