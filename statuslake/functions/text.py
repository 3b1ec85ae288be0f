"""Text predicates and normalizations: keyword match, client name, hashtag folding."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word character of any script: letter, digit or underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"

# An anchor such as <a href="..." rel="nofollow">Client Name</a>.
ANCHOR_PATTERN = r"(?s)^<a\s[^>]*>(.*)</a>$"


def term_pattern(term: str) -> str:
    """Java regex that finds ``term`` as a whole word, ignoring Unicode case.

    Neither neighbour may be a letter, digit or underscore of any script; text
    edges, spaces, '#', punctuation and newlines are boundaries.  Accents are
    significant ('marea' does not match 'maréa').
    """
    return f"(?iu)(?<!{WORD_CHAR}){re.escape(term)}(?!{WORD_CHAR})"


def mentions_term(text: Column, term: str) -> Column:
    """True when ``text`` mentions ``term`` as a whole word; false for null text."""
    return F.coalesce(text.rlike(term_pattern(term)), F.lit(False))


def client_name(source: Column) -> Column:
    """Anchor text of an HTML client link, else the source verbatim (null stays null)."""
    return F.when(source.rlike(ANCHOR_PATTERN), F.regexp_extract(source, ANCHOR_PATTERN, 1)).otherwise(source)


def fold_tag(text: Column) -> Column:
    """Hashtag key: Unicode lower case, nothing else changed (accents kept)."""
    return F.lower(text)
