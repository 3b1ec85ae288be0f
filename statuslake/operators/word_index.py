"""Stored indexes from words to posts, and the searches that read them.

Words are runs of letters, numbers and underscores of any script, in lower case.  Indexes are
ordered by word, so a search reads only the parts of the files that hold its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statuslake.functions.fields import post_of
from statuslake.functions.text import WORD_CHAR
from statuslake.operators.keys import id_number, join_small


def words_of(text: Column) -> Column:
    """The words of a text in order, repeats included."""
    return F.transform(F.regexp_extract_all(text, F.lit(f"({WORD_CHAR}+)"), F.lit(1)), F.lower)


def post_texts(statuses: DataFrame) -> DataFrame:
    """``post_id, text``: each text that a referred post was seen with, once."""
    return statuses.select(post_of("id_str").alias("post_id"), post_of("full_text").alias("text")).dropna().distinct()


def _by_word(index: DataFrame) -> DataFrame:
    """Rows of a frequent word may span several partitions, so no task has to hold them all."""
    return index.repartitionByRange("word", "post_id").sortWithinPartitions("word", "post_id")


def word_index(statuses: DataFrame) -> DataFrame:
    """``word, post_id``: each word of each referred post, once."""
    texts = post_texts(statuses)
    return _by_word(texts.select(F.explode(F.array_distinct(words_of(F.col("text")))).alias("word"), "post_id").distinct())


def position_index(statuses: DataFrame) -> DataFrame:
    """``word, post_id, text_id, positions``: where each word stands in each text, counted in words."""
    texts = post_texts(statuses).select("post_id", F.xxhash64("text").alias("text_id"), F.posexplode(words_of(F.col("text"))).alias("position", "word"))
    return _by_word(texts.groupBy("word", "post_id", "text_id").agg(F.sort_array(F.collect_list("position")).alias("positions")))


def find_phrases(index: DataFrame, phrases: list[str]) -> DataFrame:
    """``phrase, post_id`` of the posts that hold all words of a phrase in a row.

    ``index`` comes from :func:`position_index`.  A word that is the phrase's ``k``-th and
    stands at ``p`` says that the phrase starts at ``p - k``; where all words agree, it does.
    A phrase without a word is found nowhere.
    """
    asked = index.sparkSession.createDataFrame([(p,) for p in phrases], "phrase string").distinct()
    parts = [(r.phrase, k, word, len(r.words)) for r in asked.select("phrase", words_of(F.col("phrase")).alias("words")).collect() for k, word in enumerate(r.words)]
    words = index.sparkSession.createDataFrame(parts, "phrase string, place int, word string, size int")
    held = index.where(F.col("word").isin(sorted({p[2] for p in parts}))).join(F.broadcast(words), "word")
    starts = held.select("phrase", "size", "post_id", "text_id", "place", F.explode(F.transform("positions", lambda p: p - F.col("place"))).alias("start"))
    whole = starts.groupBy("phrase", "size", "post_id", "text_id", "start").agg(F.count("*").alias("n")).where("n = size")
    return whole.select("phrase", "post_id").distinct()


def frequency_index(statuses: DataFrame) -> DataFrame:
    """``word, post_id, times, words``: how often each word stands in each post, and the post's length.

    Of a post's texts the first in code point order counts.  One more row for each post, with an
    empty ``word`` and ``times`` 0, keeps the posts without words and gives the number of all.
    """
    texts = post_texts(statuses).groupBy("post_id").agg(F.min("text").alias("text")).select("post_id", words_of(F.col("text")).alias("own"))
    rows = texts.select("post_id", F.size("own").alias("words"), F.explode(F.concat(F.array(F.lit("")), "own")).alias("word"))
    times = F.count(F.when(F.col("word") != "", True))
    return _by_word(rows.groupBy("word", "post_id", "words").agg(times.alias("times")).select("word", "post_id", "times", "words"))


def rank_posts(index: DataFrame, query: str, k: int = 100, growth: float = 1.2, by_length: float = 0.75) -> DataFrame:
    """``rank, post_id, score``: the ``k`` posts that fit the words of ``query`` best (BM25).

    ``index`` comes from :func:`frequency_index`.  A rare word weighs more, a repeated one less
    each time, and a word in a short post more; ``growth`` and ``by_length`` set the latter two.
    Scores are rounded to six decimals, and equal ones go to the larger id.
    """
    spark = index.sparkSession
    words = sorted(set(spark.range(1).select(words_of(F.lit(query))).first()[0]))
    total = index.where("word = ''").agg(F.count("*").alias("posts"), F.avg("words").alias("mean")).first()
    held = index.where(F.col("word").isin(words))
    holding = {r.word: r["count"] for r in held.groupBy("word").count().collect()}
    rare = F.lit(0.0)
    for word, n in holding.items():
        rare = F.when(F.col("word") == word, F.log(F.lit(1 + (total.posts - n + 0.5) / (n + 0.5)))).otherwise(rare)
    often = (growth + 1) * F.col("times") / (F.col("times") + growth * (1 - by_length + by_length * F.col("words") / F.lit(total.mean)))
    scores = held.groupBy("post_id").agg(F.round(F.sum(rare * often), 6).alias("score"))
    order = [F.desc("score"), F.desc_nulls_last(id_number(F.col("post_id"))), F.desc("post_id")]
    top = scores.orderBy(*order).limit(k).agg(F.collect_list(F.struct("score", "post_id")).alias("top"))
    best = F.array_sort("top", lambda a, b: _before(a, b))
    return top.select(F.posexplode(best).alias("rank", "post")).select((F.col("rank") + 1).alias("rank"), "post.post_id", "post.score")


def _before(a: Column, b: Column) -> Column:
    """Orders structs of score and id: the higher score, then the larger id, first."""
    x, y = id_number(a["post_id"]), id_number(b["post_id"])
    return F.when(a["score"] != b["score"], F.when(a["score"] > b["score"], -1).otherwise(1)).when(x > y, -1).when(x < y, 1).otherwise(0)


def mentions_of(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """``tag, post_id``, once each: which of the ``terms`` (``tag``) each text mentions as a whole word.

    ``texts`` (``post_id``, ``text``) and ``terms`` are in lower case.  The words of the texts are
    joined with the terms, so the work doesn't grow with texts times terms.  A term with other
    signs than those of words is found by its first word, or else its first sign, and then
    searched for in the few texts that hold it.
    """
    word, sign = f"({WORD_CHAR}+)", f"({WORD_CHAR}+|(?s:.))"
    first = F.regexp_extract("tag", word, 1)
    keys = terms.select("tag", F.when(first != "", first).otherwise(F.regexp_extract("tag", sign, 1)).alias("part"))
    plain, odd = keys.where("tag = part").where(first != ""), keys.where((F.col("tag") != F.col("part")) | (first == ""))
    words = texts.select("post_id", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(word), F.lit(1)))).alias("part"))
    mentions = join_small(words, plain, "part").select("tag", "post_id")
    signs = texts.select("post_id", "text", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(sign), F.lit(1)))).alias("part"))
    quoted = F.regexp_replace("tag", r"([^\p{L}\p{N}])", r"\\$1")
    whole = F.concat(F.lit(f"(?<!{WORD_CHAR})"), quoted, F.lit(f"(?!{WORD_CHAR})"))
    return mentions.union(join_small(signs, odd, "part").where(F.regexp_like("text", whole)).select("tag", "post_id")).distinct()


def untagged_mentions(statuses: DataFrame) -> DataFrame:
    """``tag, tagged, untagged``: posts with each hashtag, and posts that only mention its word.

    Case is ignored.  All tags are looked up at once, by :func:`mentions_of`.
    """
    listed = statuses.select(post_of("id_str").alias("post_id"), F.explode(post_of("entities.hashtags.text")).alias("tag"))
    tagged = listed.select(F.lower("tag").alias("tag"), "post_id").where("tag <> ''").distinct()
    tags = tagged.groupBy("tag").agg(F.count("post_id").alias("tagged"))
    texts = post_texts(statuses).select("post_id", F.lower("text").alias("text"))
    mentions = mentions_of(texts, tags.select("tag"))
    only = mentions.join(tagged, ["tag", "post_id"], "left_anti").groupBy("tag").agg(F.count("*").alias("untagged"))
    return tags.join(only, "tag", "left").select("tag", "tagged", F.coalesce("untagged", F.lit(0)).alias("untagged"))
