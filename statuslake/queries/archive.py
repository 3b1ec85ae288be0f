"""Reports over the typed status archive (the ``statuses`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statuslake.functions.fields import RETWEETED, is_retweet, place_name, post_of, url_list
from statuslake.functions.json import status_json
from statuslake.operators import analytics, behaviour, dimensions, normalize, selection
from statuslake.operators.keys import id_number
from statuslake.operators.word_index import word_index
from statuslake.queries import RUN_TS
from statuslake.schema import STATUS_COLUMNS
from statuslake.session import stored
from statuslake.sources.tables import read_table

WATCHED_TERMS = ("veldra", "orbita", "maréa", "kintu")
SEARCH_TERM = "veldra"


def statuses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "statuses")


def resolve_post(spark, root):
    """Each status with the post it refers to: the embedded original of a retweet, else itself."""
    return normalize.resolve_post(statuses(spark, root))


def posts_table(spark, root):
    """The posts table: one row per status from the post it refers to."""
    return normalize.posts(statuses(spark, root), RUN_TS)


def users_table(spark, root):
    """The users table: author of each retweeted post, then the acting user, duplicates kept."""
    return normalize.users(statuses(spark, root), RUN_TS)


def author_rows(spark, root):
    """Original authors of retweets as users rows."""
    return normalize.authors(statuses(spark, root), RUN_TS)


def actor_rows(spark, root):
    """Acting users of statuses as users rows."""
    return normalize.actors(statuses(spark, root), RUN_TS)


def retweets_table(spark, root):
    """The retweets table: every status's own level."""
    return normalize.retweets(statuses(spark, root), RUN_TS)


def retweets_linked(spark, root):
    """The retweets table plus the original post id, so a retweet joins to its post."""
    return normalize.retweets(statuses(spark, root), RUN_TS, link=True)


def status_hashtags(spark, root):
    """Hashtags of every status, one row per entry and position."""
    return normalize.hashtags(statuses(spark, root)).withColumnRenamed("id_str", "post_id").select(
        "post_id", "collect_date", F.col("pos").cast("int"), "hashtag")


def url_list_report(spark, root):
    """Ordered link URLs of each status's referred post."""
    s = statuses(spark, root)
    urls = F.when(is_retweet(), url_list(F.col(f"{RETWEETED}.entities"))).otherwise(url_list(F.col("entities")))
    return s.select("id_str", post_of("id_str").alias("post_id"), urls.alias("urls"))


def place_name_report(spark, root):
    """Place name of each status's referred post, 'None' when there is none."""
    s = statuses(spark, root)
    place = F.when(is_retweet(), place_name(F.col(f"{RETWEETED}.place"))).otherwise(place_name(F.col("place")))
    return s.select("id_str", place.alias("place"))


def created_at_parse(spark, root):
    """Parsed created_at with its UTC day and collection lag."""
    return analytics.created_at_parse(statuses(spark, root))


def status_json_roundtrip(spark, root):
    """Every archived status as one JSON line that parses back to the same record."""
    s = statuses(spark, root)
    return s.select("id_str", "collect_date", status_json(F.struct(*[F.col(c) for c in STATUS_COLUMNS])).alias("json"))


def posts_with_urls(spark, root):
    """Posts rows that carry at least one link."""
    return selection.posts_with_urls(normalize.posts(statuses(spark, root), RUN_TS)).select("id", "user_id", "urls")


def preview_rows(spark, root):
    """First two posts rows by id (as a number), fav_count and text."""
    posts = normalize.posts(statuses(spark, root), RUN_TS)
    order = [id_number(F.col("id")).asc_nulls_first(), F.col("id").asc_nulls_first(),
             F.col("fav_count").asc_nulls_first(), F.col("text").asc_nulls_first()]
    return selection.preview(posts, order, 2).select("id", "fav_count", "text")


def self_retweets(spark, root):
    """Statuses in which an account retweets its own post."""
    return analytics.self_retweets(statuses(spark, root))


def keyword_search(spark, root, term: str = SEARCH_TERM):
    """Statuses whose referred post mentions the keyword as a whole word."""
    return selection.keyword_search(statuses(spark, root), term)


def most_recent(spark, root):
    """The 100 most recently posted distinct statuses."""
    return selection.most_recent(statuses(spark, root), 100)


def most_recent_per_day(spark, root):
    """Per collect day, the 100 most recently posted distinct statuses."""
    return selection.most_recent_per_day(statuses(spark, root), 100)


def hashtag_daily_counts(spark, root):
    return analytics.hashtag_daily_counts(statuses(spark, root))


def top_hashtags_per_day(spark, root):
    return analytics.top_hashtags_per_day(statuses(spark, root), 10)


def hashtag_pairs(spark, root):
    return analytics.hashtag_pairs(statuses(spark, root))


def client_share(spark, root):
    return analytics.client_share(statuses(spark, root))


def lang_daily(spark, root):
    return analytics.lang_daily(statuses(spark, root))


def user_activity(spark, root):
    return analytics.user_activity(statuses(spark, root))


def place_counts(spark, root):
    return analytics.place_counts(statuses(spark, root))


def late_statuses(spark, root):
    return analytics.late_statuses(statuses(spark, root))


def term_daily_mentions(spark, root):
    return analytics.term_daily_mentions(statuses(spark, root), WATCHED_TERMS)


def daily_volume(spark, root):
    return analytics.daily_volume(statuses(spark, root))


def retweets_per_post(spark, root):
    return analytics.retweets_per_post(statuses(spark, root))


def top_retweeted_posts(spark, root):
    return analytics.top_retweeted_posts(statuses(spark, root), 10)


def post_counter_timeline(spark, root):
    return analytics.post_counter_timeline(statuses(spark, root))


def posts_latest(spark, root):
    return analytics.posts_latest(statuses(spark, root))


def actor_weekly_retention(spark, root):
    return analytics.actor_weekly_retention(statuses(spark, root))


def approx_distinct_actors_daily(spark, root):
    return analytics.approx_distinct_actors_daily(statuses(spark, root))


def approx_top_hashtags(spark, root):
    return analytics.top_hashtags(statuses(spark, root), 20)


def approx_counter_quantiles(spark, root):
    return analytics.counter_quantiles(statuses(spark, root))


def sample_statuses(spark, root):
    return analytics.sample_units(statuses(spark, root), 0.01)


def users_latest(spark, root):
    return dimensions.users_latest(dimensions.user_snapshots(statuses(spark, root)))


def follower_growth(spark, root):
    return dimensions.follower_growth(dimensions.user_snapshots(statuses(spark, root)))


def user_profile_history(spark, root):
    return dimensions.profile_history(dimensions.user_snapshots(statuses(spark, root)))


def hashtag_trend_changes(spark, root):
    """Change of each hashtag's distinct statuses from one collect day to the next."""
    return analytics.hashtag_trend_changes(statuses(spark, root))


def account_activity_sessions(spark, root):
    """Bursts of each acting account's statuses, half an hour of silence apart."""
    return behaviour.activity_sessions(statuses(spark, root))


def coordinated_reshares(spark, root):
    """Pairs of accounts by the posts that both reshared within ten minutes."""
    return behaviour.coordinated_reshares(statuses(spark, root))


def keyword_index(spark, root):
    """Write the word index of all collected posts; returns the posts of each word."""
    index = stored(word_index(statuses(spark, root)), "word-index")
    return index.groupBy("word").agg(F.count("*").alias("posts"))
