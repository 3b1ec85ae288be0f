"""Declared schemas of statuses and of the flat tables built from them.

Statuses are never schema-inferred: raw JSON is parsed against ``STATUS``, so a
field of the wrong type makes the line malformed instead of silently changing
the column type.  Identifiers and colours stay strings (ids may exceed 2^53 and
colours keep leading zeros); ``geo``, ``coordinates`` and ``contributors`` are
declared as strings so that any JSON value lands as compact JSON text.
"""

from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"

USER = T.StructType(
    [
        T.StructField("id_str", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("location", T.StringType()),
        T.StructField("time_zone", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("geo_enabled", T.BooleanType()),
        T.StructField("friends_count", T.LongType()),
        T.StructField("profile_link_color", T.StringType()),
        T.StructField("followers_count", T.LongType()),
        T.StructField("favourites_count", T.LongType()),
        T.StructField("profile_background_color", T.StringType()),
    ]
)

ENTITIES = T.StructType(
    [
        T.StructField("urls", T.ArrayType(T.StructType([T.StructField("url", T.StringType())]))),
        T.StructField("hashtags", T.ArrayType(T.StructType([T.StructField("text", T.StringType())]))),
    ]
)

PLACE = T.StructType([T.StructField("full_name", T.StringType())])

# Fields shared by a status and the post it embeds, in archive order.
POST_FIELDS = [
    T.StructField("id_str", T.StringType()),
    T.StructField("user", USER),
    T.StructField("full_text", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("place", PLACE),
    T.StructField("geo", T.StringType()),
    T.StructField("coordinates", T.StringType()),
    T.StructField("contributors", T.StringType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("favorite_count", T.LongType()),
    T.StructField("is_quote_status", T.BooleanType()),
    T.StructField("entities", ENTITIES),
]
POST = T.StructType(POST_FIELDS)
POST_COLUMNS = [f.name for f in POST_FIELDS]

STATUS_OWN_FIELDS = [
    T.StructField("lang", T.StringType()),
    T.StructField("favorited", T.BooleanType()),
    T.StructField("retweeted", T.BooleanType()),
    T.StructField("created_at", T.StringType()),
]

# One parsed status as it appears in a raw line (no collect_date).
STATUS = T.StructType(POST_FIELDS + STATUS_OWN_FIELDS + [T.StructField("retweeted_status", POST)])
STATUS_COLUMNS = [f.name for f in STATUS.fields]

# The archive: a status plus the day it was collected.
ARCHIVE = T.StructType(STATUS.fields + [T.StructField("collect_date", T.DateType())])

# Parse schema: STATUS plus the column that receives text that failed to parse.
STATUS_WITH_CORRUPT = T.StructType(STATUS.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])

STATUS_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("collect_date", T.DateType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

SEARCH_HITS = T.StructType(
    [
        T.StructField("id_str", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("collect_date", T.DateType()),
        T.StructField("searched_at", T.TimestampType()),
        T.StructField("rank", T.IntegerType()),
    ]
)

RUN_LOG_LINES = T.StructType(
    [
        T.StructField("log_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Output column -> field of the post a status refers to.
POSTS_MAP = [
    ("id", "id_str"),
    ("user_id", "user.id_str"),
    ("geo", "geo"),
    ("text", "full_text"),
    ("place", None),  # place name with a default, see functions.fields.place_name
    ("source", "source"),
    ("coordinates", "coordinates"),
    ("contributors", "contributors"),
    ("retweet_count", "retweet_count"),
    ("fav_count", "favorite_count"),
    ("is_quote", "is_quote_status"),
    ("urls", None),  # joined link list with a default, see functions.fields.join_urls
]

# Output column -> field of a user struct.
USERS_MAP = [
    ("id", "id_str"),
    ("name", "name"),
    ("lang", "lang"),
    ("is_verified", "verified"),
    ("location", "location"),
    ("time_zone", "time_zone"),
    ("created_at", "created_at"),
    ("description", "description"),
    ("screen_name", "screen_name"),
    ("geo_enabled", "geo_enabled"),
    ("friends_count", "friends_count"),
    ("profile_color", "profile_link_color"),
    ("followers_count", "followers_count"),
    ("favourites_count", "favourites_count"),
    ("background_color", "profile_background_color"),
]
USER_COLUMNS = [name for name, _ in USERS_MAP]

# Output column -> field of the outer status.
RETWEETS_MAP = [
    ("post_id", "id_str"),
    ("retweet_user_id", "user.id_str"),
    ("lang", "lang"),
    ("is_fav", "favorited"),
    ("source", "source"),
    ("fav_counts", "favorite_count"),
    ("is_retweet", "retweeted"),
    ("created_at", "created_at"),
    ("retweet_count", "retweet_count"),
]

POSTS_TABLE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("geo", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("place", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("coordinates", T.StringType()),
        T.StructField("contributors", T.StringType()),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("fav_count", T.LongType()),
        T.StructField("is_quote", T.BooleanType()),
        T.StructField("urls", T.StringType()),
        T.StructField("request_datetime", T.StringType()),
    ]
)

USERS_TABLE = T.StructType(
    [T.StructField(name, USER[field].dataType) for name, field in USERS_MAP]
    + [T.StructField("request_datetime", T.StringType())]
)

RETWEETS_TABLE = T.StructType(
    [
        T.StructField("post_id", T.StringType()),
        T.StructField("retweet_user_id", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("is_fav", T.BooleanType()),
        T.StructField("source", T.StringType()),
        T.StructField("fav_counts", T.LongType()),
        T.StructField("is_retweet", T.BooleanType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("request_datetime", T.StringType()),
    ]
)

REJECTS_TABLE = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("raw", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

TABLE_SCHEMAS = {"posts": POSTS_TABLE, "users": USERS_TABLE, "retweets": RETWEETS_TABLE}
