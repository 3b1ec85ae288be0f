"""Column expressions used across the jobs; all are JVM-side Spark SQL functions."""

from statuslake.functions.fields import join_urls, place_name, post_of, url_list
from statuslake.functions.json import (
    is_blank,
    is_single_json_object,
    parse_status,
    status_json,
)
from statuslake.functions.text import client_name, fold_tag, mentions_term, term_pattern
from statuslake.functions.time import (
    created_day,
    epoch_day,
    format_load_stamp,
    format_request_stamp,
    parse_created_at,
)

__all__ = [
    "client_name",
    "created_day",
    "epoch_day",
    "fold_tag",
    "format_load_stamp",
    "format_request_stamp",
    "is_blank",
    "is_single_json_object",
    "join_urls",
    "mentions_term",
    "parse_created_at",
    "parse_status",
    "place_name",
    "post_of",
    "status_json",
    "term_pattern",
    "url_list",
]
