"""Validate landed raw lines and split them into accepted statuses and rejects.

Each line is judged alone, so repeated lines get the same verdict:

``blank``      no non-whitespace character; neither accepted nor rejected
``malformed``  not exactly one JSON object, or a known field of the wrong type
``no_id``      a well-formed object whose ``id_str`` is missing, null or empty
``accepted``   everything else

The line is parsed once: the parse result is produced by a generator, which
the optimizer does not copy into the filters that follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statuslake.functions.exact_json import exact_values, value_at
from statuslake.functions.fields import RETWEETED
from statuslake.functions.json import OPAQUE, has_text_fields, is_blank, is_single_json_object, parse_status
from statuslake.schema import CORRUPT_COLUMN, STATUS_COLUMNS

ACCEPTED, BLANK, MALFORMED, NO_ID = "accepted", "blank", "malformed", "no_id"
TWEETS_FILE, ERROR_FILE = "output_json_tweets_", "output_json_error_"


def file_kind(file_name) -> F.Column:
    """'error' for a recovery file, else 'tweets'."""
    return F.when(F.col(file_name).contains(ERROR_FILE), F.lit("error")).otherwise(F.lit("tweets"))


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``status`` (the parsed struct) and ``verdict`` to every line."""
    line = F.col(line_col)
    parsed = lines.select(
        "*",
        F.inline(F.array(F.struct(F.when(~is_blank(line), parse_status(line)).alias("status")))),
    )
    status = F.col("status")
    verdict = (
        F.when(is_blank(line), F.lit(BLANK))
        .when(status.getField(CORRUPT_COLUMN).isNotNull(), F.lit(MALFORMED))
        .when(~is_single_json_object(line) | ~has_text_fields(line), F.lit(MALFORMED))
        .when(F.coalesce(F.length(status.getField("id_str")), F.lit(0)) == 0, F.lit(NO_ID))
        .otherwise(F.lit(ACCEPTED))
    )
    return parsed.withColumn("verdict", verdict)


def accepted_statuses(classified: DataFrame, keep=("line_id", "collect_date"), line_col: str = "line") -> DataFrame:
    """Accepted lines as flat status rows (status fields at top level).

    Fields that may hold any JSON value come as they are written in the line.  Few lines have
    one, and only those are scanned for it.
    """
    inner = [f"{RETWEETED}.{c}" for c in OPAQUE]
    given = F.coalesce(*[F.col(f"status.{c}") for c in (*OPAQUE, *inner)]).isNotNull()
    rows = classified.where(F.col("verdict") == ACCEPTED).withColumn("_exact", F.when(given, exact_values(F.col(line_col), [*OPAQUE, *inner])))

    def exact(path: str) -> F.Column:
        return F.coalesce(value_at(F.col("_exact"), path), F.col(f"status.{path}"))

    def field(name: str) -> F.Column:
        if name in OPAQUE:
            return exact(name)
        own = F.col(f"status.{name}")
        if name == RETWEETED:
            for c in OPAQUE:
                own = own.withField(c, exact(f"{RETWEETED}.{c}"))
        return own

    return rows.select(*[F.col(c) for c in keep], *[field(c).alias(c) for c in STATUS_COLUMNS])


def rejects(classified: DataFrame, keep=("line_id", "collect_date"), line_col: str = "line") -> DataFrame:
    """Rejected lines with their reason and the raw text unchanged."""
    return classified.where(F.col("verdict").isin(MALFORMED, NO_ID)).select(
        *[F.col(c) for c in keep], F.col("verdict").alias("reason"), F.col(line_col).alias("raw")
    )


def quarantine(lines: DataFrame, keep=("line_id", "collect_date"), line_col: str = "line"):
    """Split lines into ``(accepted statuses, rejects)``; persist ``lines`` if both are used."""
    classified = classify_lines(lines, line_col)
    return accepted_statuses(classified, keep, line_col), rejects(classified, keep, line_col)


class MalformedLineError(ValueError):
    """Raised in strict mode when a landed line is malformed."""


def strict(classified: DataFrame, id_col: str = "line_id") -> DataFrame:
    """Fail on the first malformed line instead of diverting it.

    A job scans the lines until it finds one malformed line (a limit of one
    stops it early) and raises with its id; otherwise ``classified`` is
    returned unchanged.
    """
    bad = classified.where(F.col("verdict") == MALFORMED).select(id_col).limit(1).collect()
    if bad:
        raise MalformedLineError(f"malformed status line {bad[0][0]}")
    return classified


def tweets_files_only(lines: DataFrame) -> DataFrame:
    """Lines of the collector's normal day files (recovery files left out)."""
    return lines.where(F.col("file_name").contains(TWEETS_FILE))
