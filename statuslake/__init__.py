"""statuslake: Spark jobs that turn collected social-media statuses into lake tables.

The package reads landed raw status lines (one JSON object per line) and the typed
status archive, validates and quarantines bad lines, flattens statuses into the
``posts``, ``users`` and ``retweets`` tables, writes partitioned CSV and Parquet,
audits collector run logs and offers analytics over the archive.  Every operator
is a ``DataFrame -> DataFrame`` function built from Spark SQL expressions.
"""

__version__ = "0.1.0"
