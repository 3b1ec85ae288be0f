"""Identifier keys and size-checked joins.

Status ids are decimal integers of up to 19 digits, stored as text.  Where ids
must compare as numbers they are cast to ``DECIMAL(20,0)`` (no precision loss,
unlike a double); text that is not a number keeps its own spelling as key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID_NUMBER = "decimal(20,0)"

# Rows up to which the small side of a join is broadcast after counting it.
DEFAULT_BROADCAST_ROWS = 2_000_000


def id_number(col: Column) -> Column:
    """The id as a number (null when the text is not a decimal integer)."""
    return col.try_cast(ID_NUMBER)


def id_key(col: Column) -> Column:
    """Canonical text of an id, so that '0042' and '42' join as the same number."""
    return F.coalesce(id_number(col).cast("string"), col)


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` with a side expected to be small, broadcasting it only if it is.

    The small side is counted first; within ``max_rows`` it is broadcast (no
    shuffle of ``big``), beyond it the join falls back to a shuffle join that
    AQE can still re-plan and split for skew.
    """
    if how in ("inner", "left", "left_outer", "left_semi", "left_anti", "semi", "anti") and small.count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)
