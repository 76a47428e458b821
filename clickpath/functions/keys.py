"""Picking one row per natural key from feeds that repeat or restate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order_col: str = "loaded_at", priority: str | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``.

    NULL in ``order_col`` counts as oldest.  ``priority`` (a numeric column,
    higher wins) breaks ties between rows of equal ``order_col``, and all other
    columns in turn break the ties that remain.  So the same rows always leave
    the same winner, however often and in whatever order they are read.  Rows
    with a NULL key form one group.  Rows are exchanged before they are sorted
    by key: most keys come once, so sorting them before as well would take the
    memory of a whole file and leave out hardly any.
    """
    first = [order_col] + ([priority] if priority else [])
    others = [c for c in df.columns if c != key and c not in first]
    picked = df.repartition(key).groupBy(key).agg(F.max(F.struct(*first, *others)).alias("_row")).select(key, "_row.*")
    return picked.select(*df.columns)


def once_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` for feeds whose repeated keys are exact copies."""
    return df.dropDuplicates([key])
