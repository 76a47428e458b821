"""Every version of a restated row, with the time during which it was current."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.time import ntz


def version_history(rows: DataFrame, key: str, order_col: str = "loaded_at") -> DataFrame:
    """One row per version of each ``key``, with ``valid_from`` and ``valid_to`` in place of ``order_col``.

    A delivery that repeats the row before it starts no version; a value that returns after a
    change does.  NULL in ``order_col`` counts as oldest and leaves ``valid_from`` open;
    ``valid_to`` is open for the current version.  Of rows that share key and time, the greatest
    counts.  Rows without a key are left out.
    """
    values = [c for c in rows.columns if c not in (key, order_col)]
    in_order = Window.partitionBy(key).orderBy(F.asc_nulls_first(order_col))
    deliveries = rows.filter(F.col(key).isNotNull()).groupBy(key, order_col).agg(F.max(F.struct(*values)).alias("_row"))
    versions = deliveries.withColumn("_before", F.lag("_row").over(in_order)).filter(~F.col("_row").eqNullSafe(F.col("_before")))
    return versions.withColumn("valid_to", F.lead(order_col).over(in_order)) \
        .select(*[key if c == key else f"_row.{c}" for c in rows.columns if c != order_col], F.col(order_col).alias("valid_from"), "valid_to")


def as_known_at(history: DataFrame, when: dt.datetime | str) -> DataFrame:
    """The rows that were current at ``when``, to reproduce a report of that time."""
    at = ntz(when)
    return history.filter((F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))) \
        .drop("valid_from", "valid_to")
