"""Visitors per campaign over any range of days, from small daily summaries.

Distinct visitors can't be added up over days, but sketches of them can be merged.  Each
campaign and day keeps one HyperLogLog sketch of its visitors, of at most some KB; the sketches
of a range, merged, estimate the range's distinct visitors without reading sessions or events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Sketches have 2 to this power of slots: a relative standard error of 0.8%.
PRECISION = 14


def daily_visitors(sessions: DataFrame, precision: int = PRECISION) -> DataFrame:
    """(``campaign_name``, ``day``, ``visitors``): a sketch per first-touch campaign and day of session start.

    Sessions without a campaign or visitor are left out; the empty string is a campaign.
    """
    named = sessions.filter(F.col("first_touch_campaign").isNotNull() & F.col("visitor_id").isNotNull())
    return named.groupBy(F.col("first_touch_campaign").alias("campaign_name"), F.to_date("session_start").alias("day")).agg(
        F.hll_sketch_agg("visitor_id", precision).alias("visitors"))


def visitors_between(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Estimated distinct visitors per campaign from ``first`` to ``last``, both included."""
    return daily.filter(F.col("day").between(first, last)).groupBy("campaign_name").agg(
        F.hll_sketch_estimate(F.hll_union_agg("visitors")).cast("double").alias("visitors"))


def trailing_visitors(daily: DataFrame, ranges: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Per campaign and day, the estimated distinct visitors of the last 7 and 28 days (``visitors_7d``, ...),
    the day included.  A campaign has one row per day, so its window stays small."""
    days = Window.partitionBy("campaign_name").orderBy(F.unix_date("day"))
    return daily.select("campaign_name", "day", *[
        F.hll_sketch_estimate(F.hll_union_agg("visitors").over(days.rangeBetween(1 - n, 0))).cast("double").alias(f"visitors_{n}d")
        for n in ranges])
