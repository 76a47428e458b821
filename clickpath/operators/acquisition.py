"""What visits bring in, by the page they start on and by the campaign that first brought the visitor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.identity import session_key, visitor_id
from clickpath.functions.time import MICROS_PER_DAY, micros_between
from clickpath.operators.journeys import match_sessions
from clickpath.operators.quality import canonical_campaign

MONEY = "decimal(20,2)"
VISIT_INPUTS = ("event_id", "anonymous_id", "user_id", "event_timestamp", "page_url", "loaded_at")


def page_of(url: str) -> Column:
    """An address without its query and fragment, so that campaign tags don't split a page."""
    return F.regexp_extract(url, "^[^?#]*", 0)


def visits(tagged: DataFrame) -> DataFrame:
    """One row per session with its span, number of events and landing page, from sessionized events."""
    order = F.struct("event_timestamp", "event_id")
    return tagged.groupBy("visitor_id", "session_number").agg(
        F.min("event_timestamp").alias("session_start"), F.max("event_timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("event_count"), F.min_by("page_url", order).alias("_url"),
    ).select(session_key(F.col("visitor_id"), F.col("session_number")).alias("session_id"), "visitor_id", "session_start",
             "session_end", "event_count", page_of("_url").alias("landing_page"))


def landing_page_performance(visited: DataFrame, conversions: DataFrame) -> DataFrame:
    """Sessions, bounces and what conversions bring in per landing page.

    ``visited`` (see :func:`visits`) is read twice, so it had better be stored.  A bounce is a
    session of one event.  Sessions without a visitor count, but no conversion is theirs.
    """
    earned = match_sessions(conversions, visited).filter(F.col("session_id").isNotNull()).select("session_id", "conversion_id") \
        .join(conversions.select("conversion_id", "conversion_value"), "conversion_id") \
        .groupBy("session_id").agg(F.sum("conversion_value").alias("value"), F.lit(1).alias("converted"))
    sessions, bounces = F.count(F.lit(1)), F.count_if(F.col("event_count") == 1)
    return visited.join(earned, "session_id", "left").groupBy("landing_page").agg(
        sessions.alias("sessions"), bounces.alias("bounces"), (bounces / sessions).alias("bounce_rate"),
        F.count("converted").alias("converted_sessions"), F.sum("value").cast(MONEY).alias("revenue"))


def acquisition_payback(sessions: DataFrame, conversions: DataFrame, impressions: DataFrame) -> DataFrame:
    """How many days each campaign takes to earn its ad spend back from the visitors it first brought.

    A visitor belongs to the campaign of the first session, whatever the spelling of its tag, and
    brings in the conversions from then on.  ``payback_days`` is the first whole number of days
    after which a campaign's visitors, each counted from the own start, have brought in what it was billed.
    """
    named = F.col("canonical_campaign").isNotNull() & (F.col("canonical_campaign") != "")
    brought = sessions.filter((F.col("session_number") == 1) & F.col("visitor_id").isNotNull()).select(
        "visitor_id", F.col("session_start").alias("start"), canonical_campaign("first_touch_campaign").alias("canonical_campaign")).filter(named)
    spend = impressions.select(canonical_campaign("campaign_id").alias("canonical_campaign"), "impression_cost").filter(named) \
        .groupBy("canonical_campaign").agg(F.sum("impression_cost").cast("decimal(20,4)").alias("billed_spend"))
    after = micros_between("start", "conversion_timestamp")
    # A conversion counts from the first whole day that ends no earlier than it happens.
    earned = conversions.select(visitor_id().alias("visitor_id"), "conversion_timestamp", "conversion_value") \
        .join(brought, "visitor_id").filter(after >= 0) \
        .groupBy("canonical_campaign", F.ceil(after / F.lit(MICROS_PER_DAY)).alias("day")).agg(F.sum("conversion_value").alias("value"))
    visitors = brought.groupBy("canonical_campaign").agg(F.count(F.lit(1)).alias("new_visitors")) \
        .join(spend, "canonical_campaign", "left")
    days = earned.unionByName(visitors.select("canonical_campaign", F.lit(0).cast("long").alias("day"),
                                              F.lit(None).cast(MONEY).alias("value")))
    so_far = F.sum(F.coalesce("value", F.lit(0).cast(MONEY))).over(Window.partitionBy("canonical_campaign").orderBy("day"))
    return days.withColumn("so_far", so_far).join(visitors, "canonical_campaign") \
        .groupBy("canonical_campaign", "new_visitors", "billed_spend").agg(
            F.sum(F.when(F.col("day") <= 30, F.col("value"))).cast(MONEY).alias("revenue_30d"),
            F.sum(F.when(F.col("day") <= 90, F.col("value"))).cast(MONEY).alias("revenue_90d"),
            F.min(F.when(F.col("so_far") >= F.col("billed_spend"), F.col("day"))).alias("payback_days"))
