"""Grouping tracked events into 30-minute-gap visitor sessions.

A visitor's events are ordered by ``(event_timestamp, event_id)``.  The first
event, and any event more than ``gap`` after the previous one, starts a new
session; a gap of exactly ``gap`` continues it.

Time is cut into slots as long as the gap.  Events of one slot are never more
than a gap apart, so all of a visitor's events in a slot belong to one session,
and sessions can only begin between slots.  A slot's first and last event time
therefore say all that numbering needs.

Scale: one visitor (a crawler cookie, or the NULL visitor) may hold a large
share of all events, so a window over a visitor's events would put them in one
task.  Here only the slots are windowed, one small row per visitor and slot,
combined map-side.  Events are joined with their slot's session number, which
spreads a busy slot over several tasks, and combined into sessions map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.identity import session_key, visitor_id
from clickpath.functions.keys import latest_per_key
from clickpath.functions.time import MICROS_PER_MINUTE, epoch_micros, micros_between
from clickpath.schemas import SESSION_COLUMNS

GAP_MINUTES = 30
# Engagement thresholds: (minimum events, seconds to exceed) for each level.
HIGH = (10, 300)
MEDIUM = (5, 120)


# Event columns a session is built from; the rest are pruned at the scan.
SESSION_INPUTS = ("event_id", "anonymous_id", "user_id", "event_timestamp", "page_url", "referrer_url",
                  "utm_source", "utm_medium", "utm_campaign", "device_type", "geo_country", "loaded_at")


def clean_events(events: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Drop events without a timestamp, then keep one row per event_id
    (latest ``loaded_at``, NULL oldest).

    ``columns`` (which must include ``event_id``, ``event_timestamp`` and
    ``loaded_at``) limits the columns kept, so that the Parquet scan reads
    only those: picking the latest row carries every kept column.
    """
    if columns is not None:
        events = events.select(*columns)
    return latest_per_key(events.filter(F.col("event_timestamp").isNotNull()), "event_id")


def number_slots(keyed: DataFrame, gap_us: int) -> DataFrame:
    """Session number of every visitor's slot (``_vk``, ``_vn``, ``_slot``), and the last event time before it."""
    in_order = Window.partitionBy("_vk", "_vn").orderBy("_slot")
    slots = keyed.groupBy("_vk", "_vn", "_slot").agg(F.min("_us").alias("_first"), F.max("_us").alias("_last")) \
        .withColumn("_prev_last", F.lag("_last").over(in_order))
    continues = F.coalesce(F.col("_first") - F.col("_prev_last") <= gap_us, F.lit(False))
    return slots.select("_vk", "_vn", "_slot", "_prev_last",
                        F.sum(F.when(continues, 0).otherwise(1)).over(in_order).alias("session_number"))


def sessionize(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Tag each event with ``visitor_id``, ``seconds_since_previous``,
    ``session_number`` and ``session_id``.

    ``events`` must already hold one row per event with a timestamp (see
    :func:`clean_events`).  All input columns are kept; the tracker's own
    ``session_id`` is renamed ``tracker_session_id``.  The gap is a minute or more.
    """
    gap_us = gap_minutes * MICROS_PER_MINUTE
    if "session_id" in events.columns:
        events = events.withColumnRenamed("session_id", "tracker_session_id")
    us = epoch_micros("event_timestamp")
    keyed = events.withColumns({
        "visitor_id": visitor_id(),
        # A non-NULL pair standing for the visitor, so that the NULL visitor
        # is one group in joins as it is in windows.
        "_vk": F.coalesce(visitor_id(), F.lit("")),
        "_vn": visitor_id().isNull(),
        "_us": us,
        "_slot": us - F.pmod(us, F.lit(gap_us)),
    })
    # A task's share of the slots is small enough to hash, so events needn't be sorted to meet them.
    tagged = keyed.join(number_slots(keyed, gap_us).hint("shuffle_hash"), ["_vk", "_vn", "_slot"])
    # Only jobs that ask for the time since the previous event sort events; else Spark drops this window.
    in_slot = Window.partitionBy("_vk", "_vn", "_slot").orderBy("event_timestamp", "event_id")
    previous = F.coalesce(F.lag("_us").over(in_slot), F.col("_prev_last"))
    return tagged.withColumns({
        "seconds_since_previous": (F.col("_us") - previous) / 1e6,
        "session_id": session_key(F.col("visitor_id"), F.col("session_number")),
    }).drop("_vk", "_vn", "_us", "_slot", "_prev_last")


def engagement_level(event_count, duration_us, high=HIGH, medium=MEDIUM):
    """``high`` for ``high[0]``+ events lasting over ``high[1]`` seconds,
    ``medium`` likewise, otherwise ``low``."""
    return (
        F.when((event_count >= high[0]) & (duration_us > high[1] * 1_000_000), "high")
        .when((event_count >= medium[0]) & (duration_us > medium[1] * 1_000_000), "medium")
        .otherwise("low")
    )


def rollup_sessions(tagged: DataFrame, high=HIGH, medium=MEDIUM) -> DataFrame:
    """One row per (visitor_id, session_number) from sessionized events.

    First and last touch come from the first and last event by
    ``(event_timestamp, event_id)`` and keep NULLs; ``user_id`` is the greatest
    non-NULL one.
    """
    order = F.struct("event_timestamp", "event_id")
    first = F.struct(
        F.col("utm_source").alias("source"),
        F.col("utm_medium").alias("medium"),
        F.col("utm_campaign").alias("campaign"),
        F.col("referrer_url").alias("referrer"),
        F.col("device_type").alias("device"),
        F.col("geo_country").alias("country"),
    )
    last = F.struct(
        F.col("utm_source").alias("source"),
        F.col("utm_medium").alias("medium"),
        F.col("utm_campaign").alias("campaign"),
    )
    agg = tagged.groupBy("visitor_id", "session_number").agg(
        F.max("user_id").alias("user_id"),
        F.min("event_timestamp").alias("session_start"),
        F.max("event_timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("event_count"),
        F.countDistinct("page_url").alias("unique_pages_viewed"),
        F.min_by(first, order).alias("_first"),
        F.max_by(last, order).alias("_last"),
    )
    duration_us = micros_between("session_start", "session_end")
    return agg.select(
        session_key(F.col("visitor_id"), F.col("session_number")).alias("session_id"),
        "visitor_id",
        "user_id",
        "session_number",
        "session_start",
        "session_end",
        (duration_us / 1e6).alias("session_duration_seconds"),
        "event_count",
        F.col("unique_pages_viewed").cast("long").alias("unique_pages_viewed"),
        F.col("_first.source").alias("first_touch_source"),
        F.col("_first.medium").alias("first_touch_medium"),
        F.col("_first.campaign").alias("first_touch_campaign"),
        F.col("_first.referrer").alias("landing_page_referrer"),
        F.col("_last.source").alias("last_touch_source"),
        F.col("_last.medium").alias("last_touch_medium"),
        F.col("_last.campaign").alias("last_touch_campaign"),
        F.col("_first.device").alias("device_type"),
        F.col("_first.country").alias("geo_country"),
        engagement_level(F.col("event_count"), duration_us, high, medium).alias("engagement_level"),
    )


def build_sessions(events: DataFrame, gap_minutes: int = GAP_MINUTES, high=HIGH, medium=MEDIUM) -> DataFrame:
    """The sessions table (19 columns) from raw tracked events."""
    tagged = sessionize(clean_events(events, SESSION_INPUTS), gap_minutes)
    return rollup_sessions(tagged, high, medium).select(*SESSION_COLUMNS)


def build_sessions_event_grain(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """The session table under the literal event-level grouping.

    Groups by visitor, session number and every event attribute including the
    timestamp, as the original session script does, so each group is usually
    one event: start equals end, duration is 0 and engagement is ``low``.
    First and last touch are taken over the whole session (full window frame),
    and identical result rows are merged.
    """
    tagged = sessionize(clean_events(events, SESSION_INPUTS), gap_minutes)
    order = F.struct("event_timestamp", "event_id")
    # First and last touch over the whole session, as an aggregate joined back
    # rather than a window, so a very long session is combined map-side.
    touches = tagged.groupBy("visitor_id", "session_number").agg(
        F.min_by(F.struct("utm_source", "utm_medium", "utm_campaign", "referrer_url", "device_type",
                          "geo_country"), order).alias("_first"),
        F.max_by(F.struct("utm_source", "utm_medium", "utm_campaign"), order).alias("_last"),
    ).withColumnRenamed("visitor_id", "_v").withColumnRenamed("session_number", "_n")
    keys = ["visitor_id", "session_number", "utm_source", "utm_medium", "utm_campaign", "referrer_url",
            "user_id", "device_type", "geo_country", "event_timestamp"]
    grouped = (
        tagged.groupBy(*keys)
        .agg(
            F.min("event_timestamp").alias("session_start"),
            F.max("event_timestamp").alias("session_end"),
            F.count(F.lit(1)).alias("event_count"),
            F.countDistinct("page_url").alias("unique_pages_viewed"),
            F.max("user_id").alias("_user"),
        )
    )
    grouped = grouped.join(
        touches,
        grouped["visitor_id"].eqNullSafe(touches["_v"]) & (grouped["session_number"] == touches["_n"]),
    )
    duration_us = micros_between("session_start", "session_end")
    return grouped.select(
        session_key(F.col("visitor_id"), F.col("session_number")).alias("session_id"),
        "visitor_id",
        F.col("_user").alias("user_id"),
        "session_number",
        "session_start",
        "session_end",
        (duration_us / 1e6).alias("session_duration_seconds"),
        "event_count",
        F.col("unique_pages_viewed").cast("long").alias("unique_pages_viewed"),
        F.col("_first.utm_source").alias("first_touch_source"),
        F.col("_first.utm_medium").alias("first_touch_medium"),
        F.col("_first.utm_campaign").alias("first_touch_campaign"),
        F.col("_first.referrer_url").alias("landing_page_referrer"),
        F.col("_last.utm_source").alias("last_touch_source"),
        F.col("_last.utm_medium").alias("last_touch_medium"),
        F.col("_last.utm_campaign").alias("last_touch_campaign"),
        F.col("_first.device_type").alias("device_type"),
        F.col("_first.geo_country").alias("geo_country"),
        engagement_level(F.col("event_count"), duration_us).alias("engagement_level"),
    ).distinct()
