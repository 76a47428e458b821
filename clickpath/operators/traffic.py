"""Reports over sessions and raw events: traffic by day, device and visitor,
cohorts, tracker agreement and impressions that miss every session."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.time import MICROS_PER_DAY, epoch_micros, week_start
from clickpath.operators.journeys import session_ad_cost
from clickpath.operators.quality import canonical_campaign

COHORT_DAYS = 30


def daily_campaign_traffic(sessions: DataFrame) -> DataFrame:
    """Sessions, visitors and events per session date and first-touch campaign."""
    return sessions.groupBy(
        F.to_date("session_start").alias("session_date"), F.col("first_touch_campaign").alias("campaign_name")
    ).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("visitor_id").alias("visitors"),
        F.sum("event_count").cast("long").alias("events"),
    )


def new_vs_returning_sessions(sessions: DataFrame) -> DataFrame:
    """Visitors' first sessions against returning ones, per campaign."""
    n = F.col("session_number")
    return (
        sessions.filter(F.col("visitor_id").isNotNull())
        .groupBy(F.col("first_touch_campaign").alias("campaign_name"))
        .agg(F.count_if(n == 1).alias("new_sessions"), F.count_if(n > 1).alias("returning_sessions"))
        .withColumn("returning_share",
                    F.col("returning_sessions") / (F.col("new_sessions") + F.col("returning_sessions")))
    )


def engagement_by_device_country(sessions: DataFrame) -> DataFrame:
    """Sessions, events and mean length by device, country and engagement."""
    return sessions.groupBy("device_type", "geo_country", "engagement_level").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("event_count").cast("long").alias("events"),
        F.avg("session_duration_seconds").alias("avg_duration_seconds"),
    )


def conversion_identities(conversions: DataFrame) -> DataFrame:
    """(id, conversion_timestamp) for each non-NULL user or cookie id of a
    conversion with a timestamp."""
    c = conversions.filter(F.col("conversion_timestamp").isNotNull())
    ids = F.explode(F.array_compact(F.array("user_id", "anonymous_id")))
    return c.select(ids.alias("id"), "conversion_timestamp")


def visitor_activity_summary(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Sessions, events, first and last seen, high-engagement sessions and
    whether the visitor ever converted, per visitor."""
    converters = conversion_identities(conversions).select(F.col("id").alias("visitor_id")).distinct()
    per_visitor = (
        sessions.filter(F.col("visitor_id").isNotNull())
        .groupBy("visitor_id")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("event_count").cast("long").alias("events"),
            F.min("session_start").alias("first_seen"),
            F.max("session_end").alias("last_seen"),
            F.count_if(F.col("engagement_level") == "high").alias("high_sessions"),
        )
    )
    flagged = converters.withColumn("converted", F.lit(True))
    return per_visitor.join(flagged, "visitor_id", "left").withColumn(
        "converted", F.coalesce(F.col("converted"), F.lit(False))
    )


def cohort_conversion_by_first_week(sessions: DataFrame, conversions: DataFrame,
                                    window_days: int = COHORT_DAYS) -> DataFrame:
    """Visitors by the week of their first session, and the share converting
    within ``window_days`` of it."""
    starts = (
        sessions.filter(F.col("visitor_id").isNotNull())
        .groupBy("visitor_id")
        .agg(F.min("session_start").alias("_start"))
    )
    ids = conversion_identities(conversions)
    within = (epoch_micros(ids["conversion_timestamp"]) - epoch_micros(starts["_start"])).between(
        0, window_days * MICROS_PER_DAY
    )
    converted = (
        starts.join(ids, (starts["visitor_id"] == ids["id"]) & within, "left_semi")
        .select("visitor_id")
        .withColumn("_converted", F.lit(1))
    )
    return (
        starts.join(converted, "visitor_id", "left")
        .groupBy(week_start("_start").alias("cohort_week"))
        .agg(F.count(F.lit(1)).alias("visitors"), F.count("_converted").alias("converted_visitors"))
        .withColumn("conversion_share", F.col("converted_visitors") / F.col("visitors"))
    )


def top_visitors_by_events(tagged_events: DataFrame, sessions: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` visitors by events, with their session counts and first
    and last event times.  ``tagged_events`` holds one row per kept event with
    its ``visitor_id``."""
    per_visitor = (
        tagged_events.filter(F.col("visitor_id").isNotNull())
        .groupBy("visitor_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("event_timestamp").alias("first_seen"),
            F.max("event_timestamp").alias("last_seen"),
        )
    )
    leaders = per_visitor.orderBy(F.desc("events"), F.asc("visitor_id")).limit(top)
    counts = (
        sessions.join(leaders.select("visitor_id"), "visitor_id", "left_semi")
        .groupBy("visitor_id")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    rank = F.row_number().over(Window.orderBy(F.desc("events"), F.asc("visitor_id"))).cast("long")
    return leaders.join(counts, "visitor_id", "left").select(
        rank.alias("visitor_rank"), "visitor_id", "events",
        F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("sessions"), "first_seen", "last_seen",
    )


def tracker_session_agreement(tagged_events: DataFrame) -> DataFrame:
    """Sessions by how many distinct tracker session ids their events carry.

    ``tagged_events`` are sessionized events with ``tracker_session_id``.
    """
    per_session = (
        tagged_events.filter(F.col("visitor_id").isNotNull())
        .groupBy("visitor_id", "session_number")
        .agg(F.countDistinct("tracker_session_id").cast("long").alias("tracker_ids"))
    )
    return per_session.groupBy("tracker_ids").agg(F.count(F.lit(1)).alias("sessions"))


def impressions_outside_sessions(sessions: DataFrame, impressions: DataFrame) -> DataFrame:
    """Impressions shown to site visitors outside all of their sessions.

    ``impressions`` must hold one row per impression.  An impression counts
    when its cookie is some session's visitor; it is outside when no session
    of that visitor spans its time.
    """
    visitors = sessions.filter(F.col("visitor_id").isNotNull()).select(F.col("visitor_id").alias("anonymous_id")).distinct()
    shown = impressions.filter(
        F.col("anonymous_id").isNotNull() & F.col("impression_timestamp").isNotNull()
    ).join(visitors, "anonymous_id", "left_semi")
    inside = _impressions_in_sessions(sessions, shown)
    flagged = shown.join(inside.withColumn("_inside", F.lit(True)), "impression_id", "left")
    outside = F.col("_inside").isNull()
    return flagged.groupBy("campaign_id").agg(
        F.count_if(outside).alias("outside_impressions"),
        F.sum(F.when(outside, F.col("impression_cost"))).cast("decimal(20,4)").alias("outside_cost"),
        F.count(F.lit(1)).alias("visitor_impressions"),
    )


def _day(ts):
    return F.floor(epoch_micros(ts) / F.lit(MICROS_PER_DAY))


def _named(c: str):
    """Neither NULL nor the empty string."""
    return F.col(c).isNotNull() & (F.col(c) != "")


def _impressions_in_sessions(sessions: DataFrame, impressions: DataFrame) -> DataFrame:
    """Ids of impressions falling in a session of their cookie's visitor."""
    spans = sessions.filter(F.col("visitor_id").isNotNull()).select(
        "visitor_id", "session_start", "session_end",
        F.explode(F.sequence(_day("session_start"), _day("session_end"))).alias("_day"),
    )
    shown = impressions.select("impression_id", "anonymous_id", "impression_timestamp",
                               _day("impression_timestamp").alias("_iday"))
    cond = (
        (shown["anonymous_id"] == spans["visitor_id"])
        & (shown["_iday"] == spans["_day"])
        & shown["impression_timestamp"].between(spans["session_start"], spans["session_end"])
    )
    return shown.join(spans, cond, "left_semi").select("impression_id")


def spend_reconciliation(impressions: DataFrame, sessions: DataFrame, journeys: DataFrame) -> DataFrame:
    """Billed spend per campaign beside the spend sessions and journeys count.

    ``impressions`` must hold one row per impression.  Campaign texts are
    compared exactly; NULL and empty campaigns are left out.
    """
    billed = (
        impressions.filter(_named("campaign_id"))
        .groupBy(F.col("campaign_id").alias("campaign_name"))
        .agg(F.sum(F.col("impression_cost").cast("double")).alias("billed_spend"))
    )
    cost = session_ad_cost(sessions, impressions).select("session_id", "ad_cost")
    by_session = (
        sessions.filter(_named("first_touch_campaign"))
        .join(cost, "session_id", "left")
        .groupBy(F.col("first_touch_campaign").alias("campaign_name"))
        .agg(F.sum(F.col("ad_cost").cast("double")).alias("session_spend"))
    )
    by_journey = (
        journeys.filter(_named("touchpoint_campaign"))
        .groupBy(F.col("touchpoint_campaign").alias("campaign_name"))
        .agg(F.sum(F.col("ad_cost_at_touchpoint").cast("double")).alias("journey_spend"))
    )
    return billed.join(by_session, "campaign_name", "full").join(by_journey, "campaign_name", "full").select(
        "campaign_name", "billed_spend", "session_spend", "journey_spend"
    )


def spend_by_canonical_campaign(impressions: DataFrame, journeys: DataFrame) -> DataFrame:
    """Billed spend beside journey spend, with spellings of a campaign that differ in
    case or surrounding white space as one.

    ``impressions`` must hold one row per impression.  Campaigns without text are left out.
    """
    def total(rows: DataFrame, campaign: str, cost: str, name: str) -> DataFrame:
        named = rows.select(canonical_campaign(campaign).alias("canonical_campaign"), cost)
        return named.filter(_named("canonical_campaign")).groupBy("canonical_campaign").agg(
            F.sum(cost).cast("decimal(20,4)").alias(name))

    return total(impressions, "campaign_id", "impression_cost", "billed_spend").join(
        total(journeys, "touchpoint_campaign", "ad_cost_at_touchpoint", "journey_spend"), "canonical_campaign", "full")


def ad_frequency_response(impressions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Cookies per campaign and number of exposures, with the share that converted.

    Exposures count up to a cookie's first conversion, or all if it never converts.
    ``impressions`` and ``conversions`` must hold one row per key; rows without a cookie
    or a time are left out.
    """
    first = conversions.filter("anonymous_id is not null and conversion_timestamp is not null").groupBy("anonymous_id").agg(
        F.min("conversion_timestamp").alias("_converted"))
    shown = impressions.filter("anonymous_id is not null and impression_timestamp is not null").join(first, "anonymous_id", "left")
    exposures = (
        shown.filter(F.col("_converted").isNull() | (F.col("impression_timestamp") <= F.col("_converted")))
        .groupBy("campaign_id", "anonymous_id")
        .agg(F.count(F.lit(1)).alias("exposures"), F.max(F.col("_converted").isNotNull()).alias("_converts"))
    )
    return exposures.groupBy("campaign_id", "exposures").agg(
        F.count(F.lit(1)).alias("cookies"), F.count_if("_converts").alias("converted_cookies")
    ).withColumn("conversion_share", F.col("converted_cookies") / F.col("cookies"))


def approx_campaign_visitors(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct visitors per first-touch campaign from a HyperLogLog++ sketch."""
    return (
        sessions.filter(F.col("first_touch_campaign").isNotNull())
        .groupBy(F.col("first_touch_campaign").alias("campaign_name"))
        .agg(F.approx_count_distinct("visitor_id", rsd).cast("double").alias("approx_unique_visitors"))
    )


def session_duration_quantiles(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th-percentile session length per first-touch campaign."""
    return (
        sessions.filter(F.col("first_touch_campaign").isNotNull())
        .groupBy(F.col("first_touch_campaign").alias("campaign_name"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.percentile_approx("session_duration_seconds", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select("campaign_name", "sessions", F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p90_seconds"))
    )


def daily_spend_pacing(impressions: DataFrame, journeys: DataFrame) -> DataFrame:
    """Per campaign and day: what the platforms billed for impressions shown
    that day beside the linear revenue credited to the campaign by
    conversions of that day.  ``impressions`` must hold one row per
    impression; campaign texts compare exactly, NULL and empty are left out."""
    billed = (
        impressions.filter(_named("campaign_id") & F.col("impression_timestamp").isNotNull())
        .groupBy(F.col("campaign_id").alias("campaign_name"), F.to_date("impression_timestamp").alias("day"))
        .agg(F.sum(F.col("impression_cost").cast("double")).alias("billed_spend"),
             F.count(F.lit(1)).alias("impressions"))
    )
    credited = (
        journeys.filter(_named("touchpoint_campaign"))
        .groupBy(F.col("touchpoint_campaign").alias("campaign_name"), F.to_date("conversion_timestamp").alias("day"))
        .agg(F.sum("linear_attribution_value").alias("linear_revenue"),
             F.countDistinct("conversion_id").alias("conversions"))
    )
    return billed.join(credited, ["campaign_name", "day"], "full").select(
        "campaign_name", "day",
        F.coalesce(F.col("impressions"), F.lit(0)).cast("long").alias("impressions"), "billed_spend",
        F.coalesce(F.col("conversions"), F.lit(0)).cast("long").alias("conversions"), "linear_revenue",
    )
