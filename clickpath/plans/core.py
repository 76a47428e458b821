"""Jobs for the three derived layers: sessions, journeys and the campaign report.

Each job takes a Spark session and the folder holding the raw feeds and
returns a DataFrame.  Jobs whose layer is stored write it under the shared
working folder and return the stored table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpath.operators import journeys as J
from clickpath.operators import reporting as R
from clickpath.operators import sessions as S
from clickpath.plans import inputs
from clickpath.session import scratch_path
from clickpath.sources import layers

SESSION_LAYOUT = dict(date_col="session_date", date_of="session_start", sort_by=("visitor_id", "session_start"))
JOURNEY_LAYOUT = dict(date_col="conversion_date", date_of="conversion_timestamp",
                      sort_by=("touchpoint_campaign", "conversion_id", "touchpoint_position"))


def sessions_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions computed from the event feed (not stored)."""
    return S.build_sessions(inputs.web_events(spark, data_dir))


def stored_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions kept in the shared folder, for jobs that read them several times: events are
    grouped once, and each use reads only the columns it needs."""
    return layers.store_and_read(sessions_of(spark, data_dir), scratch_path(spark, "shared-sessions"))


def journeys_of(spark: SparkSession, data_dir: str, sessions: DataFrame | None = None) -> DataFrame:
    """Customer journeys computed from the feeds (not stored).  They use sessions twice, for ad
    cost and as touchpoints."""
    sessions = sessions if sessions is not None else stored_sessions(spark, data_dir)
    return J.build_journeys(inputs.conversions(spark, data_dir), sessions, inputs.ad_impressions(spark, data_dir))


def build_sessions(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Sessionize the event feed and store the sessions table by start date."""
    path = out_path or scratch_path(spark, "sessions")
    return layers.store_and_read(sessions_of(spark, data_dir), path, **SESSION_LAYOUT)


def sessionize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept event with its visitor, session number and session id."""
    events = S.clean_events(inputs.web_events(spark, data_dir), ("event_id", "user_id", "anonymous_id",
                                                                   "event_timestamp", "loaded_at"))
    tagged = S.sessionize(events)
    return tagged.select("event_id", "visitor_id", "event_timestamp", "seconds_since_previous",
                         "session_number", "session_id")


def sessions_event_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session table under the literal event-level grouping."""
    return S.build_sessions_event_grain(inputs.web_events(spark, data_dir))


def session_ad_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions and their cost inside each visitor session."""
    imps = J.clean_impressions(inputs.ad_impressions(spark, data_dir), J.IMPRESSION_INPUTS)
    cost = J.session_ad_cost(sessions_of(spark, data_dir), imps)
    return cost.select("session_id", "visitor_id", "ad_impressions_count", "ad_cost")


def build_customer_journeys(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Credit each conversion to the prior 90 days of sessions; store the
    journeys table by conversion date."""
    path = out_path or scratch_path(spark, "journeys")
    return layers.store_and_read(journeys_of(spark, data_dir), path, **JOURNEY_LAYOUT)


def conversion_session_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session each conversion happened in, allowing five minutes after its end."""
    conv = J.clean_conversions(inputs.conversions(spark, data_dir), J.CONVERSION_INPUTS)
    return J.match_sessions(conv, sessions_of(spark, data_dir))


def build_campaign_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """The campaign report with traffic, spend, revenue, ROI and tier."""
    sessions = stored_sessions(spark, data_dir)
    return R.build_campaign_roi(journeys_of(spark, data_dir, sessions), sessions)


def campaign_roi_by_canonical_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """The campaign report with campaign tags folded to one spelling."""
    sessions = stored_sessions(spark, data_dir)
    return R.build_campaign_roi_canonical(journeys_of(spark, data_dir, sessions), sessions)


def linear_campaign_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per campaign under linear attribution."""
    return R.linear_campaign_revenue(journeys_of(spark, data_dir))


def campaign_revenue_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per campaign, source and medium under the five models."""
    return R.campaign_revenue(journeys_of(spark, data_dir))


def campaign_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, visitors, mean length and engaged sessions per campaign."""
    return R.campaign_traffic(sessions_of(spark, data_dir))


# Reference SQL (DuckDB, tables as views under their feed names) stating what
# the jobs above return.  Written in a different form from the Spark code:
# one window per visitor, a plain OR join, impressions joined afterwards.

# One current row per event: latest loaded_at, then the higher feed priority.
EVENTS_ONCE_TEMPLATE = """
ev AS (
  SELECT * EXCLUDE (rn, prio) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY loaded_at DESC NULLS LAST, prio DESC) AS rn
    FROM ({source}) WHERE event_timestamp IS NOT NULL)
  WHERE rn = 1),"""

SESSIONS_FROM_EV = """
seq AS (
  SELECT *, coalesce(user_id, anonymous_id) AS visitor_id,
    lag(event_timestamp) OVER (PARTITION BY coalesce(user_id, anonymous_id)
                               ORDER BY event_timestamp, event_id) AS prev_ts
  FROM ev),
tagged AS (
  SELECT *,
    date_diff('microsecond', prev_ts, event_timestamp) / 1e6 AS seconds_since_previous,
    sum(CASE WHEN prev_ts IS NULL OR date_diff('microsecond', prev_ts, event_timestamp) > 1800000000
             THEN 1 ELSE 0 END)
      OVER (PARTITION BY visitor_id ORDER BY event_timestamp, event_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS session_number
  FROM seq),
agg AS (
  SELECT visitor_id, session_number, max(user_id) AS user_id,
    min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
    count(*) AS event_count, count(DISTINCT page_url) AS unique_pages_viewed,
    arg_min({'s': utm_source, 'm': utm_medium, 'c': utm_campaign, 'r': referrer_url,
             'd': device_type, 'g': geo_country}, {'t': event_timestamp, 'e': event_id}) AS f,
    arg_max({'s': utm_source, 'm': utm_medium, 'c': utm_campaign}, {'t': event_timestamp, 'e': event_id}) AS l
  FROM tagged GROUP BY visitor_id, session_number),
sessions AS (
  SELECT md5(visitor_id || '-' || session_number::VARCHAR) AS session_id, visitor_id, user_id, session_number,
    session_start, session_end, date_diff('microsecond', session_start, session_end) / 1e6 AS session_duration_seconds,
    event_count, unique_pages_viewed,
    f.s AS first_touch_source, f.m AS first_touch_medium, f.c AS first_touch_campaign, f.r AS landing_page_referrer,
    l.s AS last_touch_source, l.m AS last_touch_medium, l.c AS last_touch_campaign,
    f.d AS device_type, f.g AS geo_country,
    CASE WHEN event_count >= 10 AND date_diff('microsecond', session_start, session_end) > 300000000 THEN 'high'
         WHEN event_count >= 5 AND date_diff('microsecond', session_start, session_end) > 120000000 THEN 'medium'
         ELSE 'low' END AS engagement_level
  FROM agg)
"""

SESSIONS_CTE = EVENTS_ONCE_TEMPLATE.format(source="SELECT *, 0 AS prio FROM web_events") + SESSIONS_FROM_EV

SESSIONS_SQL = f"WITH {SESSIONS_CTE} SELECT * FROM sessions"

SESSIONIZED_EVENTS_SQL = f"""WITH {SESSIONS_CTE}
SELECT event_id, visitor_id, event_timestamp, seconds_since_previous, session_number,
  md5(visitor_id || '-' || session_number::VARCHAR) AS session_id
FROM tagged"""

JOURNEYS_FROM_EV = SESSIONS_FROM_EV + """,
conv AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY conversion_id ORDER BY loaded_at DESC NULLS LAST) AS rn
    FROM conversions)
  WHERE rn = 1 AND conversion_timestamp IS NOT NULL),
imp AS (SELECT DISTINCT ON (impression_id) * FROM ad_impressions),
session_cost AS (
  SELECT s.session_id, s.visitor_id, count(i.impression_id) AS ad_impressions_count, sum(i.impression_cost) AS ad_cost
  FROM sessions s LEFT JOIN imp i
    ON i.anonymous_id = s.visitor_id AND i.impression_timestamp BETWEEN s.session_start AND s.session_end
  WHERE s.visitor_id IS NOT NULL
  GROUP BY s.session_id, s.visitor_id),
touch AS (
  SELECT c.conversion_id, c.conversion_timestamp, c.conversion_value, s.session_id, s.session_start,
    s.first_touch_source AS touchpoint_source, s.first_touch_medium AS touchpoint_medium,
    s.first_touch_campaign AS touchpoint_campaign, s.device_type, s.engagement_level,
    coalesce(k.ad_impressions_count, 0) AS ad_impressions_count, k.ad_cost AS ad_cost_at_touchpoint
  FROM conv c
  JOIN sessions s
    ON (c.user_id = s.user_id OR c.anonymous_id = s.visitor_id)
   AND s.session_start <= c.conversion_timestamp
   AND s.session_start >= c.conversion_timestamp - INTERVAL 90 DAY
  LEFT JOIN session_cost k ON k.session_id = s.session_id),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY conversion_id ORDER BY session_start, session_id) AS p,
    count(*) OVER (PARTITION BY conversion_id) AS n,
    date_diff('microsecond', session_start, conversion_timestamp) / 86400e6 AS d
  FROM touch),
journeys AS (
  SELECT conversion_id, conversion_timestamp, conversion_value, session_id, session_start,
    touchpoint_source, touchpoint_medium, touchpoint_campaign, device_type, engagement_level,
    p AS touchpoint_position, n AS total_touchpoints, d AS days_before_conversion,
    ad_impressions_count, ad_cost_at_touchpoint,
    CASE WHEN p = 1 THEN conversion_value ELSE 0 END AS first_touch_value,
    CASE WHEN p = n THEN conversion_value ELSE 0 END AS last_touch_value,
    conversion_value::DOUBLE / n AS linear_attribution_value,
    conversion_value::DOUBLE * exp(-0.1 * d) / sum(exp(-0.1 * d)) OVER (PARTITION BY conversion_id) AS time_decay_value,
    CASE WHEN n = 1 THEN conversion_value::DOUBLE
         WHEN p = 1 THEN conversion_value::DOUBLE * 0.4
         WHEN p = n THEN conversion_value::DOUBLE * 0.4
         ELSE conversion_value::DOUBLE * 0.2 / (n - 2) END AS position_based_value,
    CASE WHEN p = 1 THEN 'acquisition' WHEN p = n THEN 'conversion' ELSE 'nurture' END AS touchpoint_role
  FROM ranked)
"""

JOURNEYS_CTE = EVENTS_ONCE_TEMPLATE.format(source="SELECT *, 0 AS prio FROM web_events") + JOURNEYS_FROM_EV

JOURNEYS_SQL = f"WITH {JOURNEYS_CTE} SELECT * FROM journeys"

SESSION_AD_COST_SQL = f"WITH {JOURNEYS_CTE} SELECT session_id, visitor_id, ad_impressions_count, ad_cost FROM session_cost"

CONVERSION_SESSION_MATCH_SQL = f"""WITH {JOURNEYS_CTE}
SELECT c.conversion_id, c.conversion_timestamp, s.session_id, s.session_start
FROM conv c LEFT JOIN sessions s
  ON coalesce(c.user_id, c.anonymous_id) = s.visitor_id
 AND c.conversion_timestamp BETWEEN s.session_start AND s.session_end + INTERVAL 5 MINUTE"""

LINEAR_CAMPAIGN_REVENUE_SQL = f"""WITH {JOURNEYS_CTE}
SELECT touchpoint_campaign AS campaign_name, sum(linear_attribution_value) AS linear_attribution_revenue
FROM journeys WHERE touchpoint_campaign IS NOT NULL AND touchpoint_campaign <> ''
GROUP BY 1"""

CAMPAIGN_REVENUE_BY_MODEL_SQL = f"""WITH {JOURNEYS_CTE}
SELECT touchpoint_campaign AS campaign_name, touchpoint_source AS source, touchpoint_medium AS medium,
  sum(first_touch_value)::DOUBLE AS first_touch_revenue, sum(last_touch_value)::DOUBLE AS last_touch_revenue,
  sum(linear_attribution_value) AS linear_attribution_revenue, sum(time_decay_value) AS time_decay_revenue,
  sum(position_based_value) AS position_based_revenue
FROM journeys WHERE touchpoint_campaign IS NOT NULL AND touchpoint_campaign <> ''
GROUP BY 1, 2, 3"""

CAMPAIGN_TRAFFIC_SQL = f"""WITH {SESSIONS_CTE}
SELECT first_touch_campaign AS campaign_name, count(*) AS total_sessions,
  count(DISTINCT visitor_id) AS unique_visitors, avg(session_duration_seconds) AS avg_session_duration,
  count(*) FILTER (WHERE engagement_level = 'high') AS high_engagement_sessions
FROM sessions WHERE first_touch_campaign IS NOT NULL GROUP BY 1"""

SESSIONS_EVENT_GRAIN_SQL = f"""WITH {SESSIONS_CTE},
g AS (
  SELECT visitor_id, session_number, utm_source, utm_medium, utm_campaign, referrer_url, user_id, device_type,
    geo_country, event_timestamp, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
    count(*) AS event_count, count(DISTINCT page_url) AS unique_pages_viewed, max(user_id) AS grouped_user
  FROM tagged
  GROUP BY visitor_id, session_number, utm_source, utm_medium, utm_campaign, referrer_url, user_id, device_type,
    geo_country, event_timestamp)
SELECT DISTINCT md5(g.visitor_id || '-' || g.session_number::VARCHAR) AS session_id, g.visitor_id,
  g.grouped_user AS user_id, g.session_number, g.session_start, g.session_end,
  date_diff('microsecond', g.session_start, g.session_end) / 1e6 AS session_duration_seconds,
  g.event_count, g.unique_pages_viewed,
  a.f.s AS first_touch_source, a.f.m AS first_touch_medium, a.f.c AS first_touch_campaign,
  a.f.r AS landing_page_referrer, a.l.s AS last_touch_source, a.l.m AS last_touch_medium,
  a.l.c AS last_touch_campaign, a.f.d AS device_type, a.f.g AS geo_country,
  CASE WHEN g.event_count >= 10 AND date_diff('microsecond', g.session_start, g.session_end) > 300000000 THEN 'high'
       WHEN g.event_count >= 5 AND date_diff('microsecond', g.session_start, g.session_end) > 120000000 THEN 'medium'
       ELSE 'low' END AS engagement_level
FROM g JOIN agg a ON a.visitor_id IS NOT DISTINCT FROM g.visitor_id AND a.session_number = g.session_number"""
