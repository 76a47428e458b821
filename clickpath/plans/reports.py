"""Jobs for the analysis reports built on sessions and journeys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpath.operators import journeys as J
from clickpath.operators import models as M
from clickpath.operators import paths as P
from clickpath.operators import sessions as S
from clickpath.operators import traffic as T
from clickpath.operators.reach import daily_visitors, trailing_visitors
from clickpath.plans import inputs
from clickpath.plans.core import JOURNEYS_CTE, SESSIONS_CTE, journeys_of, sessions_of, stored_sessions
from clickpath.session import scratch_path
from clickpath.sources import layers


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions, spend, revenue and ROI per traffic source and medium."""
    return P.channel_performance(journeys_of(spark, data_dir))


def daily_campaign_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, visitors and events per day and first-touch campaign."""
    return T.daily_campaign_traffic(sessions_of(spark, data_dir))


def weekly_campaign_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear and time-decay revenue per conversion week and campaign."""
    return P.weekly_campaign_revenue(journeys_of(spark, data_dir))


def journey_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converting journeys and their value by number of touchpoints."""
    return P.journey_length_distribution(journeys_of(spark, data_dir))


def time_to_conversion_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journeys by whole days from first touchpoint to conversion."""
    return P.time_to_conversion_distribution(journeys_of(spark, data_dir))


def top_conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent campaign paths to conversion."""
    return P.top_conversion_paths(journeys_of(spark, data_dir))


def assisted_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions each campaign closed and those it assisted."""
    return P.assisted_conversions(journeys_of(spark, data_dir))


def first_last_touch_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions by opening and closing campaign."""
    return P.first_last_touch_matrix(journeys_of(spark, data_dir))


def campaign_pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions whose journeys touch both campaigns of each pair."""
    return P.campaign_pair_overlap(journeys_of(spark, data_dir))


def attribution_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit handed out per attribution model against converted value."""
    return P.attribution_reconciliation(journeys_of(spark, data_dir))


def product_linear_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear credit per product and campaign."""
    # Reduced once with all columns, so value and products come from the same delivery.
    conv = J.clean_conversions(inputs.conversions(spark, data_dir), (*J.CONVERSION_INPUTS, "product_ids"))
    journeys = J.build_journeys(conv, stored_sessions(spark, data_dir), inputs.ad_impressions(spark, data_dir))
    return P.product_linear_revenue(journeys, conv)


def approx_days_to_conversion_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile days to conversion per campaign."""
    return P.days_to_conversion_quantiles(journeys_of(spark, data_dir))


def new_vs_returning_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """First against returning sessions per first-touch campaign."""
    return T.new_vs_returning_sessions(sessions_of(spark, data_dir))


def engagement_by_device_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions by device, country and engagement level."""
    return T.engagement_by_device_country(sessions_of(spark, data_dir))


def visitor_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-visitor sessions, events, first and last seen and conversion flag."""
    return T.visitor_activity_summary(sessions_of(spark, data_dir), inputs.conversions(spark, data_dir))


def cohort_conversion_by_first_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of visitors converting within 30 days, by week of first session."""
    return T.cohort_conversion_by_first_week(sessions_of(spark, data_dir), inputs.conversions(spark, data_dir))


def top_visitors_by_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten visitors with the most events."""
    tagged = S.sessionize(S.clean_events(inputs.web_events(spark, data_dir), S.SESSION_INPUTS))
    return T.top_visitors_by_events(tagged, S.rollup_sessions(tagged))


def tracker_session_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions by number of distinct tracker session ids."""
    columns = ("event_id", "user_id", "anonymous_id", "session_id", "event_timestamp", "loaded_at")
    tagged = S.sessionize(S.clean_events(inputs.web_events(spark, data_dir), columns))
    return T.tracker_session_agreement(tagged)


def impressions_outside_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions to site visitors that fall in none of their sessions."""
    columns = J.IMPRESSION_INPUTS + ("campaign_id",)
    imps = J.clean_impressions(inputs.ad_impressions(spark, data_dir), columns)
    return T.impressions_outside_sessions(sessions_of(spark, data_dir), imps)


def spend_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed spend against session and journey spend per campaign."""
    sessions = stored_sessions(spark, data_dir)
    imps = J.clean_impressions(inputs.ad_impressions(spark, data_dir), J.IMPRESSION_INPUTS + ("campaign_id",))
    return T.spend_reconciliation(imps, sessions, journeys_of(spark, data_dir, sessions))


def spend_by_canonical_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed spend against journey spend per campaign, whatever its spelling."""
    imps = J.clean_impressions(inputs.ad_impressions(spark, data_dir), ("impression_id", "campaign_id", "impression_cost"))
    return T.spend_by_canonical_campaign(imps, journeys_of(spark, data_dir))


def ad_frequency_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many cookies each campaign reached how often, and what share of them converted."""
    imps = J.clean_impressions(inputs.ad_impressions(spark, data_dir),
                               ("impression_id", "anonymous_id", "campaign_id", "impression_timestamp"))
    return T.ad_frequency_response(imps, J.clean_conversions(inputs.conversions(spark, data_dir), J.CONVERSION_INPUTS))


def daily_spend_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed spend per campaign and day beside the linear revenue of that
    day's conversions."""
    imps = J.clean_impressions(inputs.ad_impressions(spark, data_dir), J.IMPRESSION_INPUTS + ("campaign_id",))
    return T.daily_spend_pacing(imps, journeys_of(spark, data_dir))


def approx_campaign_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct visitors per first-touch campaign."""
    return T.approx_campaign_visitors(sessions_of(spark, data_dir))


def campaign_reach_by_period(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Distinct visitors per campaign over the 7 and 28 days up to each day, answered from stored daily sketches."""
    daily = layers.store_and_read(daily_visitors(sessions_of(spark, data_dir)), out_path or scratch_path(spark, "daily-visitors"))
    return trailing_visitors(daily)


def approx_session_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile session length per campaign."""
    return T.session_duration_quantiles(sessions_of(spark, data_dir))


def unattributed_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions with no touchpoint, and why."""
    conv = J.clean_conversions(inputs.conversions(spark, data_dir), J.CONVERSION_INPUTS)
    return J.unattributed(conv, sessions_of(spark, data_dir))


def markov_removal_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign credit from the removal effect in a Markov chain of paths."""
    sessions = stored_sessions(spark, data_dir)
    return M.markov_removal_attribution(journeys_of(spark, data_dir, sessions), sessions)


def shapley_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign credit by Shapley value over campaign coalitions."""
    return M.shapley_attribution(journeys_of(spark, data_dir))


def data_driven_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Touchpoint credit from learned conversion odds."""
    sessions = stored_sessions(spark, data_dir)
    return M.data_driven_attribution(journeys_of(spark, data_dir, sessions), sessions)


def session_conversion_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion probability of every session from its own features."""
    sessions = stored_sessions(spark, data_dir)
    matches = J.match_sessions(J.clean_conversions(inputs.conversions(spark, data_dir), J.CONVERSION_INPUTS), sessions)
    return M.session_conversion_propensity(sessions, matches)


# Reference SQL (DuckDB, feeds as views under their names) stating what the
# report jobs above return.

NAMED = "touchpoint_campaign IS NOT NULL AND touchpoint_campaign <> ''"

CHANNEL_PERFORMANCE_SQL = f"""WITH {JOURNEYS_CTE}
SELECT touchpoint_source AS source, touchpoint_medium AS medium, count(DISTINCT conversion_id) AS conversions,
  count(*) AS touchpoints, sum(ad_cost_at_touchpoint)::DOUBLE AS ad_spend,
  sum(linear_attribution_value) AS linear_revenue, sum(time_decay_value) AS time_decay_revenue,
  CASE WHEN sum(ad_cost_at_touchpoint) > 0
       THEN (sum(linear_attribution_value) - sum(ad_cost_at_touchpoint)::DOUBLE) / sum(ad_cost_at_touchpoint)::DOUBLE * 100
  END AS roi_pct_linear
FROM journeys GROUP BY 1, 2"""

DAILY_CAMPAIGN_TRAFFIC_SQL = f"""WITH {SESSIONS_CTE}
SELECT session_start::DATE AS session_date, first_touch_campaign AS campaign_name, count(*) AS sessions,
  count(DISTINCT visitor_id) AS visitors, sum(event_count)::BIGINT AS events
FROM sessions GROUP BY 1, 2"""

WEEKLY_CAMPAIGN_REVENUE_SQL = f"""WITH {JOURNEYS_CTE}
SELECT date_trunc('week', conversion_timestamp)::DATE AS week_start, touchpoint_campaign AS campaign_name,
  count(DISTINCT conversion_id) AS conversions, sum(linear_attribution_value) AS linear_revenue,
  sum(time_decay_value) AS time_decay_revenue
FROM journeys WHERE {NAMED} GROUP BY 1, 2"""

JOURNEY_LENGTH_DISTRIBUTION_SQL = f"""WITH {JOURNEYS_CTE}
SELECT total_touchpoints AS touchpoints, count(*) AS conversions, sum(conversion_value) AS conversion_value_total
FROM journeys WHERE touchpoint_position = 1 GROUP BY 1"""

TIME_TO_CONVERSION_DISTRIBUTION_SQL = f"""WITH {JOURNEYS_CTE}
SELECT floor(days_before_conversion)::BIGINT AS days, count(*) AS conversions,
  sum(conversion_value) AS conversion_value_total
FROM journeys WHERE touchpoint_position = 1 GROUP BY 1"""

TOP_CONVERSION_PATHS_SQL = f"""WITH {JOURNEYS_CTE},
p AS (SELECT conversion_id,
        string_agg(coalesce(touchpoint_campaign, '(none)'), ' > ' ORDER BY touchpoint_position) AS path,
        any_value(conversion_value) AS v
      FROM journeys GROUP BY 1),
g AS (SELECT path, count(*) AS conversions, sum(v) AS conversion_value_total FROM p GROUP BY 1)
SELECT row_number() OVER (ORDER BY conversions DESC, path) AS path_rank, path, conversions, conversion_value_total
FROM g ORDER BY path_rank LIMIT 20"""

ASSISTED_CONVERSIONS_SQL = f"""WITH {JOURNEYS_CTE},
pc AS (SELECT conversion_id, touchpoint_campaign AS c,
         bool_or(touchpoint_position = total_touchpoints) AS l, bool_or(touchpoint_position < total_touchpoints) AS e
       FROM journeys WHERE {NAMED} GROUP BY 1, 2)
SELECT c AS campaign_name, count(*) FILTER (WHERE l) AS last_touch_conversions,
  count(*) FILTER (WHERE e AND NOT l) AS assisted_conversions
FROM pc GROUP BY 1"""

FIRST_LAST_TOUCH_MATRIX_SQL = f"""WITH {JOURNEYS_CTE},
e AS (SELECT conversion_id,
        max(touchpoint_campaign) FILTER (WHERE touchpoint_position = 1) AS first_campaign,
        max(touchpoint_campaign) FILTER (WHERE touchpoint_position = total_touchpoints) AS last_campaign,
        any_value(conversion_value) AS v
      FROM journeys GROUP BY 1)
SELECT first_campaign, last_campaign, count(*) AS conversions, sum(v) AS conversion_value_total FROM e GROUP BY 1, 2"""

CAMPAIGN_PAIR_OVERLAP_SQL = f"""WITH {JOURNEYS_CTE},
s AS (SELECT DISTINCT conversion_id, touchpoint_campaign AS c FROM journeys WHERE {NAMED})
SELECT a.c AS campaign_a, b.c AS campaign_b, count(*) AS conversions
FROM s a JOIN s b ON a.conversion_id = b.conversion_id AND a.c < b.c GROUP BY 1, 2"""

UNATTRIBUTED_CONVERSIONS_SQL = f"""WITH {JOURNEYS_CTE}
SELECT c.conversion_id, c.conversion_timestamp, c.conversion_value,
  CASE WHEN c.user_id IS NULL AND c.anonymous_id IS NULL THEN 'no_identity'
       WHEN NOT EXISTS (SELECT 1 FROM sessions s WHERE s.user_id = c.user_id OR s.visitor_id = c.anonymous_id)
         THEN 'no_known_visitor'
       ELSE 'outside_lookback' END AS reason
FROM conv c WHERE c.conversion_id NOT IN (SELECT conversion_id FROM journeys)"""

ATTRIBUTION_RECONCILIATION_SQL = f"""WITH {JOURNEYS_CTE},
t AS (SELECT sum(first_touch_value)::DOUBLE AS f, sum(last_touch_value)::DOUBLE AS l,
        sum(linear_attribution_value) AS li, sum(time_decay_value) AS td, sum(position_based_value) AS pb,
        (sum(conversion_value) FILTER (WHERE touchpoint_position = 1))::DOUBLE AS v
      FROM journeys)
SELECT 'first_touch' AS model, coalesce(f, 0) AS credited, coalesce(v, 0) AS conversion_value_total FROM t
UNION ALL SELECT 'last_touch', coalesce(l, 0), coalesce(v, 0) FROM t
UNION ALL SELECT 'linear', coalesce(li, 0), coalesce(v, 0) FROM t
UNION ALL SELECT 'time_decay', coalesce(td, 0), coalesce(v, 0) FROM t
UNION ALL SELECT 'position_based', coalesce(pb, 0), coalesce(v, 0) FROM t"""

PRODUCT_LINEAR_REVENUE_SQL = f"""WITH {JOURNEYS_CTE},
items AS (SELECT conversion_id, list_filter(product_ids, lambda x: x IS NOT NULL) AS items FROM conv),
r AS (SELECT j.touchpoint_campaign AS c, j.linear_attribution_value AS lv, i.items
      FROM journeys j JOIN items i USING (conversion_id)
      WHERE j.{NAMED.replace(" AND ", " AND j.")} AND len(i.items) > 0),
u AS (SELECT c, lv / len(items) AS share, unnest(items) AS product_id FROM r)
SELECT product_id, c AS campaign_name, sum(share) AS linear_revenue FROM u GROUP BY 1, 2"""

NEW_VS_RETURNING_SESSIONS_SQL = f"""WITH {SESSIONS_CTE}
SELECT first_touch_campaign AS campaign_name, count(*) FILTER (WHERE session_number = 1) AS new_sessions,
  count(*) FILTER (WHERE session_number > 1) AS returning_sessions,
  (count(*) FILTER (WHERE session_number > 1))::DOUBLE / count(*) AS returning_share
FROM sessions WHERE visitor_id IS NOT NULL GROUP BY 1"""

ENGAGEMENT_BY_DEVICE_COUNTRY_SQL = f"""WITH {SESSIONS_CTE}
SELECT device_type, geo_country, engagement_level, count(*) AS sessions, sum(event_count)::BIGINT AS events,
  avg(session_duration_seconds) AS avg_duration_seconds
FROM sessions GROUP BY 1, 2, 3"""

VISITOR_ACTIVITY_SUMMARY_SQL = f"""WITH {SESSIONS_CTE},
ids AS (SELECT user_id AS id FROM conversions WHERE conversion_timestamp IS NOT NULL AND user_id IS NOT NULL
        UNION SELECT anonymous_id FROM conversions WHERE conversion_timestamp IS NOT NULL AND anonymous_id IS NOT NULL)
SELECT visitor_id, count(*) AS sessions, sum(event_count)::BIGINT AS events, min(session_start) AS first_seen,
  max(session_end) AS last_seen, count(*) FILTER (WHERE engagement_level = 'high') AS high_sessions,
  visitor_id IN (SELECT id FROM ids) AS converted
FROM sessions WHERE visitor_id IS NOT NULL GROUP BY 1"""

COHORT_CONVERSION_BY_FIRST_WEEK_SQL = f"""WITH {SESSIONS_CTE},
v AS (SELECT visitor_id, min(session_start) AS s FROM sessions WHERE visitor_id IS NOT NULL GROUP BY 1),
c AS (SELECT DISTINCT v.visitor_id FROM v JOIN conversions x
        ON (x.user_id = v.visitor_id OR x.anonymous_id = v.visitor_id)
       AND x.conversion_timestamp BETWEEN v.s AND v.s + INTERVAL 30 DAY)
SELECT date_trunc('week', v.s)::DATE AS cohort_week, count(*) AS visitors, count(c.visitor_id) AS converted_visitors,
  count(c.visitor_id)::DOUBLE / count(*) AS conversion_share
FROM v LEFT JOIN c USING (visitor_id) GROUP BY 1"""

TOP_VISITORS_BY_EVENTS_SQL = f"""WITH {SESSIONS_CTE},
e AS (SELECT visitor_id, count(*) AS events, min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen
      FROM tagged WHERE visitor_id IS NOT NULL GROUP BY 1),
s AS (SELECT visitor_id, count(*) AS sessions FROM sessions GROUP BY 1)
SELECT row_number() OVER (ORDER BY events DESC, visitor_id) AS visitor_rank, visitor_id, events,
  coalesce(sessions, 0) AS sessions, first_seen, last_seen
FROM e LEFT JOIN s USING (visitor_id) ORDER BY visitor_rank LIMIT 10"""

TRACKER_SESSION_AGREEMENT_SQL = f"""WITH {SESSIONS_CTE},
p AS (SELECT visitor_id, session_number, count(DISTINCT session_id) AS tracker_ids
      FROM tagged WHERE visitor_id IS NOT NULL GROUP BY 1, 2)
SELECT tracker_ids, count(*) AS sessions FROM p GROUP BY 1"""

IMPRESSIONS_OUTSIDE_SESSIONS_SQL = f"""WITH {JOURNEYS_CTE},
q AS (SELECT * FROM imp WHERE anonymous_id IS NOT NULL AND impression_timestamp IS NOT NULL
        AND anonymous_id IN (SELECT visitor_id FROM sessions WHERE visitor_id IS NOT NULL)),
f AS (SELECT q.*, NOT EXISTS (SELECT 1 FROM sessions s WHERE s.visitor_id = q.anonymous_id
                               AND q.impression_timestamp BETWEEN s.session_start AND s.session_end) AS outside
      FROM q)
SELECT campaign_id, count(*) FILTER (WHERE outside) AS outside_impressions,
  sum(impression_cost) FILTER (WHERE outside) AS outside_cost, count(*) AS visitor_impressions
FROM f GROUP BY 1"""

SPEND_RECONCILIATION_SQL = f"""WITH {JOURNEYS_CTE},
b AS (SELECT campaign_id AS campaign_name, sum(impression_cost)::DOUBLE AS billed_spend FROM imp
      WHERE campaign_id IS NOT NULL AND campaign_id <> '' GROUP BY 1),
s AS (SELECT x.first_touch_campaign AS campaign_name, sum(k.ad_cost)::DOUBLE AS session_spend
      FROM sessions x LEFT JOIN session_cost k USING (session_id)
      WHERE x.first_touch_campaign IS NOT NULL AND x.first_touch_campaign <> '' GROUP BY 1),
j AS (SELECT touchpoint_campaign AS campaign_name, sum(ad_cost_at_touchpoint)::DOUBLE AS journey_spend
      FROM journeys WHERE {NAMED} GROUP BY 1)
SELECT campaign_name, b.billed_spend, s.session_spend, j.journey_spend
FROM b FULL JOIN s USING (campaign_name) FULL JOIN j USING (campaign_name)"""

SPEND_BY_CANONICAL_CAMPAIGN_SQL = f"""WITH {JOURNEYS_CTE},
b AS (SELECT lower(trim(campaign_id)) AS canonical_campaign, sum(impression_cost)::DECIMAL(20,4) AS billed_spend FROM imp
      WHERE trim(campaign_id) <> '' GROUP BY 1),
j AS (SELECT lower(trim(touchpoint_campaign)) AS canonical_campaign, sum(ad_cost_at_touchpoint)::DECIMAL(20,4) AS journey_spend
      FROM journeys WHERE trim(touchpoint_campaign) <> '' GROUP BY 1)
SELECT canonical_campaign, b.billed_spend, j.journey_spend FROM b FULL JOIN j USING (canonical_campaign)"""

AD_FREQUENCY_RESPONSE_SQL = """WITH i AS (
  SELECT DISTINCT ON (impression_id) * FROM ad_impressions),
c AS (SELECT anonymous_id, min(conversion_timestamp) AS converted FROM (
        SELECT * FROM conversions
        QUALIFY row_number() OVER (PARTITION BY conversion_id ORDER BY loaded_at DESC NULLS LAST) = 1)
      WHERE anonymous_id IS NOT NULL AND conversion_timestamp IS NOT NULL GROUP BY 1),
e AS (SELECT i.campaign_id, i.anonymous_id, count(*) AS exposures, bool_or(c.converted IS NOT NULL) AS converts
      FROM i LEFT JOIN c USING (anonymous_id)
      WHERE i.anonymous_id IS NOT NULL AND i.impression_timestamp IS NOT NULL
        AND (c.converted IS NULL OR i.impression_timestamp <= c.converted) GROUP BY 1, 2)
SELECT campaign_id, exposures, count(*) AS cookies, count(*) FILTER (converts) AS converted_cookies,
       count(*) FILTER (converts) / count(*) AS conversion_share
FROM e GROUP BY 1, 2"""

DAILY_SPEND_PACING_SQL = f"""WITH {JOURNEYS_CTE},
b AS (SELECT campaign_id AS campaign_name, impression_timestamp::DATE AS day, count(*) AS impressions,
        sum(impression_cost)::DOUBLE AS billed_spend
      FROM imp WHERE campaign_id IS NOT NULL AND campaign_id <> '' AND impression_timestamp IS NOT NULL
      GROUP BY 1, 2),
r AS (SELECT touchpoint_campaign AS campaign_name, conversion_timestamp::DATE AS day,
        count(DISTINCT conversion_id) AS conversions, sum(linear_attribution_value) AS linear_revenue
      FROM journeys WHERE {NAMED} GROUP BY 1, 2)
SELECT campaign_name, day, coalesce(b.impressions, 0) AS impressions, b.billed_spend,
  coalesce(r.conversions, 0) AS conversions, r.linear_revenue
FROM b FULL JOIN r USING (campaign_name, day)"""
