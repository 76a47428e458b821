"""Jobs on winning and keeping customers: landing pages, payback of ad spend, audiences, past reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.keys import latest_per_key
from clickpath.operators import acquisition, audiences
from clickpath.operators import journeys as J
from clickpath.operators import sessions as S
from clickpath.operators.history import version_history
from clickpath.plans import inputs
from clickpath.plans.ads import CURRENT_CONVERSIONS
from clickpath.plans.core import SESSIONS_CTE, sessions_of
from clickpath.plans.identity import PERSONS_CTE, identity_stitching
from clickpath.session import scratch_path
from clickpath.sources import layers


def landing_page_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, bounces and revenue per page on which visits start."""
    tagged = S.sessionize(S.clean_events(inputs.web_events(spark, data_dir), acquisition.VISIT_INPUTS))
    visits = layers.store_and_read(acquisition.visits(tagged), scratch_path(spark, "visits"))
    return acquisition.landing_page_performance(visits, J.clean_conversions(inputs.conversions(spark, data_dir), J.CONVERSION_INPUTS))


def acquisition_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days until the visitors a campaign first brought have earned back its ad spend."""
    impressions = J.clean_impressions(inputs.ad_impressions(spark, data_dir), ("impression_id", "campaign_id", "impression_cost"))
    return acquisition.acquisition_payback(
        sessions_of(spark, data_dir), J.clean_conversions(inputs.conversions(spark, data_dir), J.CONVERSION_INPUTS), impressions)


def abandoned_cart_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """People who filled a cart and haven't bought since, for retargeting ads."""
    events = inputs.web_events(spark, data_dir).select(*audiences.CART_INPUTS, F.lit(0).alias("_late")).unionByName(
        inputs.web_events_late(spark, data_dir).select(*audiences.CART_INPUTS, F.lit(1).alias("_late")))
    current = latest_per_key(events.filter(F.col("event_timestamp").isNotNull()), "event_id", priority="_late")
    conversions = J.clean_conversions(inputs.conversions(spark, data_dir), (*J.CONVERSION_INPUTS, "conversion_type"))
    return audiences.abandoned_carts(current, conversions, identity_stitching(spark, data_dir))


def conversion_history(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Store every version of each conversion with the time it was current."""
    history = version_history(inputs.conversions(spark, data_dir), "conversion_id")
    return layers.store_and_read(history, out_path or scratch_path(spark, "conversion-history"))


# Reference SQL (DuckDB).
LANDING_PAGES_SQL = f"""WITH {SESSIONS_CTE},
c AS ({CURRENT_CONVERSIONS}),
v AS (SELECT visitor_id, session_number, min(event_timestamp) AS s, max(event_timestamp) AS e, count(*) AS n,
    first(page_url ORDER BY event_timestamp, event_id) AS url FROM tagged GROUP BY 1, 2),
w AS (SELECT v.*, (SELECT count(*) FROM c WHERE coalesce(c.user_id, c.anonymous_id) = v.visitor_id
      AND c.conversion_timestamp BETWEEN v.s AND v.e + INTERVAL 5 MINUTE) AS hits,
    (SELECT sum(conversion_value) FROM c WHERE coalesce(c.user_id, c.anonymous_id) = v.visitor_id
      AND c.conversion_timestamp BETWEEN v.s AND v.e + INTERVAL 5 MINUTE) AS value FROM v)
SELECT split_part(split_part(url, '?', 1), '#', 1) AS landing_page, count(*) AS sessions,
  count(*) FILTER (n = 1) AS bounces, count(*) FILTER (n = 1) / count(*) AS bounce_rate,
  count(*) FILTER (hits > 0) AS converted_sessions, sum(value) AS revenue FROM w GROUP BY 1"""

PAYBACK_SQL = f"""WITH {SESSIONS_CTE},
c AS ({CURRENT_CONVERSIONS}),
b AS (SELECT visitor_id, session_start AS s, lower(trim(first_touch_campaign)) AS k FROM sessions
  WHERE session_number = 1 AND visitor_id IS NOT NULL AND trim(first_touch_campaign) <> ''),
i AS (SELECT DISTINCT ON (impression_id) * FROM ad_impressions),
e AS (SELECT k, s, conversion_timestamp AS t, conversion_value AS x
  FROM b JOIN c ON coalesce(c.user_id, c.anonymous_id) = b.visitor_id AND conversion_timestamp >= s),
p AS (SELECT k, count(*) AS n, (SELECT sum(impression_cost) FROM i WHERE lower(trim(campaign_id)) = k) AS spend FROM b GROUP BY k),
d AS (SELECT k, any_value(spend) AS spend, day, coalesce(sum(x), 0) AS earned
  FROM p CROSS JOIN range(0, 1000) r(day) LEFT JOIN e USING (k)
  WHERE t IS NULL OR t <= s + to_days(day::INTEGER) GROUP BY k, day)
SELECT k AS canonical_campaign, n AS new_visitors, spend AS billed_spend,
  (SELECT sum(x) FROM e WHERE e.k = p.k AND t <= s + INTERVAL 30 DAY) AS revenue_30d,
  (SELECT sum(x) FROM e WHERE e.k = p.k AND t <= s + INTERVAL 90 DAY) AS revenue_90d,
  CASE WHEN (SELECT coalesce(sum(x), 0) FROM e WHERE e.k = p.k AND t <= s) >= spend THEN 0
    ELSE (SELECT min(day) FROM d WHERE d.k = p.k AND day > 0 AND earned >= d.spend) END AS payback_days
FROM p"""

ABANDONED_CARTS_SQL = f"""WITH RECURSIVE {PERSONS_CTE},
ev AS (SELECT * FROM (SELECT *, 0 AS late FROM web_events UNION ALL SELECT *, 1 FROM web_events_late) WHERE event_timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY loaded_at DESC NULLS LAST, late DESC) = 1),
acts AS (
  SELECT user_id, anonymous_id, event_timestamp AS t, 'cart' AS act FROM ev WHERE lower(event_type) = 'add_to_cart'
  UNION ALL SELECT user_id, anonymous_id, conversion_timestamp, 'buy' FROM ({CURRENT_CONVERSIONS})
  WHERE lower(conversion_type) = 'purchase' AND conversion_timestamp IS NOT NULL),
known AS (
  SELECT CASE WHEN lab IS NOT NULL OR user_id IS NOT NULL THEN 'user' ELSE 'anonymous' END AS id_type,
    coalesce(substr(lab, 2), user_id, anonymous_id) AS person_id, t, act
  FROM acts LEFT JOIN comp ON ni = coalesce(user_id, anonymous_id) AND nt = CASE WHEN user_id IS NULL THEN 'anonymous' ELSE 'user' END
  WHERE coalesce(user_id, anonymous_id) IS NOT NULL),
late AS (SELECT *, max(CASE WHEN act = 'buy' THEN t END) OVER (PARTITION BY id_type, person_id) AS bought FROM known)
SELECT id_type, person_id, max(t) AS last_cart_at, count(*) AS cart_events,
  CASE id_type WHEN 'anonymous' THEN [person_id]
    ELSE coalesce((SELECT list(ni ORDER BY ni) FROM comp WHERE nt = 'anonymous' AND substr(lab, 2) = person_id), []) END AS anonymous_ids
FROM late WHERE act = 'cart' AND (bought IS NULL OR t > bought) GROUP BY 1, 2"""

CONVERSION_HISTORY_SQL = """WITH d AS (SELECT DISTINCT * FROM conversions WHERE conversion_id IS NOT NULL),
r AS (SELECT * EXCLUDE (loaded_at), loaded_at AS valid_from, to_json(struct_pack(user_id, anonymous_id, conversion_timestamp,
    conversion_type, conversion_value, order_id, product_ids, source_session_id))::VARCHAR AS row_text FROM d),
n AS (SELECT * FROM r QUALIFY row_text IS DISTINCT FROM
  lag(row_text) OVER (PARTITION BY conversion_id ORDER BY valid_from NULLS FIRST))
SELECT * EXCLUDE (row_text), lead(valid_from) OVER (PARTITION BY conversion_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM n"""
