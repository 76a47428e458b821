"""Jobs on ads and the way to a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpath.operators import ads, funnel
from clickpath.operators import journeys as J
from clickpath.operators import sessions as S
from clickpath.plans import inputs
from clickpath.plans.core import SESSIONS_CTE


def ad_creative_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and return per ad, each conversion credited to the last ad clicked, or else seen."""
    imps = J.clean_impressions(inputs.ad_impressions(spark, data_dir),
                               (*J.IMPRESSION_INPUTS, "campaign_id", "ad_group_id", "ad_id", "was_clicked"))
    return ads.ad_creative_return(imps, J.clean_conversions(inputs.conversions(spark, data_dir), J.CONVERSION_INPUTS))


def marketing_mix_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How daily conversion value responds to ad spend per platform."""
    imps = J.clean_impressions(inputs.ad_impressions(spark, data_dir), (*J.IMPRESSION_INPUTS, "ad_platform"))
    return ads.marketing_mix_model(imps, J.clean_conversions(inputs.conversions(spark, data_dir), J.CONVERSION_INPUTS))


def checkout_funnel_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many visitors each campaign first brought fill a cart, start the checkout and purchase."""
    return funnel.checkout_funnel_by_campaign(
        S.clean_events(inputs.web_events(spark, data_dir), funnel.FUNNEL_INPUTS),
        J.clean_conversions(inputs.conversions(spark, data_dir), (*J.CONVERSION_INPUTS, "conversion_type")))


# Reference SQL (DuckDB).
CURRENT_CONVERSIONS = """SELECT * FROM conversions WHERE conversion_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY conversion_id ORDER BY loaded_at DESC NULLS LAST) = 1"""

AD_CREATIVE_RETURN_SQL = f"""WITH i AS (SELECT DISTINCT ON (impression_id) * FROM ad_impressions),
c AS ({CURRENT_CONVERSIONS}),
earned AS (
  SELECT i.campaign_id, i.ad_group_id, i.ad_id, coalesce(i.was_clicked, false) AS clicked, c.conversion_value
  FROM c JOIN i ON i.anonymous_id = c.anonymous_id AND i.impression_timestamp
    BETWEEN c.conversion_timestamp - INTERVAL 90 DAY AND c.conversion_timestamp
  QUALIFY row_number() OVER (PARTITION BY c.conversion_id ORDER BY coalesce(i.was_clicked, false) DESC,
    i.impression_timestamp DESC, i.impression_id DESC) = 1),
shown AS (SELECT campaign_id, ad_group_id, ad_id, count(*) AS impressions, count(*) FILTER (was_clicked) AS clicks,
    sum(impression_cost) AS spend FROM i GROUP BY ALL),
won AS (SELECT campaign_id, ad_group_id, ad_id, count(*) FILTER (clicked) AS click_conversions,
    count(*) FILTER (NOT clicked) AS view_conversions, sum(conversion_value) AS revenue FROM earned GROUP BY ALL)
SELECT s.*, coalesce(click_conversions, 0) AS click_conversions, coalesce(view_conversions, 0) AS view_conversions,
  revenue, CASE WHEN spend > 0 THEN revenue::DOUBLE / spend::DOUBLE END AS roas
FROM shown s LEFT JOIN won w ON s.campaign_id IS NOT DISTINCT FROM w.campaign_id
  AND s.ad_group_id IS NOT DISTINCT FROM w.ad_group_id AND s.ad_id IS NOT DISTINCT FROM w.ad_id"""

CHECKOUT_FUNNEL_SQL = f"""WITH {SESSIONS_CTE},
e AS (SELECT coalesce(user_id, anonymous_id) AS v, lower(event_type) AS kind, event_timestamp AS t FROM ev),
c AS (SELECT coalesce(user_id, anonymous_id) AS v, conversion_timestamp AS t FROM ({CURRENT_CONVERSIONS})
  WHERE lower(conversion_type) = 'purchase'),
cart AS (SELECT DISTINCT v FROM e WHERE kind = 'add_to_cart'),
checkout AS (SELECT b.v, b.t FROM e a JOIN e b ON a.v = b.v AND b.t >= a.t
  WHERE a.kind = 'add_to_cart' AND b.kind = 'checkout_start'),
purchase AS (SELECT DISTINCT c.v FROM c JOIN checkout k ON c.v = k.v AND c.t >= k.t)
SELECT first_touch_campaign AS campaign_name, count(*) AS visitors,
  count(*) FILTER (visitor_id IN (SELECT v FROM cart)) AS cart_visitors,
  count(*) FILTER (visitor_id IN (SELECT v FROM checkout)) AS checkout_visitors,
  count(*) FILTER (visitor_id IN (SELECT v FROM purchase)) AS purchase_visitors
FROM sessions WHERE session_number = 1 AND visitor_id IS NOT NULL GROUP BY 1"""
