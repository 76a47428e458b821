"""Values of the report's variants, and of rows set aside while landing, against plain SQL."""

import datetime as dt

from clickpath.plans import core, identity
from tests.compare import assert_same, duckdb_frame

FIGURES = ["campaign_name", "source", "medium", "total_conversions", "total_touchpoints", "total_ad_spend", "linear_attribution_revenue"]


def figures_sql(journeys_sql, campaign="touchpoint_campaign"):
    return f"""SELECT {campaign} AS campaign_name, touchpoint_source AS source, touchpoint_medium AS medium,
      count(DISTINCT conversion_id) AS total_conversions, count(DISTINCT session_id) AS total_touchpoints,
      sum(ad_cost_at_touchpoint) AS total_ad_spend, sum(linear_attribution_value) AS linear_attribution_revenue
    FROM ({journeys_sql}) WHERE {campaign} <> '' GROUP BY 1, 2, 3 HAVING sum(ad_cost_at_touchpoint) > 0"""


def test_report_over_stitched_journeys(spark, sf001):
    assert_same(identity.stitched_campaign_roi(spark, sf001).select(*FIGURES),
                duckdb_frame(sf001, figures_sql(identity.STITCHED_JOURNEYS_SQL)))


def test_report_by_canonical_campaign(spark, sf001):
    assert_same(core.campaign_roi_by_canonical_campaign(spark, sf001).select(*FIGURES),
                duckdb_frame(sf001, figures_sql(core.JOURNEYS_SQL, "lower(trim(touchpoint_campaign))")))
