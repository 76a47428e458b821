"""Each job against the reference SQL that states its result, at sf0.01."""

import pytest

from clickpath.plans import core
from tests.compare import assert_same, duckdb_frame

CASES = {
    "build_sessions": (core.build_sessions, core.SESSIONS_SQL),
    "sessionize_events": (core.sessionize_events, core.SESSIONIZED_EVENTS_SQL),
    "sessions_event_grain": (core.sessions_event_grain, core.SESSIONS_EVENT_GRAIN_SQL),
    "session_ad_cost": (core.session_ad_cost, core.SESSION_AD_COST_SQL),
    "build_customer_journeys": (core.build_customer_journeys, core.JOURNEYS_SQL),
    "conversion_session_match": (core.conversion_session_match, core.CONVERSION_SESSION_MATCH_SQL),
    "linear_campaign_revenue": (core.linear_campaign_revenue, core.LINEAR_CAMPAIGN_REVENUE_SQL),
    "campaign_revenue_by_model": (core.campaign_revenue_by_model, core.CAMPAIGN_REVENUE_BY_MODEL_SQL),
    "campaign_traffic": (core.campaign_traffic, core.CAMPAIGN_TRAFFIC_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), duckdb_frame(sf001, sql))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_untied, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_untied), duckdb_frame(odd_untied, sql))
