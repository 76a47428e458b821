"""Report, feed-check and identity jobs against their reference SQL."""

import pytest

from clickpath.plans import ads, feeds, identity, reports
from tests.compare import assert_same, duckdb_frame

CASES = {
    "ad_creative_return": (ads.ad_creative_return, ads.AD_CREATIVE_RETURN_SQL),
    "checkout_funnel_by_campaign": (ads.checkout_funnel_by_campaign, ads.CHECKOUT_FUNNEL_SQL),
    "channel_performance": (reports.channel_performance, reports.CHANNEL_PERFORMANCE_SQL),
    "daily_campaign_traffic": (reports.daily_campaign_traffic, reports.DAILY_CAMPAIGN_TRAFFIC_SQL),
    "weekly_campaign_revenue": (reports.weekly_campaign_revenue, reports.WEEKLY_CAMPAIGN_REVENUE_SQL),
    "journey_length_distribution": (reports.journey_length_distribution, reports.JOURNEY_LENGTH_DISTRIBUTION_SQL),
    "time_to_conversion_distribution": (reports.time_to_conversion_distribution,
                                        reports.TIME_TO_CONVERSION_DISTRIBUTION_SQL),
    "top_conversion_paths": (reports.top_conversion_paths, reports.TOP_CONVERSION_PATHS_SQL),
    "assisted_conversions": (reports.assisted_conversions, reports.ASSISTED_CONVERSIONS_SQL),
    "first_last_touch_matrix": (reports.first_last_touch_matrix, reports.FIRST_LAST_TOUCH_MATRIX_SQL),
    "campaign_pair_overlap": (reports.campaign_pair_overlap, reports.CAMPAIGN_PAIR_OVERLAP_SQL),
    "unattributed_conversions": (reports.unattributed_conversions, reports.UNATTRIBUTED_CONVERSIONS_SQL),
    "attribution_reconciliation": (reports.attribution_reconciliation, reports.ATTRIBUTION_RECONCILIATION_SQL),
    "product_linear_revenue": (reports.product_linear_revenue, reports.PRODUCT_LINEAR_REVENUE_SQL),
    "new_vs_returning_sessions": (reports.new_vs_returning_sessions, reports.NEW_VS_RETURNING_SESSIONS_SQL),
    "engagement_by_device_country": (reports.engagement_by_device_country, reports.ENGAGEMENT_BY_DEVICE_COUNTRY_SQL),
    "visitor_activity_summary": (reports.visitor_activity_summary, reports.VISITOR_ACTIVITY_SUMMARY_SQL),
    "cohort_conversion_by_first_week": (reports.cohort_conversion_by_first_week,
                                        reports.COHORT_CONVERSION_BY_FIRST_WEEK_SQL),
    "top_visitors_by_events": (reports.top_visitors_by_events, reports.TOP_VISITORS_BY_EVENTS_SQL),
    "tracker_session_agreement": (reports.tracker_session_agreement, reports.TRACKER_SESSION_AGREEMENT_SQL),
    "impressions_outside_sessions": (reports.impressions_outside_sessions, reports.IMPRESSIONS_OUTSIDE_SESSIONS_SQL),
    "spend_reconciliation": (reports.spend_reconciliation, reports.SPEND_RECONCILIATION_SQL),
    "spend_by_canonical_campaign": (reports.spend_by_canonical_campaign, reports.SPEND_BY_CANONICAL_CAMPAIGN_SQL),
    "ad_frequency_response": (reports.ad_frequency_response, reports.AD_FREQUENCY_RESPONSE_SQL),
    "daily_spend_pacing": (reports.daily_spend_pacing, reports.DAILY_SPEND_PACING_SQL),
    "audit_web_events_constraints": (feeds.audit_web_events_constraints, feeds.AUDIT_WEB_EVENTS_SQL),
    "audit_ad_impressions_constraints": (feeds.audit_ad_impressions_constraints, feeds.AUDIT_AD_IMPRESSIONS_SQL),
    "audit_conversions_constraints": (feeds.audit_conversions_constraints, feeds.AUDIT_CONVERSIONS_SQL),
    "late_arrival_report": (feeds.late_arrival_report, feeds.LATE_ARRIVAL_REPORT_SQL),
    "latest_conversion_per_id": (feeds.latest_conversion_per_id, feeds.LATEST_CONVERSION_PER_ID_SQL),
    "conversions_daily_by_type": (feeds.conversions_daily_by_type, feeds.CONVERSIONS_DAILY_BY_TYPE_SQL),
    "duplicate_order_conversions": (feeds.duplicate_order_conversions, feeds.DUPLICATE_ORDER_CONVERSIONS_SQL),
    "campaign_name_variants": (feeds.campaign_name_variants, feeds.CAMPAIGN_NAME_VARIANTS_SQL),
    "quarantine_invalid_web_events": (feeds.quarantine_invalid_web_events, feeds.QUARANTINE_REASONS_SQL),
    "identity_link_pairs": (identity.identity_link_pairs, identity.IDENTITY_LINK_PAIRS_SQL),
    "identity_stitching": (identity.identity_stitching, identity.IDENTITY_STITCHING_SQL),
    "stitched_customer_journeys": (identity.stitched_customer_journeys, identity.STITCHED_JOURNEYS_SQL),
    "billed_ad_spend": (feeds.billed_ad_spend, feeds.BILLED_AD_SPEND_SQL),
    "ad_click_through": (feeds.ad_click_through, feeds.AD_CLICK_THROUGH_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), duckdb_frame(sf001, sql))
