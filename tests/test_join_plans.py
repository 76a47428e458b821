"""Joins in which one row becomes many: their size is underestimated, so they must never be broadcast."""

from clickpath.llm import simhash
from clickpath.operators import ads
from clickpath.operators import journeys as J
from clickpath.operators import sessions as S
from clickpath.sources.feeds import read_table
from tests.test_session_plans import operators


def broadcast_with(df, column: str) -> list[str]:
    return [node for node in operators(df, "BroadcastExchange") if column in node]


def test_variants_of_fingerprints_are_not_broadcast(spark):
    links = simhash.links(spark.range(100).withColumnRenamed("id", "bits"))
    assert operators(links, "SortMergeJoin") and not broadcast_with(links, "variant")


def test_days_before_conversions_are_not_broadcast(spark, sf001):
    found = ads.last_ads(read_table(spark, sf001, "ad_impressions"), read_table(spark, sf001, "conversions"))
    assert len(operators(found, "SortMergeJoin")) == 2 and not broadcast_with(found, "_day")


def test_weeks_before_conversions_are_not_broadcast(spark, sf001):
    sessions = S.build_sessions(read_table(spark, sf001, "web_events"))
    conversions = read_table(spark, sf001, "conversions").select(*J.CONVERSION_INPUTS)
    by_id = J.touchpoints(conversions, sessions.drop("session_number"))
    by_person = J.touchpoints_on_key(conversions.withColumnRenamed("anonymous_id", "visitor_id").drop("user_id"), sessions, "visitor_id")
    for found in (by_id, by_person):
        assert operators(found, "SortMergeJoin") and not broadcast_with(found, "_bucket")
