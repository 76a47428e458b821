"""A small example worked by hand through sessions, journeys and the report.

The visitors, campaigns and amounts are made up for the test."""

import math

import pytest

from clickpath.operators import journeys as J
from clickpath.operators import sessions as S
from tests.frames import feed


def _event(eid, anon, user, when, page, src=None, med=None, camp=None):
    return dict(event_id=eid, anonymous_id=anon, user_id=user, event_timestamp=f"2024-{when}", page_url=page,
                utm_source=src, utm_medium=med, utm_campaign=camp, loaded_at="2024-04-01 00:00:00")


@pytest.fixture(scope="module")
def golden(spark):
    events = feed(spark, "web_events", [
        _event("e1", "a1", None, "03-01 10:00:00", "/home", "search", "cpc", "spring"),
        _event("e2", "a1", None, "03-01 10:30:00", "/price"),
        _event("e3", "a1", None, "03-06 10:00:00", "/home", "social", "cpc", "retarget"),
        _event("e4", "a1", "u1", "03-11 10:00:00", "/cart", "mail", "organic", "promo"),
        _event("e5", "a2", None, "03-01 12:00:00", "/home", "search", "cpc", "spring"),
        _event("e6", "a2", None, "03-03 12:00:00", "/home", "social", "cpc", "retarget"),
        _event("e7", "a3", None, "03-02 09:00:00", "/home", "search", "cpc", "spring"),
    ])
    imps = feed(spark, "ad_impressions", [
        dict(impression_id=i, anonymous_id=a, campaign_id="x", impression_timestamp=f"2024-{t}", impression_cost=c)
        for i, a, t, c in [("i1", "a1", "03-01 10:10:00", 4), ("i2", "a1", "03-01 10:30:00", 6),
                           ("i3", "a1", "03-01 09:59:59", 50), ("i4", "a1", "03-06 10:00:00", 40),
                           ("i5", "a1", "03-11 10:00:00", 7), ("i6", "a2", "03-01 12:00:00", 5),
                           ("i7", "a3", "03-02 09:00:00", 9)]
    ])
    conv = feed(spark, "conversions", [
        dict(conversion_id="c1", user_id="u1", anonymous_id="a1", conversion_timestamp="2024-03-11 10:00:00",
             conversion_value=100, loaded_at="2024-04-01 00:00:00"),
        dict(conversion_id="c2", anonymous_id="a2", conversion_timestamp="2024-03-03 12:00:00",
             conversion_value=50, loaded_at="2024-04-01 00:00:00"),
        dict(conversion_id="c3", anonymous_id="a9", conversion_timestamp="2024-03-05 00:00:00",
             conversion_value=30, loaded_at="2024-04-01 00:00:00"),
    ])
    sessions = S.build_sessions(events).cache()
    journeys = J.build_journeys(conv, sessions, imps).cache()
    return events, sessions, journeys


def test_sessions(golden):
    _, sessions, _ = golden
    rows = {(r.visitor_id, r.session_number): r for r in sessions.collect()}
    assert set(rows) == {("a1", 1), ("a1", 2), ("u1", 1), ("a2", 1), ("a2", 2), ("a3", 1)}
    assert all(r.engagement_level == "low" for r in rows.values())
    first = rows[("a1", 1)]
    assert (first.event_count, first.unique_pages_viewed, first.session_duration_seconds) == (2, 2, 1800.0)
    assert first.last_touch_campaign is None and first.first_touch_campaign == "spring"
    assert first.session_id == "b79754f4be806f7c44b1d1b7e48c4d2d"


def test_event_grain_keeps_one_row_per_event_group(spark, golden):
    events, _, _ = golden
    assert S.build_sessions_event_grain(events).count() == 7


def test_journeys(golden):
    _, _, journeys = golden
    got = {(r.conversion_id, r.touchpoint_position): r for r in journeys.collect()}
    assert {k[0] for k in got} == {"c1", "c2"}
    expected = {
        ("c1", 1): (3, 10, 2, 10, 100, 0, 33.333333, 18.632372, 40, "acquisition"),
        ("c1", 2): (3, 5, 1, 40, 0, 0, 33.333333, 30.719589, 20, "nurture"),
        ("c1", 3): (3, 0, 0, None, 0, 100, 33.333333, 50.648039, 40, "conversion"),
        ("c2", 1): (2, 2, 1, 5, 50, 0, 25, 22.508300, 20, "acquisition"),
        ("c2", 2): (2, 0, 0, None, 0, 50, 25, 27.491700, 20, "conversion"),
    }
    for key, (n, days, ads, cost, ft, lt, lin, dec, pos, role) in expected.items():
        r = got[key]
        assert r.total_touchpoints == n and math.isclose(r.days_before_conversion, days, abs_tol=1e-9)
        assert r.ad_impressions_count == ads
        assert (r.ad_cost_at_touchpoint is None) if cost is None else float(r.ad_cost_at_touchpoint) == cost
        assert float(r.first_touch_value) == ft and float(r.last_touch_value) == lt
        assert math.isclose(r.linear_attribution_value, lin, abs_tol=1e-6)
        assert math.isclose(r.time_decay_value, dec, abs_tol=1e-6)
        assert math.isclose(r.position_based_value, pos, abs_tol=1e-6)
        assert r.touchpoint_role == role


def test_stitching_changes_nothing_when_every_linked_cookie_already_matches(spark, golden):
    from pyspark.sql import functions as F

    from clickpath.operators import identity as I

    events, sessions, journeys = golden
    conv = feed(spark, "conversions", [
        dict(conversion_id="c1", user_id="u1", anonymous_id="a1", conversion_timestamp="2024-03-11 10:00:00",
             conversion_value=100, loaded_at="2024-04-01 00:00:00"),
        dict(conversion_id="c2", anonymous_id="a2", conversion_timestamp="2024-03-03 12:00:00",
             conversion_value=50, loaded_at="2024-04-01 00:00:00"),
    ])
    imps = feed(spark, "ad_impressions", [])
    persons = I.identity_stitching(events, conv)
    assert {(r.id_type, r.id, r.person_id) for r in persons.collect()} == {("anonymous", "a1", "u1"), ("user", "u1", "u1")}
    plain = J.build_journeys(conv, sessions, imps)
    stitched = J.build_journeys_by_person(conv, sessions, imps, persons)
    cols = ["conversion_id", "session_id", "touchpoint_position", "linear_attribution_value"]
    assert sorted(map(tuple, plain.select(*cols).collect())) == sorted(map(tuple, stitched.select(*cols).collect()))
    assert stitched.filter(F.col("conversion_id") == "c1").count() == 3
