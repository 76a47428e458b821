"""Boundary cases of sessions, matching, look-back, credit, tiers and landing.

All ids and amounts are made up for the test."""

import datetime as dt
import math

from clickpath.operators import journeys as J
from clickpath.operators import landing as L
from clickpath.operators import sessions as S
from clickpath.sources.feeds import conform
from tests.frames import feed

LOADED = "2024-06-01 00:00:00"


def ev(eid, when, anon="a", user=None, **kw):
    return dict(event_id=eid, anonymous_id=anon, user_id=user, event_timestamp=when, loaded_at=LOADED, **kw)


def sessions_of(spark, rows):
    return S.build_sessions(feed(spark, "web_events", rows)).collect()


def test_gap_of_exactly_thirty_minutes_continues_and_one_micro_more_splits(spark):
    rows = sessions_of(spark, [ev("e1", "2024-03-01 10:00:00"), ev("e2", "2024-03-01 10:30:00"),
                               ev("e3", "2024-03-01 11:00:00.000001")])
    assert sorted(r.event_count for r in rows) == [1, 2]


def test_session_spanning_many_hour_buckets(spark):
    # events 20 minutes apart for ten hours: one session across bucket edges
    rows = [ev(f"e{i:03d}", (dt.datetime(2024, 3, 1) + dt.timedelta(minutes=20 * i)).strftime("%Y-%m-%d %H:%M:%S"))
            for i in range(31)]
    got = sessions_of(spark, rows)
    assert len(got) == 1 and got[0].event_count == 31


def test_engagement_thresholds(spark):
    def level(n, seconds):
        start = dt.datetime(2024, 3, 1, 10)
        rows = [ev(f"e{i}", (start + dt.timedelta(seconds=seconds * i / (n - 1))).strftime("%Y-%m-%d %H:%M:%S.%f"))
                for i in range(n)]
        return sessions_of(spark, rows)[0].engagement_level

    assert level(10, 300) == "medium"
    assert level(10, 300.5) == "high"
    assert level(5, 120) == "low"
    assert level(5, 120.5) == "medium"
    assert level(4, 600) == "low"


def test_login_splits_visitor_and_null_ids_form_one_visitor(spark):
    rows = sessions_of(spark, [ev("e1", "2024-03-01 10:00:00", anon="a"),
                               ev("e2", "2024-03-01 10:01:00", anon="a", user="u"),
                               ev("e3", "2024-03-01 10:00:00", anon=None),
                               ev("e4", "2024-03-01 10:05:00", anon=None)])
    by_visitor = {r.visitor_id: r for r in rows}
    assert set(by_visitor) == {"a", "u", None}
    assert by_visitor[None].session_id is None and by_visitor[None].event_count == 2


def test_tie_on_time_orders_by_event_id(spark):
    rows = sessions_of(spark, [ev("e2", "2024-03-01 10:00:00", utm_campaign="second"),
                               ev("e1", "2024-03-01 10:00:00", utm_campaign="first")])
    assert rows[0].first_touch_campaign == "first" and rows[0].last_touch_campaign == "second"


def test_latest_delivery_wins(spark):
    rows = sessions_of(spark, [dict(ev("e1", "2024-03-01 10:00:00", utm_campaign="old"), loaded_at="2024-03-01 11:00:00"),
                               dict(ev("e1", "2024-03-01 10:00:00", utm_campaign="new"), loaded_at="2024-03-02 11:00:00"),
                               dict(ev("e1", "2024-03-01 10:00:00", utm_campaign="none"), loaded_at=None)])
    assert len(rows) == 1 and rows[0].first_touch_campaign == "new" and rows[0].event_count == 1


def _conv(cid, when, anon="a", user=None, value=100):
    return dict(conversion_id=cid, anonymous_id=anon, user_id=user, conversion_timestamp=when,
                conversion_value=value, loaded_at=LOADED)


def test_grace_period_is_inclusive(spark):
    sessions = S.build_sessions(feed(spark, "web_events", [ev("e1", "2024-03-01 10:00:00")]))
    conv = feed(spark, "conversions", [_conv("c1", "2024-03-01 10:05:00"), _conv("c2", "2024-03-01 10:05:00.000001")])
    got = {r.conversion_id: r.session_id for r in J.match_sessions(J.clean_conversions(conv), sessions).collect()}
    assert got["c1"] is not None and got["c2"] is None


def test_lookback_boundaries_and_double_match(spark):
    events = feed(spark, "web_events", [
        ev("e1", "2024-01-01 12:00:00", anon="a"),            # exactly 90 days before c1
        ev("e2", "2024-01-01 11:59:59.999999", anon="b"),     # 1 us earlier
        ev("e3", "2024-03-31 12:00:01", anon="a2"),           # after the conversion
        ev("e4", "2024-03-01 12:00:00", anon="x", user="x"),  # user id equal to the cookie
    ])
    conv = feed(spark, "conversions", [
        _conv("c1", "2024-03-31 12:00:00", anon="a"), _conv("c2", "2024-03-31 12:00:00", anon="b"),
        _conv("c3", "2024-03-31 12:00:00", anon="a2"), _conv("c4", "2024-03-31 12:00:00", anon="x", user="x"),
    ])
    imps = feed(spark, "ad_impressions", [])
    rows = J.build_journeys(conv, S.build_sessions(events), imps).collect()
    assert sorted(r.conversion_id for r in rows) == ["c1", "c4"]


def test_credit_rules(spark):
    def journey(n, value):
        events = [ev(f"e{i}", f"2024-03-0{i + 1} 10:00:00") for i in range(n)]
        conv = feed(spark, "conversions", [_conv("c", "2024-03-09 10:00:00", value=value)])
        rows = J.build_journeys(conv, S.build_sessions(feed(spark, "web_events", events)),
                                feed(spark, "ad_impressions", [])).collect()
        return sorted(rows, key=lambda r: r.touchpoint_position)

    four = journey(4, 100)
    assert [round(r.position_based_value, 9) for r in four] == [40, 10, 10, 40]
    one = journey(1, 100)[0]
    assert one.touchpoint_role == "acquisition"
    assert [float(one.first_touch_value), float(one.last_touch_value), one.linear_attribution_value,
            one.time_decay_value, one.position_based_value] == [100] * 5
    two_null = journey(2, None)
    assert two_null[0].first_touch_value is None and float(two_null[1].first_touch_value) == 0
    assert float(two_null[0].last_touch_value) == 0 and two_null[1].last_touch_value is None
    assert all(r.linear_attribution_value is None and r.time_decay_value is None
               and r.position_based_value is None for r in two_null)


def test_retention_cutoff_and_defaults(spark):
    rows = [ev("e1", "2024-01-26 00:00:00"), ev("e2", "2024-01-25 23:59:59.999999"), ev("e3", "2025-01-01 00:00:00"),
            ev("e4", None)]
    kept = L.land(feed(spark, "web_events", rows), "web_events", as_of=dt.date(2024, 4, 25))
    assert sorted(r.event_id for r in kept.collect()) == ["e1", "e3"]
    short = spark.createDataFrame([("i1", "a", "k", None, None, dt.datetime(2024, 3, 1), None, None, None, None,
                                    None)], "a string, b string, c string, d string, e string, f timestamp_ntz, "
                                            "g string, h string, i string, j decimal(10,4), k boolean")
    landed = conform(short, "ad_impressions", now=dt.datetime(2024, 4, 1)).collect()[0]
    assert landed.was_clicked is None and landed.loaded_at == dt.datetime(2024, 4, 1)
    shorter = short.drop("k")
    assert conform(shorter, "ad_impressions").collect()[0].was_clicked is False


def test_shuffle_partitions_scale_with_input():
    from clickpath.session import shuffle_partitions_for

    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(10 * 1024 ** 3) == 120
    assert shuffle_partitions_for(100 * 1024 ** 4) == 100_000
