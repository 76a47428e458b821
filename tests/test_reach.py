"""Visitors over ranges of days from sketches, against exact counts."""

import datetime as dt

from clickpath.operators.reach import daily_visitors, visitors_between
from clickpath.plans import core, reports
from tests.compare import duckdb_frame

EXACT = f"""WITH {core.SESSIONS_CTE},
v AS (SELECT DISTINCT first_touch_campaign AS campaign_name, session_start::DATE AS day, visitor_id FROM sessions
      WHERE first_touch_campaign IS NOT NULL AND visitor_id IS NOT NULL)
SELECT a.campaign_name, a.day, count(DISTINCT b.visitor_id) FILTER (WHERE b.day > a.day - 7) AS w, count(DISTINCT b.visitor_id) AS m
FROM (SELECT DISTINCT campaign_name, day FROM v) a
JOIN v b ON b.campaign_name = a.campaign_name AND b.day BETWEEN a.day - 27 AND a.day GROUP BY ALL"""


def test_trailing_ranges(spark, sf001):
    want = {(r.campaign_name, r.day.date()): (r.w, r.m) for r in duckdb_frame(sf001, EXACT).itertuples()}
    got = {(r.campaign_name, r.day): (r.visitors_7d, r.visitors_28d) for r in reports.campaign_reach_by_period(spark, sf001).collect()}
    assert got.keys() == want.keys() and len(got) > 100
    assert all(abs(a - b) <= 0.05 * b for key in got for a, b in zip(got[key], want[key]))


def test_many_visitors_on_many_days(spark):
    """200,000 made-up visitors, each seen on two neighbouring days."""
    sessions = spark.range(400_000).selectExpr(
        "'c' as first_touch_campaign", "string(id div 2) as visitor_id",
        "timestamp_ntz'2026-06-01' + make_dt_interval(int(id div 2 % 30 + id % 2)) as session_start")
    daily = daily_visitors(sessions).cache()
    for days in (1, 10, 30):
        found = visitors_between(daily, dt.date(2026, 6, 2), dt.date(2026, 6, 2) + dt.timedelta(days - 1)).first().visitors
        exact = 200_000 * min(days + 1, 30) / 30
        assert abs(found / exact - 1) < 0.03
