"""The response of revenue to ad spend, on made-up days with a known answer."""

import datetime as dt
import math

import pytest

from clickpath.operators import ads
from tests.frames import feed


def test_mix_model_finds_the_platform_that_drives_revenue(spark):
    shown, sold, felt = [], [], 0.0
    for day in range(60):
        at = dt.datetime(2024, 1, 1, 12) + dt.timedelta(days=day)
        works, idle = 10 + (day * 7) % 50, 10 + (day * 11) % 50
        felt = felt * ads.CARRY_OVER + works
        shown += [{"impression_id": f"w{day}", "ad_platform": "Search ", "impression_timestamp": at, "impression_cost": works},
                  {"impression_id": f"i{day}", "ad_platform": "banner", "impression_timestamp": at, "impression_cost": idle}]
        sold.append({"conversion_id": f"c{day}", "conversion_timestamp": at, "conversion_value": round(100 * math.log1p(felt), 2)})
    rows = {r["ad_platform"]: r for r in ads.marketing_mix_model(
        feed(spark, "ad_impressions", shown), feed(spark, "conversions", sold)).collect()}
    assert set(rows) == {"search", "banner"} and rows["search"]["days"] == 60
    # A unit spent each day lifts the felt level by 2, as half of it lasts to the next day.
    lift = 100 * 2 / (1 + 2 * rows["search"]["total_spend"] / 60)
    assert rows["search"]["marginal_return"] == pytest.approx(lift, rel=0.05)
    assert abs(rows["banner"]["marginal_return"]) < 0.1 * lift
    assert rows["search"]["r2"] > 0.95


@pytest.mark.parametrize("days, earner", [(0, None), (1, "day before"), (2, "click"), (90, "click")])
def test_only_ads_before_the_conversion_earn_it(spark, days, earner):
    shown = [("after", "2024-03-05 12:00:01", True), ("day before", "2024-03-04 12:00:00", False), ("click", "2024-03-04 11:00:00", True)]
    found = ads.last_ads(
        feed(spark, "ad_impressions", [{"impression_id": i, "anonymous_id": "a", "impression_timestamp": at, "was_clicked": c} for i, at, c in shown]),
        feed(spark, "conversions", [{"conversion_id": "c", "anonymous_id": "a", "conversion_timestamp": "2024-03-05 12:00:00"}]), days).collect()
    assert [r["_ad"]["impression_id"] for r in found] == ([earner] if earner else [])


def test_mix_model_of_no_impressions_is_empty(spark):
    assert ads.marketing_mix_model(feed(spark, "ad_impressions", []), feed(spark, "conversions", [])).collect() == []
