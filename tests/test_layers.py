"""Stored layers after stopped writes and with no rows, and picks among tied deliveries."""

import datetime as dt
import os

from pyspark.sql import functions as F

from clickpath.functions.keys import latest_per_key
from clickpath.plans import core, feeds, inputs, pipeline, reports
from clickpath.sources import layers


def test_materialize_after_a_stopped_write(spark, tmp_path):
    root = str(tmp_path / "layer")
    os.makedirs(f"{root}/v000001/_temporary/0")  # what a write leaves that never committed
    rows = spark.createDataFrame([(1, dt.datetime(2026, 6, 1))], "id long, at timestamp_ntz")
    assert layers.materialize(rows, root, "day", "at")
    assert not layers.materialize(rows.union(rows), root, "day", "at")
    assert layers.read_layer(spark, root, ["id"]).count() == 1


def test_pipeline_without_rows_gives_an_empty_report(spark, sf001, tmp_path):
    events, ads, conversions = (f(spark, sf001) for f in (inputs.web_events, inputs.ad_impressions, inputs.conversions))
    run = pipeline.run_pipeline(events.limit(0), ads.limit(0), conversions.limit(0), str(tmp_path / "none"), as_of=dt.date(2026, 9, 1))
    assert run.report(spark).count() == 0
    later = pipeline.run_pipeline(events, ads, conversions, str(tmp_path / "late"), as_of=dt.date(2090, 1, 1))
    assert later.report(spark).count() == 0


def test_one_clock_far_ahead_does_not_move_the_window(spark, sf001):
    events = inputs.web_events(spark, sf001)
    stray = events.limit(1).withColumn("loaded_at", F.lit(dt.datetime(2090, 1, 1)).cast("timestamp_ntz"))
    assert abs((pipeline.feeds_as_of(events.unionByName(stray)) - pipeline.feeds_as_of(events)).days) <= 1


def test_tied_deliveries_have_one_winner(spark, data_root):
    odd = os.path.join(data_root, "odd")
    events = inputs.web_events(spark, odd)
    picks = [sorted(map(repr, latest_per_key(e, "event_id").collect())) for e in (events, events.orderBy(F.rand(3)), events.repartition(7))]
    assert picks[0] == picks[1] == picks[2]
    tagged, sessions = core.sessionize_events(spark, odd), core.sessions_of(spark, odd)
    with_time = events.filter("event_timestamp is not null").select("event_id").distinct().count()
    assert tagged.count() == with_time == sessions.agg(F.sum("event_count")).first()[0]
    first, second = (sorted(map(repr, reports.product_linear_revenue(spark, odd).collect())) for _ in range(2))
    assert first == second


def test_touchpoints_are_joined_once(spark, sf001):
    plan = core.journeys_of(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "_bucket" in line and "_key" in line]
    assert len(joins) == 1
