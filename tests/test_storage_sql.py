"""Storage jobs (append, append new only, upsert, create if absent) against
reference SQL, plus their stated laws."""

import pytest

from clickpath.operators import landing as L
from clickpath.plans import feeds, inputs
from clickpath.sources import layers
from tests.compare import assert_same, duckdb_frame

CASES = {
    "append_web_events_batch": (feeds.append_web_events_batch, feeds.APPEND_WEB_EVENTS_BATCH_SQL),
    "append_web_events_new_only": (feeds.append_web_events_new_only, feeds.APPEND_WEB_EVENTS_NEW_ONLY_SQL),
    "upsert_web_events_batch": (feeds.upsert_web_events_batch, feeds.UPSERT_WEB_EVENTS_BATCH_SQL),
    "materialize_layer_if_absent": (feeds.materialize_layer_if_absent, feeds.MATERIALIZE_LAYER_IF_ABSENT_SQL),
    "land_web_events": (feeds.land_web_events, feeds.LAND_WEB_EVENTS_SQL),
    "land_ad_impressions": (feeds.land_ad_impressions, feeds.LAND_AD_IMPRESSIONS_SQL),
    "land_conversions": (feeds.land_conversions, feeds.LAND_CONVERSIONS_SQL),
}


@pytest.mark.parametrize("table", ["web_events", "ad_impressions", "conversions"])
def test_landing_with_an_earlier_as_of_keeps_the_window(spark, sf001, table):
    import datetime as dt

    job = {"web_events": feeds.land_web_events, "ad_impressions": feeds.land_ad_impressions,
           "conversions": feeds.land_conversions}[table]
    ts = {"web_events": "event_timestamp", "ad_impressions": "impression_timestamp",
          "conversions": "conversion_timestamp"}[table]
    sql = f"SELECT * FROM {table} WHERE {ts} >= TIMESTAMP '2026-06-03 00:00:00'"
    assert_same(job(spark, sf001, as_of=dt.date(2026, 9, 1)), duckdb_frame(sf001, sql))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), duckdb_frame(sf001, sql))


def test_append_new_only_twice_equals_once(spark, sf001, tmp_path):
    path = str(tmp_path / "events")
    L.store_landing(inputs.web_events(spark, sf001), "web_events", path)
    batch = inputs.web_events_late(spark, sf001)
    first = L.append_new_only(batch, path)
    once = sorted(map(repr, L.read_landing(spark, "web_events", path).collect()))
    second = L.append_new_only(batch, path)
    assert first.appended_rows > 0 and second.appended_rows == 0
    assert sorted(map(repr, L.read_landing(spark, "web_events", path).collect())) == once


def test_rejected_batch_reports_clashes_and_writes_nothing(spark, sf001, tmp_path):
    path = str(tmp_path / "events")
    L.store_landing(inputs.web_events(spark, sf001), "web_events", path)
    before = L.read_landing(spark, "web_events", path).count()
    report = L.append_batch(inputs.web_events_late(spark, sf001), path)
    assert not report.accepted
    assert report.clashes.filter("problem = 'exists'").count() > 0
    assert L.read_landing(spark, "web_events", path).count() == before


def test_accepted_batch_is_appended_whole(spark, sf001, tmp_path):
    path = str(tmp_path / "events")
    events = inputs.web_events(spark, sf001)
    L.store_landing(events, "web_events", path)
    late = inputs.web_events_late(spark, sf001)
    fresh = late.join(events.select("event_id"), "event_id", "left_anti")
    report = L.append_batch(fresh, path)
    assert report.accepted and report.appended_rows == fresh.count()
    assert L.read_landing(spark, "web_events", path).count() == events.count() + fresh.count()


def test_upsert_again_changes_nothing(spark, sf001, tmp_path):
    root = str(tmp_path / "layer")
    layers.publish(inputs.web_events(spark, sf001), root, **L.LAYOUTS["web_events"])
    batch = inputs.web_events_late(spark, sf001)
    L.upsert_batch(batch, root)
    once = sorted(map(repr, layers.read_layer(spark, root, inputs.web_events(spark, sf001).columns).collect()))
    second = L.upsert_batch(batch, root)
    assert second.inserted_keys == 0
    assert sorted(map(repr, layers.read_layer(spark, root, inputs.web_events(spark, sf001).columns).collect())) == once


def test_quarantine_laws_on_odd_rows(spark, data_root):
    import os

    from pyspark.sql import functions as F

    odd = os.path.join(data_root, "odd")
    checked = feeds.quarantine_invalid_web_events(spark, odd)
    events = inputs.web_events(spark, odd)
    assert checked.count() == events.count()
    kept = checked.filter(F.col("reason").isNull()).groupBy("event_id").count()
    assert kept.filter("count > 1").count() == 0
    passing = checked.filter(F.col("reason").isNull() | (F.col("reason") == "duplicate_key"))
    assert kept.count() == passing.select("event_id").distinct().count()


def test_upsert_writes_one_version_and_counts_keys(spark, sf001, tmp_path):
    root = str(tmp_path / "events")
    layers.publish(inputs.web_events(spark, sf001), root, **L.LAYOUTS["web_events"])
    batch, stored = inputs.web_events_late(spark, sf001), inputs.web_events(spark, sf001).select("event_id").distinct()
    report = L.upsert_batch(batch, root)
    known = batch.join(stored, "event_id", "left_semi").count()
    assert (report.inserted_keys, report.updated_keys) == (batch.count() - known, known)
    assert [n for n, _, _ in layers.versions(spark, root)] == [1, 2]


def test_violations_counted_while_landing(spark, sf001, tmp_path):
    import datetime as dt

    from clickpath.operators.quality import constraint_violations
    from clickpath.plans import pipeline

    feeds_ = [f(spark, sf001) for f in (inputs.web_events, inputs.ad_impressions, inputs.conversions)]
    run = pipeline.run_pipeline(*feeds_, str(tmp_path), as_of=dt.date(2026, 9, 1), until="landing/conversions")
    for table, counts in run.violations.items():
        audit = {(r.rule, r.column_name): r.violations for r in constraint_violations(run.layer(spark, f"landing/{table}"), table).collect()}
        assert counts == {k: n for k, n in audit.items() if k[0] != "duplicate_key"}
    assert len(run.violations) == 3 and sum(run.violations["web_events"].values()) > 0
