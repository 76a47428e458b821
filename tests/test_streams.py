"""Streaming and incremental jobs against the batch result over both deliveries."""

import datetime as dt

import pytest
from tests.compare import assert_same, duckdb_frame


def test_resumed_run_matches_a_full_run(spark, sf001, tmp_path):
    from clickpath.plans import inputs, pipeline

    events = inputs.web_events(spark, sf001)
    imps, conv = inputs.ad_impressions(spark, sf001), inputs.conversions(spark, sf001)
    as_of = pipeline.feeds_as_of(events)
    full = pipeline.run_pipeline(events, imps, conv, str(tmp_path / "full"), as_of=as_of)
    first = pipeline.run_pipeline(events, imps, conv, str(tmp_path / "cut"), as_of=as_of, until="processed/sessions")
    resumed = pipeline.run_pipeline(events, imps, conv, str(tmp_path / "cut"), run_id=first.run_id, as_of=as_of)
    assert resumed.skipped == list(pipeline.LAYERS[:4]) and resumed.written == list(pipeline.LAYERS[4:])
    cols = [c for c in pipeline.REPORT_COLUMNS if c != "report_generated_at"]
    assert [tuple(r) for r in full.report(spark).select(*cols).collect()] == \
        [tuple(r) for r in resumed.report(spark).select(*cols).collect()]
