"""The end-to-end attribution run: landing, sessions, journeys, report.

Each layer is published as a new version under ``<root>/<layer>``, tagged
with the run id, so a rerun replaces what readers see without deleting the
previous run.  Restarting an interrupted run with the same id skips the
layers that run already completed and redoes the rest; a layer cut off
mid-write has no ``_SUCCESS`` marker, is never read, and is written again
as a new version.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath import schemas
from clickpath.operators import journeys as J
from clickpath.operators import landing as L
from clickpath.operators import reporting as R
from clickpath.operators import sessions as S
from clickpath.operators.quality import ObservedConstraints
from clickpath.plans import inputs
from clickpath.plans.core import JOURNEY_LAYOUT, SESSION_LAYOUT
from clickpath.session import scratch_path
from clickpath.sources import layers

LAYERS = (
    "landing/web_events",
    "landing/ad_impressions",
    "landing/conversions",
    "processed/sessions",
    "attribution/customer_journeys",
    "reporting/campaign_roi",
)

REPORT_COLUMNS = [
    "campaign_name", "source", "medium", "total_sessions", "unique_visitors", "avg_session_duration",
    "high_engagement_sessions", "total_conversions", "total_touchpoints", "conversion_rate_pct",
    "total_ad_spend", "cost_per_conversion", "first_touch_revenue", "last_touch_revenue",
    "linear_attribution_revenue", "time_decay_revenue", "position_based_revenue", "roi_pct_linear",
    "roi_pct_time_decay", "roas_linear", "avg_touchpoints_per_conversion", "avg_days_to_conversion",
    "acquisition_touchpoints", "nurture_touchpoints", "conversion_touchpoints", "performance_tier",
    "report_generated_at",
]


@dataclass
class PipelineRun:
    root: str
    run_id: str
    written: list[str] = field(default_factory=list)
    skipped: list[str] = field(default_factory=list)
    #: Per landing table this run wrote: rows breaking each (rule, column), counted during the write.
    violations: dict[str, dict[tuple[str, str], int]] = field(default_factory=dict)

    def layer(self, spark: SparkSession, name: str) -> DataFrame:
        """A layer as this run left it."""
        path = layers.current_version(spark, f"{self.root}/{name}", tag=self.run_id)
        if path is None:
            raise FileNotFoundError(f"{name} not written by run {self.run_id}")
        schema = layers.stored_schema(spark, path)
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)

    def report(self, spark: SparkSession) -> DataFrame:
        return self.layer(spark, "reporting/campaign_roi").select(*REPORT_COLUMNS).orderBy(
            F.desc_nulls_first("linear_attribution_revenue"), "campaign_name", "source", "medium"
        )


def run_pipeline(events: DataFrame, impressions: DataFrame, conversions: DataFrame, root: str,
                 run_id: str | None = None, as_of: dt.date | None = None, now: dt.datetime | None = None,
                 until: str | None = None) -> PipelineRun:
    """Run the layers in order from the three raw feeds.

    ``until`` names the last layer to build (all by default).  With the id of
    an earlier run, completed layers of that run are kept and the rest built.
    """
    spark = events.sparkSession
    run = PipelineRun(root.rstrip("/"), run_id or uuid.uuid4().hex[:12])

    def done(name: str) -> bool:
        return layers.current_version(spark, f"{run.root}/{name}", tag=run.run_id) is not None

    def read(name: str, columns: list[str]) -> DataFrame:
        return run.layer(spark, name).select(*columns)

    def step(name: str, build, layout: dict) -> bool:
        if done(name):
            run.skipped.append(name)
        else:
            layers.publish(build(), f"{run.root}/{name}", tag=run.run_id, **layout)
            run.written.append(name)
        return name == until

    feeds = {"web_events": events, "ad_impressions": impressions, "conversions": conversions}
    for table, feed in feeds.items():
        watched = ObservedConstraints(table)
        last = step(f"landing/{table}", lambda t=table, f=feed, w=watched: w.watch(L.land(f, t, as_of=as_of, now=now)), L.LAYOUTS[table])
        # Spark plans no counting for a feed without rows.
        if f"landing/{table}" in run.written and not run.layer(spark, f"landing/{table}").isEmpty():
            run.violations[table] = watched.counts()
        if last:
            return run
    landed = {t: (lambda t=t: read(f"landing/{t}", schemas.column_names(t))) for t in feeds}
    if step("processed/sessions", lambda: S.build_sessions(landed["web_events"]()), SESSION_LAYOUT):
        return run

    def sessions() -> DataFrame:
        return read("processed/sessions", schemas.SESSION_COLUMNS)

    if step("attribution/customer_journeys",
            lambda: J.build_journeys(landed["conversions"](), sessions(), landed["ad_impressions"]()),
            JOURNEY_LAYOUT):
        return run
    step("reporting/campaign_roi",
         lambda: R.build_campaign_roi(read("attribution/customer_journeys", schemas.JOURNEY_COLUMNS), sessions(), now),
         {})
    return run


def feeds_as_of(events: DataFrame) -> dt.date | None:
    """The day a feed was current: the date by which 99% of its rows were delivered.

    The latest date would let one row with a clock far ahead move the retention
    window past everything else.  None for a feed without delivery times.
    """
    day = F.percentile_approx(F.unix_date(F.to_date("loaded_at")), 0.99)
    return events.agg(F.date_from_unix_date(day)).first()[0]


def run_attribution_end_to_end(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run all four layers from the raw feeds, as of the latest delivery, and
    return the campaign report."""
    events = inputs.web_events(spark, data_dir)
    run = run_pipeline(events, inputs.ad_impressions(spark, data_dir), inputs.conversions(spark, data_dir),
                       root or scratch_path(spark, "pipeline"), as_of=feeds_as_of(events))
    return run.report(spark)


def resume_attribution_after_stop(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stop a run after the sessions layer, restart it with the same run id,
    and return the report of the completed run; the restart reuses the
    finished layers."""
    events = inputs.web_events(spark, data_dir)
    imps, conv = inputs.ad_impressions(spark, data_dir), inputs.conversions(spark, data_dir)
    root = root or scratch_path(spark, "pipeline")
    as_of = feeds_as_of(events)
    first = run_pipeline(events, imps, conv, root, as_of=as_of, until="processed/sessions")
    resumed = run_pipeline(events, imps, conv, root, run_id=first.run_id, as_of=as_of)
    return resumed.report(spark)
