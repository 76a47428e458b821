"""Erasing visitors from stored feeds and every layer built on them.

Each landing table is written anew without the visitors' rows, the layers above are built from
what remains, and earlier versions are deleted.  An erased row can shift much: an older
delivery of its event may count again, sessions split or are renumbered, and journeys lose
touchpoints.  So the layers are rebuilt, not patched.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath import schemas
from clickpath.operators.journeys import build_journeys
from clickpath.operators.landing import LAYOUTS
from clickpath.operators.reporting import build_campaign_roi
from clickpath.operators.sessions import build_sessions
from clickpath.sources import layers

SESSIONS, JOURNEYS, REPORT = "processed/sessions", "attribution/customer_journeys", "reporting/campaign_roi"
LANDING = {table: f"landing/{table}" for table in LAYOUTS}


def without_visitors(rows: DataFrame, ids: list[str]) -> DataFrame:
    """Rows of which neither ``anonymous_id`` nor ``user_id`` is one of ``ids``; NULL ids match nothing."""
    for column in {"anonymous_id", "user_id"}.intersection(rows.columns):
        rows = rows.filter(F.col(column).isNull() | ~F.col(column).isin(ids))
    return rows


def build_derived(spark: SparkSession, root: str, tag: str = "") -> None:
    """Build sessions, journeys and the campaign report from the landing tables stored under ``root``."""
    def landed(table: str) -> DataFrame:
        return layers.read_layer(spark, f"{root}/{LANDING[table]}", schemas.column_names(table), schemas.struct_type(table))

    layers.publish(build_sessions(landed("web_events")), f"{root}/{SESSIONS}", "session_date", "session_start",
                   ("visitor_id", "session_start"), tag)
    sessions = layers.read_layer(spark, f"{root}/{SESSIONS}", schemas.SESSION_COLUMNS)
    layers.publish(build_journeys(landed("conversions"), sessions, landed("ad_impressions")), f"{root}/{JOURNEYS}",
                   "conversion_date", "conversion_timestamp", ("touchpoint_campaign", "conversion_id", "touchpoint_position"), tag)
    journeys = layers.read_layer(spark, f"{root}/{JOURNEYS}", schemas.JOURNEY_COLUMNS)
    layers.publish(build_campaign_roi(journeys, sessions), f"{root}/{REPORT}", tag=tag)


@dataclass
class Erasure:
    """Rows of each table before and after, and earlier versions that are still there because another
    run wrote them.  Those hold erased rows until whoever runs the store deletes them."""

    rows: dict[str, tuple[int, int]] = field(default_factory=dict)
    left: list[str] = field(default_factory=list)


def erase(spark: SparkSession, root: str, ids: list[str]) -> Erasure:
    """Erase the visitors ``ids`` from the landing tables under ``root`` and all layers above.

    All rows of other visitors stay as they are, repeats included.  Erasing again, or ids found
    nowhere, changes no table's rows.
    """
    done = Erasure()
    names = {**LANDING, "sessions": SESSIONS, "customer_journeys": JOURNEYS}

    def count(name: str) -> int:
        path = layers.current_version(spark, f"{root}/{names[name]}")
        return spark.read.schema(layers.stored_schema(spark, path)).parquet(path).count()

    before = {name: count(name) for name in names}
    newest = layers.current_version(spark, f"{root}/{SESSIONS}")
    tag = newest.rpartition("/")[2].partition("-")[2]  # runs find their layers by tag
    for table, layer in LANDING.items():
        rows = layers.read_layer(spark, f"{root}/{layer}", schemas.column_names(table), schemas.struct_type(table))
        layers.publish(without_visitors(rows, ids), f"{root}/{layer}", tag=tag, gathered=True, **LAYOUTS[table])
    build_derived(spark, root, tag)
    for layer in (*names.values(), REPORT):
        done.left += layers.drop_older(spark, f"{root}/{layer}")
    done.rows = {name: (before[name], count(name)) for name in names}
    return done
