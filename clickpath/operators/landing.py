"""Loading feeds into landing tables and adding delivery batches to them.

Landing keeps the last ``retention_days`` of each feed, mapped onto the
landing schema.  Batches are added three ways: all-or-nothing append (a batch
whose keys clash is rejected whole), append of new keys only, and upsert
(each key keeps its most recently delivered row).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath import schemas
from clickpath.functions.keys import latest_per_key
from clickpath.functions.time import ntz, retention_cutoff
from clickpath.session import checkpoint_root
from clickpath.sources import layers
from clickpath.sources.feeds import conform

RETENTION_DAYS = 90

# Stored layout of each landing table: partitioned by event date.
LAYOUTS = {
    "web_events": dict(date_col="event_date", date_of="event_timestamp", sort_by=("event_timestamp",)),
    "ad_impressions": dict(date_col="impression_date", date_of="impression_timestamp",
                           sort_by=("impression_timestamp",)),
    "conversions": dict(date_col="conversion_date", date_of="conversion_timestamp",
                        sort_by=("conversion_timestamp",)),
}


def retain(df: DataFrame, ts_col: str, as_of: dt.date | None = None, retention_days: int = RETENTION_DAYS) -> DataFrame:
    """Rows at or after midnight of ``as_of - retention_days``; NULL times are
    dropped and future rows kept.  The cutoff is a literal, so the filter
    reaches the Parquet scan."""
    as_of = as_of or dt.date.today()
    return df.filter(F.col(ts_col) >= ntz(retention_cutoff(as_of, retention_days)))


def land(df: DataFrame, table: str, as_of: dt.date | None = None, now: dt.datetime | None = None,
         retention_days: int = RETENTION_DAYS, by: str = "position") -> DataFrame:
    """A raw feed fitted to the landing schema of ``table`` and cut to the
    retention window.  Repeated rows and keys stay as delivered."""
    return retain(conform(df, table, now=now, by=by), schemas.TIME_COLUMNS[table], as_of, retention_days)


def store_landing(df: DataFrame, table: str, path: str) -> None:
    """Write a landing table laid out by its event date."""
    layers.write_parquet(df, path, **LAYOUTS[table])


def read_landing(spark, table: str, path: str) -> DataFrame:
    return layers.read_parquet(spark, path, schemas.column_names(table), schemas.struct_type(table))


@dataclass
class AppendReport:
    """Outcome of an all-or-nothing append: ``clashes`` lists the offending
    keys with the problem found (``exists``, ``repeated``, ``null_key`` or
    ``null_timestamp``)."""

    accepted: bool
    clashes: DataFrame
    appended_rows: int


def batch_clashes(batch: DataFrame, target: DataFrame, table: str = "web_events") -> DataFrame:
    """Keys that stop ``batch`` from being appended to ``target``."""
    key = schemas.KEYS[table]
    ts = schemas.TIME_COLUMNS[table]
    keys = batch.select(key, ts)
    exists = keys.select(key).distinct().join(target.select(key), key, "left_semi").withColumn("problem", F.lit("exists"))
    repeated = (
        keys.filter(F.col(key).isNotNull()).groupBy(key).count().filter(F.col("count") > 1)
        .select(key, F.lit("repeated").alias("problem"))
    )
    null_key = keys.filter(F.col(key).isNull()).select(key, F.lit("null_key").alias("problem")).distinct()
    null_ts = keys.filter(F.col(ts).isNull()).select(key, F.lit("null_timestamp").alias("problem"))
    return exists.unionByName(repeated).unionByName(null_key).unionByName(null_ts)


def append_batch(batch: DataFrame, path: str, table: str = "web_events") -> AppendReport:
    """Append ``batch`` to the landing table at ``path`` unless any of its
    keys already exists there, repeats within the batch, or is NULL, or a row
    lacks its timestamp; a rejected batch writes nothing.  Existing rows are
    never checked or changed.  Assumes a single writer."""
    spark = batch.sparkSession
    batch = conform(batch, table, by="name")
    clashes = batch_clashes(batch, read_landing(spark, table, path), table)
    if not clashes.isEmpty():
        return AppendReport(False, clashes, 0)
    n = batch.count()
    layers.write_parquet(batch, path, mode="append", **LAYOUTS[table])
    return AppendReport(True, clashes, n)


@dataclass
class NewOnlyReport:
    appended_rows: int
    skipped_rows: int


def new_rows(batch: DataFrame, target: DataFrame, table: str = "web_events") -> DataFrame:
    """Batch rows whose key the target lacks, one per key (latest
    ``loaded_at``, NULL oldest)."""
    key = schemas.KEYS[table]
    fresh = batch.filter(F.col(key).isNotNull()).join(target.select(key), key, "left_anti")
    return latest_per_key(fresh, key)


def append_new_only(batch: DataFrame, path: str, table: str = "web_events") -> NewOnlyReport:
    """Append the batch rows whose keys the landing table at ``path`` does
    not hold yet; existing keys are skipped, never overwritten.  Running it
    twice gives the same table as once."""
    spark = batch.sparkSession
    checkpoint_root(spark)
    batch = conform(batch, table, by="name")
    total = batch.count()
    # Cut lineage before writing into the table the rows were checked against.
    fresh = new_rows(batch, read_landing(spark, table, path), table).checkpoint()
    n = fresh.count()
    if n:
        layers.write_parquet(fresh, path, mode="append", **LAYOUTS[table])
    return NewOnlyReport(n, total - n)


@dataclass
class UpsertReport:
    inserted_keys: int
    updated_keys: int
    version_path: str


def merge_latest(target: DataFrame, batch: DataFrame, table: str = "web_events") -> DataFrame:
    """One row per key across target and batch: the greatest ``loaded_at``
    (NULL oldest), a batch row winning a tie.  Rows with NULL keys are dropped."""
    key = schemas.KEYS[table]
    cols = schemas.column_names(table)
    both = target.select(*cols).withColumn("_from_batch", F.lit(0)).unionByName(
        batch.select(*cols).withColumn("_from_batch", F.lit(1))
    )
    kept = latest_per_key(both.filter(F.col(key).isNotNull()), key, priority="_from_batch")
    return kept


def upsert_batch(batch: DataFrame, layer_root: str, table: str = "web_events") -> UpsertReport:
    """Merge ``batch`` into the landing layer at ``layer_root`` and publish the
    result as the layer's new version, which is written once."""
    spark = batch.sparkSession
    key = schemas.KEYS[table]
    target = layers.read_layer(spark, layer_root, schemas.column_names(table), schemas.struct_type(table))
    path = layers.publish(merge_latest(target, conform(batch, table, by="name"), table), layer_root, **LAYOUTS[table])
    # The new version says which rows came from the batch, so only their keys are looked up in the old one.
    taken = spark.read.schema(layers.stored_schema(spark, path)).parquet(path).filter("_from_batch = 1").select(key)
    updated = taken.join(target.select(key), key, "left_semi").count()
    return UpsertReport(taken.count() - updated, updated, path)
