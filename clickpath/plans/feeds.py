"""Jobs that land, check and add to the raw feeds.

Jobs that write take an optional output folder; by default they use a new
folder under the shared working folder, so each run starts from an empty
target.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath import schemas
from clickpath.operators import journeys as J
from clickpath.operators import landing as L
from clickpath.operators import quality as Q
from clickpath.operators import sessions as S
from clickpath.plans import inputs
from clickpath.session import scratch_path
from clickpath.sources import layers
from clickpath.sources.feeds import read_feed, table_path


def _land(spark: SparkSession, data_dir: str, feed: str, as_of: dt.date | None, out_path: str | None) -> DataFrame:
    landed = L.land(read_feed(spark, table_path(data_dir, feed), feed), feed, as_of=as_of)
    path = out_path or scratch_path(spark, f"landing-{feed}")
    L.store_landing(landed, feed, path)
    return L.read_landing(spark, feed, path)


def land_web_events(spark: SparkSession, data_dir: str, as_of: dt.date | None = None,
                    out_path: str | None = None) -> DataFrame:
    """Land the last 90 days of tracking events, stored by event date."""
    return _land(spark, data_dir, "web_events", as_of, out_path)


def land_ad_impressions(spark: SparkSession, data_dir: str, as_of: dt.date | None = None,
                        out_path: str | None = None) -> DataFrame:
    """Land the last 90 days of ad impressions, stored by impression date."""
    return _land(spark, data_dir, "ad_impressions", as_of, out_path)


def land_conversions(spark: SparkSession, data_dir: str, as_of: dt.date | None = None,
                     out_path: str | None = None) -> DataFrame:
    """Land the last 90 days of conversions, stored by conversion date."""
    return _land(spark, data_dir, "conversions", as_of, out_path)


def _stored_events(spark: SparkSession, data_dir: str, out_path: str | None) -> str:
    """Store the event feed as the landing table to add batches to."""
    path = out_path or scratch_path(spark, "landing-web_events")
    L.store_landing(inputs.web_events(spark, data_dir), "web_events", path)
    return path


def append_web_events_batch(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Append the late batch to the stored events, rejecting it whole if any
    key clashes; returns the table after the attempt."""
    path = _stored_events(spark, data_dir, out_path)
    L.append_batch(inputs.web_events_late(spark, data_dir), path)
    return L.read_landing(spark, "web_events", path)


def append_web_events_new_only(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Append the late batch's events whose keys are new; returns the table."""
    path = _stored_events(spark, data_dir, out_path)
    L.append_new_only(inputs.web_events_late(spark, data_dir), path)
    return L.read_landing(spark, "web_events", path)


def upsert_web_events_batch(spark: SparkSession, data_dir: str, layer_root: str | None = None) -> DataFrame:
    """Merge the late batch into the stored events so each event id holds its
    latest delivery; returns the new version of the table."""
    root = layer_root or scratch_path(spark, "layer-web_events")
    layers.publish(inputs.web_events(spark, data_dir), root, **L.LAYOUTS["web_events"])
    L.upsert_batch(inputs.web_events_late(spark, data_dir), root)
    return layers.read_layer(spark, root, schemas.column_names("web_events"), schemas.struct_type("web_events"))


def materialize_layer_if_absent(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Store the events at a new target, then ask to store the late batch
    there too: the second request finds the target and changes nothing."""
    path = out_path or scratch_path(spark, "layer")
    visitor = F.coalesce(F.col("user_id"), F.col("anonymous_id"))
    layout = dict(date_col="event_date", date_of="event_timestamp", sort_by=(visitor, F.col("event_timestamp")))
    layers.materialize(inputs.web_events(spark, data_dir), path, **layout)
    layers.materialize(inputs.web_events_late(spark, data_dir), path, **layout)
    return layers.read_layer(spark, path, schemas.column_names("web_events"), schemas.struct_type("web_events"))


def latest_conversion_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per conversion, restatements applied."""
    return Q.latest_conversion_per_id(inputs.conversions(spark, data_dir))


def audit_web_events_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing constraint violations in the event feed."""
    return Q.constraint_violations(inputs.web_events(spark, data_dir), "web_events")


def audit_ad_impressions_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing constraint violations in the impression feed."""
    return Q.constraint_violations(inputs.ad_impressions(spark, data_dir), "ad_impressions")


def audit_conversions_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing constraint violations in the conversion feed."""
    return Q.constraint_violations(inputs.conversions(spark, data_dir), "conversions")


def quarantine_invalid_web_events(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Validate the event feed: good rows go to the landing table, bad and
    duplicate rows to a quarantine table with their reason."""
    root = out_path or scratch_path(spark, "quarantine")
    checked = Q.quarantine_reasons(inputs.web_events(spark, data_dir))
    stored = f"{root}/checked"
    layers.write_parquet(checked, stored)
    checked = spark.read.parquet(stored)
    good = checked.filter(F.col("reason").isNull()).drop("reason")
    L.store_landing(good, "web_events", f"{root}/landing")
    layers.write_parquet(checked.filter(F.col("reason").isNotNull()), f"{root}/quarantine")
    return checked.select("event_id", "loaded_at", "reason")


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed delay per event day over both event deliveries."""
    events = inputs.web_events(spark, data_dir).unionByName(inputs.web_events_late(spark, data_dir))
    return Q.late_arrival_report(events)


def conversions_daily_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions and value per day and conversion type."""
    conv = Q.latest_conversion_per_id(inputs.conversions(spark, data_dir))
    return Q.conversions_daily_by_type(conv)


def duplicate_order_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders reported by more than one conversion."""
    return Q.duplicate_order_conversions(inputs.conversions(spark, data_dir))


def billed_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed spend, impressions and clicks per campaign, platform and day."""
    columns = ("impression_id", "campaign_id", "ad_platform", "impression_timestamp", "was_clicked", "impression_cost")
    return Q.billed_ad_spend(J.clean_impressions(inputs.ad_impressions(spark, data_dir), columns))


def ad_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click-through rate per campaign, platform and ad format."""
    columns = ("impression_id", "campaign_id", "ad_platform", "ad_format", "was_clicked")
    return Q.ad_click_through(J.clean_impressions(inputs.ad_impressions(spark, data_dir), columns))


def campaign_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign tag spellings that differ only in case or surrounding space."""
    columns = ("event_id", "event_timestamp", "utm_campaign", "loaded_at")
    return Q.campaign_name_variants(S.clean_events(inputs.web_events(spark, data_dir), columns))


# Reference SQL (DuckDB, feeds as views under their names) stating what the
# feed-check jobs above return.


def _audit_sql(table: str) -> str:
    cols = schemas.LANDING[table]
    key = schemas.KEYS[table]
    parts = [
        f"SELECT 'duplicate_key' AS rule, '{key}' AS column_name, "
        f"coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS violations "
        f"FROM (SELECT {key}, count(*) AS n FROM {table} WHERE {key} IS NOT NULL GROUP BY 1)"
    ]
    parts += [f"SELECT 'not_null', '{c.name}', count(*) FILTER (WHERE {c.name} IS NULL) FROM {table}"
              for c in cols if c.not_null]
    parts += [f"SELECT 'too_long', '{c.name}', count(*) FILTER (WHERE length({c.name}) > {c.max_length}) FROM {table}"
              for c in cols if c.max_length]
    return "\nUNION ALL ".join(parts)


AUDIT_WEB_EVENTS_SQL = _audit_sql("web_events")
AUDIT_AD_IMPRESSIONS_SQL = _audit_sql("ad_impressions")
AUDIT_CONVERSIONS_SQL = _audit_sql("conversions")

LATE_ARRIVAL_REPORT_SQL = """WITH e AS (
  SELECT event_timestamp, date_diff('microsecond', event_timestamp, loaded_at) AS d
  FROM (SELECT * FROM web_events UNION ALL SELECT * FROM web_events_late)
  WHERE event_timestamp IS NOT NULL AND loaded_at IS NOT NULL)
SELECT event_timestamp::DATE AS event_date, count(*) AS row_count, count(*) FILTER (WHERE d > 86400000000) AS late_rows,
  max(d) / 1e6 AS max_delay_seconds, count(*) FILTER (WHERE d < 0) AS clock_ahead_rows
FROM e GROUP BY 1"""

LATEST_CONVERSION_PER_ID_SQL = """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY conversion_id ORDER BY loaded_at DESC NULLS LAST) AS rn
  FROM conversions WHERE conversion_id IS NOT NULL) WHERE rn = 1"""

CONVERSIONS_DAILY_BY_TYPE_SQL = f"""WITH c AS ({LATEST_CONVERSION_PER_ID_SQL})
SELECT conversion_timestamp::DATE AS conversion_date, conversion_type, count(*) AS conversions,
  sum(conversion_value) AS value_total, count(*) FILTER (WHERE conversion_value IS NULL) AS null_values
FROM c WHERE conversion_timestamp IS NOT NULL GROUP BY 1, 2"""

DUPLICATE_ORDER_CONVERSIONS_SQL = """SELECT order_id, list_sort(list(DISTINCT conversion_id)) AS conversion_ids,
  count(DISTINCT conversion_id) AS conversion_count
FROM conversions WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT conversion_id) > 1"""

CAMPAIGN_NAME_VARIANTS_SQL = """WITH ev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY loaded_at DESC NULLS LAST) AS rn
    FROM web_events WHERE event_timestamp IS NOT NULL) WHERE rn = 1),
t AS (SELECT utm_campaign, lower(regexp_replace(utm_campaign, '^\\s+|\\s+$', '', 'g')) AS canonical
      FROM ev WHERE utm_campaign IS NOT NULL)
SELECT canonical, list_sort(list(DISTINCT utm_campaign)) AS variants, count(DISTINCT utm_campaign) AS variant_count,
  count(*) AS events
FROM t WHERE canonical <> '' GROUP BY 1"""

QUARANTINE_REASONS_SQL = """WITH r AS (
  SELECT event_id, loaded_at,
    CASE WHEN event_id IS NULL THEN 'null_key'
         WHEN event_timestamp IS NULL THEN 'null_timestamp'
         WHEN length(event_id) > 50 OR length(anonymous_id) > 50 OR length(user_id) > 50 OR length(session_id) > 50
           OR length(event_type) > 50 OR length(page_title) > 200 OR length(utm_source) > 100
           OR length(utm_medium) > 100 OR length(utm_campaign) > 100 OR length(utm_term) > 200
           OR length(utm_content) > 200 OR length(device_type) > 20 OR length(browser) > 50
           OR length(operating_system) > 50 OR length(geo_country) > 50 OR length(geo_city) > 100
           OR length(ip_address) > 45 THEN 'too_long' END AS early
  FROM web_events)
SELECT event_id, loaded_at,
  CASE WHEN early IS NOT NULL THEN early
       WHEN row_number() OVER (PARTITION BY event_id, early IS NULL ORDER BY loaded_at DESC NULLS LAST) > 1
         THEN 'duplicate_key' END AS reason
FROM r"""

APPEND_WEB_EVENTS_BATCH_SQL = """WITH clash AS (
  SELECT 1 FROM web_events_late b WHERE b.event_id IS NULL OR b.event_timestamp IS NULL
    OR b.event_id IN (SELECT event_id FROM web_events WHERE event_id IS NOT NULL)
    OR b.event_id IN (SELECT event_id FROM web_events_late GROUP BY 1 HAVING count(*) > 1))
SELECT * FROM web_events
UNION ALL SELECT * FROM web_events_late WHERE NOT EXISTS (SELECT 1 FROM clash)"""

APPEND_WEB_EVENTS_NEW_ONLY_SQL = """SELECT * FROM web_events
UNION ALL
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY loaded_at DESC NULLS LAST) AS rn
  FROM web_events_late
  WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT event_id FROM web_events WHERE event_id IS NOT NULL))
WHERE rn = 1"""

UPSERT_WEB_EVENTS_BATCH_SQL = """SELECT * EXCLUDE (rn, prio) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY loaded_at DESC NULLS LAST, prio DESC) AS rn
  FROM (SELECT *, 0 AS prio FROM web_events UNION ALL SELECT *, 1 AS prio FROM web_events_late)
  WHERE event_id IS NOT NULL)
WHERE rn = 1"""

MATERIALIZE_LAYER_IF_ABSENT_SQL = "SELECT * FROM web_events"

BILLED_AD_SPEND_SQL = """SELECT campaign_id, ad_platform, impression_timestamp::DATE AS impression_date,
  count(*) AS impressions, count(*) FILTER (WHERE was_clicked) AS clicks, sum(impression_cost) AS spend
FROM (SELECT DISTINCT ON (impression_id) * FROM ad_impressions)
WHERE impression_timestamp IS NOT NULL GROUP BY 1, 2, 3"""

AD_CLICK_THROUGH_SQL = """SELECT campaign_id, ad_platform, ad_format, count(*) AS impressions,
  count(*) FILTER (WHERE was_clicked) AS clicks, (count(*) FILTER (WHERE was_clicked))::DOUBLE / count(*) AS ctr
FROM (SELECT DISTINCT ON (impression_id) * FROM ad_impressions)
WHERE was_clicked IS NOT NULL GROUP BY 1, 2, 3"""


def _landed_sql(table: str) -> str:
    ts = schemas.TIME_COLUMNS[table]
    return f"SELECT * FROM {table} WHERE {ts} >= CAST(current_date - INTERVAL 90 DAY AS TIMESTAMP)"


LAND_WEB_EVENTS_SQL = _landed_sql("web_events")
LAND_AD_IMPRESSIONS_SQL = _landed_sql("ad_impressions")
LAND_CONVERSIONS_SQL = _landed_sql("conversions")
