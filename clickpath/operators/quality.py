"""Checks on the raw feeds: constraint audits, quarantine, delivery delay,
restatements, duplicate orders and campaign tag spellings.

Landing-table constraints (primary keys, NOT NULL, VARCHAR lengths) are not
enforced row by row; they are counted here, or used to set bad rows aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from clickpath import schemas
from clickpath.functions.keys import latest_per_key
from clickpath.functions.time import MICROS_PER_HOUR, micros_between

VALUE_TOTAL = "decimal(20,2)"


def _too_long(col: str, limit: int):
    # length() counts characters (code points), not bytes; NULL is never too long.
    return F.coalesce(F.length(F.col(col)) > limit, F.lit(False))


def column_checks(table: str) -> list[tuple[str, str, Column]]:
    """(rule, column, count of violating rows) of every landing constraint that a single row can break."""
    cols = schemas.LANDING[table]
    checks = [("not_null", c.name, F.count_if(F.col(c.name).isNull())) for c in cols if c.not_null]
    return checks + [("too_long", c.name, F.count_if(_too_long(c.name, c.max_length))) for c in cols if c.max_length]


class ObservedConstraints:
    """Counts constraint violations of rows on their way into a table, without a scan of its own.

    Repeated keys need a shuffle and stay with :func:`constraint_violations`.
    """

    def __init__(self, table: str):
        self._checks = column_checks(table)
        self._seen = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """``df``, counted when it is written."""
        return df.observe(self._seen, *[count.alias(f"{rule} {column}") for rule, column, count in self._checks])

    def counts(self) -> dict[tuple[str, str], int]:
        """Violating rows per (rule, column); waits for the write."""
        return {tuple(name.split(" ")): n for name, n in self._seen.get.items()}


def constraint_violations(df: DataFrame, table: str) -> DataFrame:
    """Rows breaking each landing constraint of ``table``, one row per
    (rule, column_name), zero counts included.

    ``duplicate_key`` counts every row whose non-NULL key occurs on two or more
    rows; ``not_null`` counts NULLs in the NOT NULL columns; ``too_long`` counts
    values over the declared length.
    """
    key = schemas.KEYS[table]
    checks = column_checks(table)
    singles = df.agg(*[expr.alias(f"c{i}") for i, (_, _, expr) in enumerate(checks)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"), F.col(f"c{i}").alias("violations"))
        for i, (rule, col, _) in enumerate(checks)
    ]))
    counted = singles.select(rows.alias("r")).select("r.*")
    dup = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("violations"))
        .select(F.lit("duplicate_key").alias("rule"), F.lit(key).alias("column_name"), "violations")
    )
    return dup.unionByName(counted).select("rule", "column_name", F.col("violations").cast("long"))


def quarantine_reasons(events: DataFrame) -> DataFrame:
    """Every event row with the first landing rule it breaks, or NULL.

    Rules in order: ``null_key``, ``null_timestamp``, ``too_long``, then
    ``duplicate_key`` for all but one row per event_id among rows passing the
    earlier checks (the kept one has the greatest ``loaded_at``, NULL oldest).
    """
    too_long = None
    for c in schemas.WEB_EVENTS:
        if c.max_length:
            cond = _too_long(c.name, c.max_length)
            too_long = cond if too_long is None else (too_long | cond)
    early = (
        F.when(F.col("event_id").isNull(), "null_key")
        .when(F.col("event_timestamp").isNull(), "null_timestamp")
        .when(too_long, "too_long")
    )
    # A row id (stable for a given scan of the feed) tells exact copies apart.
    staged = events.withColumn("reason", early).withColumn("_row", F.monotonically_increasing_id())
    passing = staged.filter(F.col("reason").isNull())
    # The kept row per event_id is picked by an aggregate, which combines
    # map-side, rather than a window: a group of copies holding a large share
    # of the feed is reduced before the shuffle instead of sorted in one task.
    kept = (
        passing.groupBy("event_id")
        .agg(F.max_by("_row", F.struct("loaded_at", "_row")).alias("_row"))
        .select("_row", F.lit(True).alias("_kept"))
    )
    marked = passing.join(kept, "_row", "left").withColumn(
        "reason", F.when(F.col("_kept").isNull(), F.lit("duplicate_key"))
    ).drop("_kept")
    return staged.filter(F.col("reason").isNotNull()).unionByName(marked).drop("_row")


def late_arrival_report(events: DataFrame) -> DataFrame:
    """Per event date: rows, rows loaded over a day late, worst delay in
    seconds and rows stamped after their load time."""
    delay = micros_between("event_timestamp", "loaded_at")
    return (
        events.filter(F.col("event_timestamp").isNotNull() & F.col("loaded_at").isNotNull())
        .withColumn("_delay", delay)
        .groupBy(F.to_date("event_timestamp").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("_delay") > 24 * MICROS_PER_HOUR).alias("late_rows"),
            (F.max("_delay") / 1e6).alias("max_delay_seconds"),
            F.count_if(F.col("_delay") < 0).alias("clock_ahead_rows"),
        )
    )


def latest_conversion_per_id(conversions: DataFrame) -> DataFrame:
    """One current row per conversion_id: the latest delivery, so a
    restatement replaces the original."""
    return latest_per_key(conversions.filter(F.col("conversion_id").isNotNull()), "conversion_id")


def conversions_daily_by_type(conversions: DataFrame) -> DataFrame:
    """Conversions, value and NULL values per conversion date and type as
    delivered.  ``conversions`` must hold one current row per conversion."""
    return (
        conversions.filter(F.col("conversion_timestamp").isNotNull())
        .groupBy(F.to_date("conversion_timestamp").alias("conversion_date"), "conversion_type")
        .agg(
            F.count(F.lit(1)).alias("conversions"),
            F.sum("conversion_value").cast(VALUE_TOTAL).alias("value_total"),
            F.count_if(F.col("conversion_value").isNull()).alias("null_values"),
        )
    )


def duplicate_order_conversions(conversions: DataFrame) -> DataFrame:
    """Orders reported by two or more distinct conversions."""
    pairs = conversions.filter(F.col("order_id").isNotNull()).select("order_id", "conversion_id").distinct()
    return (
        pairs.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("conversion_count"))
        .filter(F.col("conversion_count") > 1)
        .join(pairs, "order_id")
        .groupBy("order_id", "conversion_count")
        .agg(F.array_sort(F.collect_list("conversion_id")).alias("conversion_ids"))
        .select("order_id", "conversion_ids", "conversion_count")
    )


def canonical_campaign(col: str = "utm_campaign"):
    """Surrounding white space removed (Unicode rules) and letters lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", ""))


def campaign_name_variants(events: DataFrame) -> DataFrame:
    """Raw campaign tags grouped by canonical spelling.  ``events`` must hold
    one current row per event."""
    tagged = events.filter(F.col("utm_campaign").isNotNull()).withColumn("canonical", canonical_campaign())
    per_raw = (
        tagged.filter(F.col("canonical") != "")
        .groupBy("canonical", "utm_campaign")
        .agg(F.count(F.lit(1)).alias("_events"))
    )
    return per_raw.groupBy("canonical").agg(
        F.array_sort(F.collect_list("utm_campaign")).alias("variants"),
        F.count(F.lit(1)).alias("variant_count"),
        F.sum("_events").cast("long").alias("events"),
    )


def billed_ad_spend(impressions: DataFrame) -> DataFrame:
    """What the platforms bill per campaign, platform and impression date,
    with impression and click counts.  ``impressions`` must hold one row per
    impression."""
    return (
        impressions.filter(F.col("impression_timestamp").isNotNull())
        .groupBy("campaign_id", "ad_platform", F.to_date("impression_timestamp").alias("impression_date"))
        .agg(
            F.count(F.lit(1)).alias("impressions"),
            F.count_if(F.col("was_clicked")).alias("clicks"),
            F.sum("impression_cost").cast("decimal(20,4)").alias("spend"),
        )
    )


def ad_click_through(impressions: DataFrame) -> DataFrame:
    """Click-through rate per campaign, platform and ad format, over
    impressions whose click flag is known.  ``impressions`` must hold one row
    per impression."""
    return (
        impressions.filter(F.col("was_clicked").isNotNull())
        .groupBy("campaign_id", "ad_platform", "ad_format")
        .agg(F.count(F.lit(1)).alias("impressions"), F.count_if(F.col("was_clicked")).alias("clicks"))
        .withColumn("ctr", F.col("clicks") / F.col("impressions"))
    )
