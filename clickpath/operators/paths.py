"""Reports over customer journeys: lengths, timing, paths, overlap and credit checks.

All take the journeys table (see :func:`clickpath.operators.journeys.build_journeys`).
Per-conversion facts are read from the row at position 1, which every journey
has exactly once, instead of de-duplicating journey rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.time import week_start
from clickpath.operators.reporting import named_campaigns

VALUE_TOTAL = "decimal(20,2)"
PATH_SEPARATOR = " > "
NO_CAMPAIGN = "(none)"


def _openers(journeys: DataFrame) -> DataFrame:
    """One row per conversion: its first touchpoint."""
    return journeys.filter(F.col("touchpoint_position") == 1)


def journey_length_distribution(journeys: DataFrame) -> DataFrame:
    """Converting journeys and their value by number of touchpoints."""
    return (
        _openers(journeys)
        .groupBy(F.col("total_touchpoints").alias("touchpoints"))
        .agg(
            F.count(F.lit(1)).alias("conversions"),
            F.sum("conversion_value").cast(VALUE_TOTAL).alias("conversion_value_total"),
        )
    )


def time_to_conversion_distribution(journeys: DataFrame) -> DataFrame:
    """Journeys by whole days from the first touchpoint to the conversion."""
    return (
        _openers(journeys)
        .groupBy(F.floor("days_before_conversion").cast("long").alias("days"))
        .agg(
            F.count(F.lit(1)).alias("conversions"),
            F.sum("conversion_value").cast(VALUE_TOTAL).alias("conversion_value_total"),
        )
    )


def conversion_paths(journeys: DataFrame) -> DataFrame:
    """One row per conversion with its ordered campaign path.

    NULL campaigns show as ``(none)``; other text is kept as it is.  The path
    is built from (position, label) pairs sorted per conversion, so row order
    after the shuffle does not matter.
    """
    label = F.coalesce(F.col("touchpoint_campaign"), F.lit(NO_CAMPAIGN))
    steps = F.array_sort(F.collect_list(F.struct(F.col("touchpoint_position").alias("p"), label.alias("c"))))
    return journeys.groupBy("conversion_id").agg(
        F.array_join(F.transform(steps, lambda s: s["c"]), PATH_SEPARATOR).alias("path"),
        F.first("conversion_value").alias("conversion_value"),
    )


def top_conversion_paths(journeys: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most frequent campaign paths, by conversions then path."""
    per_path = conversion_paths(journeys).groupBy("path").agg(
        F.count(F.lit(1)).alias("conversions"),
        F.sum("conversion_value").cast(VALUE_TOTAL).alias("conversion_value_total"),
    )
    ranked = per_path.orderBy(F.desc("conversions"), F.asc("path")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("conversions"), F.asc("path"))).cast("long")
    return ranked.select(rank.alias("path_rank"), "path", "conversions", "conversion_value_total")


def assisted_conversions(journeys: DataFrame) -> DataFrame:
    """Per campaign: conversions it closed as last touch, and conversions it
    touched earlier without closing them."""
    per_conversion = (
        named_campaigns(journeys)
        .groupBy("conversion_id", F.col("touchpoint_campaign").alias("campaign_name"))
        .agg(
            F.max(F.col("touchpoint_position") == F.col("total_touchpoints")).alias("_last"),
            F.max(F.col("touchpoint_position") < F.col("total_touchpoints")).alias("_earlier"),
        )
    )
    return per_conversion.groupBy("campaign_name").agg(
        F.count_if("_last").alias("last_touch_conversions"),
        F.count_if(F.col("_earlier") & ~F.col("_last")).alias("assisted_conversions"),
    )


def first_last_touch_matrix(journeys: DataFrame) -> DataFrame:
    """Conversions by opening and closing campaign (NULL and empty kept)."""
    ends = journeys.groupBy("conversion_id").agg(
        F.min_by("touchpoint_campaign", "touchpoint_position").alias("first_campaign"),
        F.max_by("touchpoint_campaign", "touchpoint_position").alias("last_campaign"),
        F.first("conversion_value").alias("conversion_value"),
    )
    return ends.groupBy("first_campaign", "last_campaign").agg(
        F.count(F.lit(1)).alias("conversions"),
        F.sum("conversion_value").cast(VALUE_TOTAL).alias("conversion_value_total"),
    )


def campaign_pair_overlap(journeys: DataFrame) -> DataFrame:
    """Conversions whose journeys touch both campaigns of a pair.

    Conversions are first counted per distinct campaign set, and pairs are
    expanded once per distinct set with its count, so the pair expansion
    grows with the number of distinct sets, not with conversions.
    """
    sets = (
        named_campaigns(journeys)
        .groupBy("conversion_id")
        .agg(F.array_sort(F.collect_set("touchpoint_campaign")).alias("campaigns"))
        .groupBy("campaigns")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = F.flatten(
        F.transform(
            "campaigns",
            lambda a, i: F.transform(
                F.slice("campaigns", i + 2, F.greatest(F.size("campaigns") - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("campaign_a"), b.alias("campaign_b")),
            ),
        )
    )
    return (
        sets.select(F.explode(pairs).alias("pair"), "n")
        .groupBy("pair.campaign_a", "pair.campaign_b")
        .agg(F.sum("n").cast("long").alias("conversions"))
    )


def attribution_reconciliation(journeys: DataFrame) -> DataFrame:
    """Per model, the credit handed out beside the converted value."""
    opener = F.col("touchpoint_position") == 1
    totals = journeys.agg(
        F.sum(F.col("first_touch_value").cast("double")).alias("first_touch"),
        F.sum(F.col("last_touch_value").cast("double")).alias("last_touch"),
        F.sum("linear_attribution_value").alias("linear"),
        F.sum("time_decay_value").alias("time_decay"),
        F.sum("position_based_value").alias("position_based"),
        F.sum(F.when(opener, F.col("conversion_value").cast("double"))).alias("_value"),
    )
    models = ["first_touch", "last_touch", "linear", "time_decay", "position_based"]
    rows = F.explode(
        F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("credited")) for m in models])
    )
    return totals.select(rows.alias("r"), "_value").select(
        "r.model",
        F.coalesce(F.col("r.credited"), F.lit(0.0)).alias("credited"),
        F.coalesce(F.col("_value"), F.lit(0.0)).alias("conversion_value_total"),
    )


def product_linear_revenue(journeys: DataFrame, conversions: DataFrame) -> DataFrame:
    """Linear credit per (product, campaign): each touchpoint's linear credit
    split equally over its order's product entries (NULL entries dropped,
    repeated SKUs taking one share each).

    ``conversions`` must hold one row per conversion_id.
    """
    products = conversions.select(
        "conversion_id", F.filter("product_ids", lambda x: x.isNotNull()).alias("_items")
    ).filter(F.size("_items") > 0)
    rows = named_campaigns(journeys).select("conversion_id", "touchpoint_campaign", "linear_attribution_value")
    return (
        rows.join(products, "conversion_id")
        .select(
            F.explode("_items").alias("product_id"),
            F.col("touchpoint_campaign").alias("campaign_name"),
            (F.col("linear_attribution_value") / F.size("_items")).alias("_share"),
        )
        .groupBy("product_id", "campaign_name")
        .agg(F.sum("_share").alias("linear_revenue"))
    )


def weekly_campaign_revenue(journeys: DataFrame) -> DataFrame:
    """Per conversion week and campaign: conversions and linear and
    time-decay revenue."""
    return (
        named_campaigns(journeys)
        .groupBy(week_start("conversion_timestamp").alias("week_start"),
                 F.col("touchpoint_campaign").alias("campaign_name"))
        .agg(
            F.countDistinct("conversion_id").alias("conversions"),
            F.sum("linear_attribution_value").alias("linear_revenue"),
            F.sum("time_decay_value").alias("time_decay_revenue"),
        )
    )


def channel_performance(journeys: DataFrame) -> DataFrame:
    """Per traffic source and medium: conversions reached, touchpoints, spend
    at touchpoints, linear and time-decay revenue and linear ROI."""
    spend = F.col("ad_spend")
    return (
        journeys.groupBy(F.col("touchpoint_source").alias("source"), F.col("touchpoint_medium").alias("medium"))
        .agg(
            F.countDistinct("conversion_id").alias("conversions"),
            F.count(F.lit(1)).alias("touchpoints"),
            F.sum(F.col("ad_cost_at_touchpoint").cast("double")).alias("ad_spend"),
            F.sum("linear_attribution_value").alias("linear_revenue"),
            F.sum("time_decay_value").alias("time_decay_revenue"),
        )
        .withColumn("roi_pct_linear",
                    F.when(spend > 0, (F.col("linear_revenue") - spend) / spend * 100))
    )


def days_to_conversion_quantiles(journeys: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th-percentile days from touchpoint to conversion per
    campaign, with rank error about ``1/accuracy`` of the group size."""
    return (
        named_campaigns(journeys)
        .groupBy(F.col("touchpoint_campaign").alias("campaign_name"))
        .agg(
            F.count(F.lit(1)).alias("touchpoints"),
            F.percentile_approx("days_before_conversion", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select("campaign_name", "touchpoints", F.col("_q")[0].alias("p50_days"), F.col("_q")[1].alias("p90_days"))
    )
