"""What single ads and ad platforms return: credit to the last ad before a
conversion, and the response of daily revenue to spend."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.operators.journeys import LOOKBACK_DAYS
from clickpath.session import checkpoint_root

AD = ["campaign_id", "ad_group_id", "ad_id"]

#: Share of an ad's effect left after each further day, and the days it lasts.
CARRY_OVER = 0.5
CARRY_DAYS = 14


def last_ads(impressions: DataFrame, conversions: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The ad that earns each conversion: (conversion_id, conversion_value, ``_ad``).

    It is the last ad that the conversion's cookie clicked in the ``lookback_days`` before, or
    else the last it saw.  Whole days inside the span are compared by the best ad of each cookie
    and day, so a cookie with very many impressions adds one row a day; only the first and the
    last day of the span look at single impressions.
    """
    # Structs compare field by field: clicked ads first, then later ones, then greater ids.
    ad = F.struct(F.coalesce("was_clicked", F.lit(False)).alias("clicked"), "impression_timestamp", "impression_id", *AD)
    shown = impressions.filter("anonymous_id is not null and impression_timestamp is not null").select(
        "anonymous_id", F.to_date("impression_timestamp").alias("_day"), ad.alias("_ad"))
    best_of_day = shown.groupBy("anonymous_id", "_day").agg(F.max("_ad").alias("_ad"))
    last_day = F.to_date("conversion_timestamp")
    first_day = F.date_sub(last_day, lookback_days)
    wanted = conversions.filter("anonymous_id is not null and conversion_timestamp is not null").select(
        "anonymous_id", "conversion_id", "conversion_value", "conversion_timestamp")
    # A span of a day or less has no whole day inside.
    whole_days = F.when(F.lit(lookback_days > 1), F.sequence(F.date_add(first_day, 1), F.date_sub(last_day, 1)))
    inside = wanted.withColumn("_day", F.explode(whole_days))
    edges = wanted.withColumn("_day", F.explode(F.array(first_day, last_day)))
    seen = F.col("_ad.impression_timestamp")
    earliest = F.col("conversion_timestamp") - F.make_dt_interval(F.lit(lookback_days))
    # A conversion becomes a row for each day, which Spark's size estimate leaves out: it would broadcast them.
    candidates = inside.hint("merge").join(best_of_day, ["anonymous_id", "_day"]).unionByName(
        edges.hint("merge").join(shown, ["anonymous_id", "_day"]).filter(seen.between(earliest, F.col("conversion_timestamp"))))
    return candidates.groupBy("conversion_id", "conversion_value").agg(F.max("_ad").alias("_ad"))


def ad_creative_return(impressions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Impressions, clicks, spend, earned conversions and revenue per ad.

    ``impressions`` and ``conversions`` must hold one row per key.  Each conversion is earned at
    most once (see :func:`last_ads`).  Ads without a campaign, group or id form groups of their own.
    """
    none, cost, value = F.lit(0).cast("long"), F.lit(None).cast("decimal(20,4)"), F.lit(None).cast("decimal(20,2)")
    shown = impressions.groupBy(*AD).agg(
        F.count(F.lit(1)).alias("impressions"), F.count_if("was_clicked").alias("clicks"),
        F.sum("impression_cost").alias("spend"),
    ).select("*", none.alias("click_conversions"), none.alias("view_conversions"), value.alias("revenue"))
    earned = last_ads(impressions, conversions).select(*[F.col(f"_ad.{c}").alias(c) for c in AD],
                                                       F.col("_ad.clicked").alias("_clicked"), "conversion_value")
    earned = earned.groupBy(*AD).agg(
        F.count_if("_clicked").alias("click_conversions"), F.count_if(~F.col("_clicked")).alias("view_conversions"),
        F.sum("conversion_value").alias("revenue"),
    ).select("*", none.alias("impressions"), none.alias("clicks"), cost.alias("spend"))
    # Grouping once more matches missing ids with each other, as a join would not.
    ads = shown.unionByName(earned).groupBy(*AD).agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        F.sum("spend").cast("decimal(20,4)").alias("spend"),
        F.sum("click_conversions").alias("click_conversions"), F.sum("view_conversions").alias("view_conversions"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
    return ads.withColumn("roas", F.when(F.col("spend") > 0, F.col("revenue").cast("double") / F.col("spend").cast("double")))


def _felt_spend(spend: DataFrame, carry_over: float, carry_days: int) -> DataFrame:
    """Spend as it is felt per platform and day: today's, and what is left of earlier days'."""
    later = spend.withColumn("_later", F.explode(F.sequence(F.lit(0), F.lit(carry_days - 1))))
    return later.groupBy("ad_platform", F.expr("date_add(day, _later)").alias("day")).agg(
        F.sum(F.col("spend") * F.pow(F.lit(carry_over), "_later")).alias("felt"))


def marketing_mix_model(impressions: DataFrame, conversions: DataFrame, carry_over: float = CARRY_OVER,
                        carry_days: int = CARRY_DAYS, regularization: float = 0.01) -> DataFrame:
    """How daily conversion value responds to ad spend, per platform.

    A ridge regression explains each day's value by the logarithm of every platform's spend,
    carried over to later days, beside the weekday and a trend.  Days run from the first to the
    last impression; days without conversions count as zero value.  ``marginal_return`` is the
    value that one more unit of daily spend brings at the platform's mean level; where it is
    highest, more budget helps most.  It shows association, not proof of cause.

    Impressions and conversions must hold one row per key.  Spelling of a platform's name doesn't
    matter; impressions without one count as ``(none)``.  The model has one coefficient per
    platform, so their names are the only values read back.  Without days to learn from the
    result is empty.
    """
    spark = impressions.sparkSession
    checkpoint_root(spark)
    spend = impressions.filter("impression_timestamp is not null").groupBy(
        F.coalesce(F.lower(F.trim("ad_platform")), F.lit("(none)")).alias("ad_platform"),
        F.to_date("impression_timestamp").alias("day"),
    ).agg(F.coalesce(F.sum("impression_cost").cast("double"), F.lit(0.0)).alias("spend")).checkpoint()
    platforms = [r[0] for r in spend.select("ad_platform").distinct().orderBy("ad_platform").collect()]
    result = "ad_platform string, total_spend double, coefficient double, marginal_return double, r2 double, days long"
    if not platforms:
        return spark.createDataFrame([], result)
    value = conversions.filter("conversion_timestamp is not null").groupBy(
        F.to_date("conversion_timestamp").alias("day")).agg(F.sum("conversion_value").cast("double").alias("value"))
    calendar = spend.agg(F.min("day").alias("_first"), F.max("day").alias("_last")).select(
        "_first", F.explode(F.sequence("_first", "_last")).alias("day"))
    felt = _felt_spend(spend, carry_over, carry_days).groupBy("day").pivot("ad_platform", platforms).agg(F.sum("felt"))
    felt = felt.toDF("day", *[f"felt_{i}" for i in range(len(platforms))])
    week = 2 * 3.141592653589793 * F.dayofweek("day") / 7
    days = calendar.join(felt, "day", "left").join(value, "day", "left").fillna(0.0).select(
        "value", F.datediff("day", "_first").cast("double").alias("trend"), F.sin(week).alias("week_sin"),
        F.cos(week).alias("week_cos"), *[F.log1p(f"felt_{i}").alias(f"felt_{i}") for i in range(len(platforms))],
    )
    features = [f"felt_{i}" for i in range(len(platforms))] + ["trend", "week_sin", "week_cos"]
    rows = VectorAssembler(inputCols=features, outputCol="features").transform(days).checkpoint()
    fitted = LinearRegression(labelCol="value", regParam=regularization, solver="normal").fit(rows)
    effects = spark.createDataFrame(list(zip(platforms, map(float, fitted.coefficients))),
                                    "ad_platform string, coefficient double")
    n_days = fitted.summary.numInstances
    lasting = sum(carry_over**k for k in range(carry_days))
    return spend.groupBy("ad_platform").agg(F.sum("spend").alias("total_spend")).join(effects, "ad_platform").select(
        "ad_platform", "total_spend", "coefficient",
        # One more unit a day raises the felt level by ``lasting``.
        (F.col("coefficient") * lasting / (1 + lasting * F.col("total_spend") / n_days)).alias("marginal_return"),
        F.lit(float(fitted.summary.r2)).alias("r2"), F.lit(n_days).cast("long").alias("days"),
    )
