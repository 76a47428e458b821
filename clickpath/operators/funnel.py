"""How far visitors get on the way to a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions.identity import visitor_id

FUNNEL_INPUTS = ("event_id", "anonymous_id", "user_id", "event_timestamp", "event_type", "utm_campaign", "loaded_at")


def checkout_funnel_by_campaign(events: DataFrame, conversions: DataFrame) -> DataFrame:
    """Visitors per campaign that first brought them, and how many reached the cart, then the
    checkout, then a purchase.

    ``events`` and ``conversions`` must hold one row per key, with a time.  A stage counts only at
    or after the one before it, in whichever session.  Every step is an aggregate per visitor that
    combines before its shuffle, so a visitor with very many events never fills one task.
    """
    kind = F.lower("event_type")
    seen = events.withColumn("visitor_id", visitor_id()).filter("visitor_id is not null")
    # A visitor's first session opens with the visitor's first event.
    visitors = seen.groupBy("visitor_id").agg(
        F.min_by(F.struct("utm_campaign"), F.struct("event_timestamp", "event_id"))["utm_campaign"].alias("campaign_name"),
        F.min(F.when(kind == "add_to_cart", F.col("event_timestamp"))).alias("_cart"),
    )
    carts = visitors.filter("_cart is not null").select("visitor_id", "_cart")
    checkouts = (
        seen.filter(kind == "checkout_start").select("visitor_id", "event_timestamp")
        .join(carts, "visitor_id").filter("event_timestamp >= _cart")
        .groupBy("visitor_id").agg(F.min("event_timestamp").alias("_checkout"))
    )
    purchases = (
        conversions.filter(F.lower("conversion_type") == "purchase").withColumn("visitor_id", visitor_id())
        .groupBy("visitor_id").agg(F.max("conversion_timestamp").alias("_purchase"))
    )
    reached = visitors.join(checkouts, "visitor_id", "left").join(purchases, "visitor_id", "left")
    return reached.groupBy("campaign_name").agg(
        F.count(F.lit(1)).alias("visitors"), F.count("_cart").alias("cart_visitors"),
        F.count("_checkout").alias("checkout_visitors"),
        F.count_if(F.col("_purchase") >= F.col("_checkout")).alias("purchase_visitors"),
    )
