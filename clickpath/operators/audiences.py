"""Lists of people to address with ads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions.identity import visitor_id
from clickpath.operators.identity import COOKIE, USER

CART_INPUTS = ("event_id", "anonymous_id", "user_id", "event_timestamp", "event_type", "loaded_at")


def with_person(rows: DataFrame, persons: DataFrame) -> DataFrame:
    """``rows`` with the person of their user id, or else of their cookie; rows with neither are left out.

    ``persons`` comes from identity stitching.  An id without links is a person of its own.
    A linked person always has a user id, which names it.
    """
    own = F.when(F.col("user_id").isNotNull(), USER).otherwise(COOKIE)
    linked = persons.select("id_type", F.col("id").alias("_id"), F.col("person_id").alias("_person"))
    return rows.withColumns({"id_type": own, "_id": visitor_id()}).filter(F.col("_id").isNotNull()) \
        .join(linked, ["id_type", "_id"], "left").withColumns({
            "id_type": F.when(F.col("_person").isNotNull(), USER).otherwise(F.col("id_type")),
            "person_id": F.coalesce("_person", "_id")}).drop("_id", "_person")


def abandoned_carts(events: DataFrame, conversions: DataFrame, persons: DataFrame) -> DataFrame:
    """People who put something into a cart after their last purchase, with all their cookies."""
    person = ["id_type", "person_id"]
    carts = with_person(events.filter(F.lower("event_type") == "add_to_cart"), persons)
    bought = with_person(conversions.filter(F.lower("conversion_type") == "purchase"), persons) \
        .groupBy(*person).agg(F.max("conversion_timestamp").alias("_bought"))
    cookies = persons.filter(F.col("id_type") == COOKIE).groupBy(F.lit(USER).alias("id_type"), "person_id") \
        .agg(F.sort_array(F.collect_set("id")).alias("_cookies"))
    alone = F.when(F.col("id_type") == COOKIE, F.array("person_id")).otherwise(F.array().cast("array<string>"))
    return carts.join(bought, person, "left") \
        .filter(F.col("_bought").isNull() | (F.col("event_timestamp") > F.col("_bought"))) \
        .groupBy(*person).agg(F.max("event_timestamp").alias("last_cart_at"), F.count(F.lit(1)).alias("cart_events")) \
        .join(cookies, person, "left") \
        .select(*person, "last_cart_at", "cart_events", F.coalesce("_cookies", alone).alias("anonymous_ids"))
