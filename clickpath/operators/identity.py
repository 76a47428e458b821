"""Cookie-to-user links and the persons they form.

A link is a (cookie, user id) pair seen on one event or conversion.  Persons
are the connected components of the graph whose nodes are cookies and user
ids and whose edges are links.  Nodes order user ids before cookies, so a
person is named by its smallest user id, or by its smallest cookie if it has
no user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.operators.components import connected_components

USER = "user"
COOKIE = "anonymous"


def link_rows(events: DataFrame, conversions: DataFrame) -> DataFrame:
    """(anonymous_id, user_id, event_id, conversion_id, ts) for every row with
    both ids; ``events`` may combine several event tables."""
    both = F.col("anonymous_id").isNotNull() & F.col("user_id").isNotNull()
    e = events.filter(both).select(
        "anonymous_id", "user_id", "event_id", F.lit(None).cast("string").alias("conversion_id"),
        F.col("event_timestamp").alias("ts"),
    )
    c = conversions.filter(both).select(
        "anonymous_id", "user_id", F.lit(None).cast("string").alias("event_id"), "conversion_id",
        F.col("conversion_timestamp").alias("ts"),
    )
    return e.unionByName(c)


def identity_link_pairs(events: DataFrame, conversions: DataFrame) -> DataFrame:
    """One row per link with the distinct events and conversions carrying it
    and the first time it was seen."""
    return link_rows(events, conversions).groupBy("anonymous_id", "user_id").agg(
        F.countDistinct("event_id").alias("events"),
        F.countDistinct("conversion_id").alias("conversions"),
        F.min("ts").alias("first_seen"),
    )


def _node(kind: str, col: str):
    # (rank, id): user ids (rank 0) order before cookies (rank 1).
    return F.struct(F.lit(0 if kind == USER else 1).alias("rank"), F.col(col).alias("id"))


def identity_stitching(events: DataFrame, conversions: DataFrame) -> DataFrame:
    """One row per linked cookie or user id with its person key and the size
    of its component."""
    links = link_rows(events, conversions).select("anonymous_id", "user_id").distinct()
    edges = links.select(_node(COOKIE, "anonymous_id").alias("src"), _node(USER, "user_id").alias("dst"))
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.when(F.col("node.rank") == 0, USER).otherwise(COOKIE).alias("id_type"),
        F.col("node.id").alias("id"),
        F.col("label.id").alias("person_id"),
        "component_size",
    )
