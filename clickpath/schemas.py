"""Landing-table schemas for the three raw marketing feeds.

Column order matters: feeds are loaded by position.  Each column carries the
declared maximum length of the landing table (``None`` for unbounded text),
whether it may be NULL and the default used when a source omits the column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    max_length: int | None = None
    not_null: bool = False
    default: str | None = None  # "now" or "false"; None means NULL


_S = T.StringType()
_TS = T.TimestampNTZType()

# Landing columns of the tracked-event table, in load order, with the declared
# VARCHAR lengths.
WEB_EVENTS = (
    Column("event_id", _S, 50, not_null=True),
    Column("anonymous_id", _S, 50),
    Column("user_id", _S, 50),
    Column("session_id", _S, 50),
    Column("event_timestamp", _TS, not_null=True),
    Column("event_type", _S, 50),
    Column("page_url", _S),
    Column("page_title", _S, 200),
    Column("referrer_url", _S),
    Column("utm_source", _S, 100),
    Column("utm_medium", _S, 100),
    Column("utm_campaign", _S, 100),
    Column("utm_term", _S, 200),
    Column("utm_content", _S, 200),
    Column("device_type", _S, 20),
    Column("browser", _S, 50),
    Column("operating_system", _S, 50),
    Column("geo_country", _S, 50),
    Column("geo_city", _S, 100),
    Column("ip_address", _S, 45),
    Column("user_agent", _S),
    Column("loaded_at", _TS, default="now"),
)

# Landing columns of the ad impression table, in load order.
AD_IMPRESSIONS = (
    Column("impression_id", _S, 50, not_null=True),
    Column("anonymous_id", _S, 50),
    Column("campaign_id", _S, 50, not_null=True),
    Column("ad_group_id", _S, 50),
    Column("ad_id", _S, 50),
    Column("impression_timestamp", _TS, not_null=True),
    Column("ad_platform", _S, 30),
    Column("ad_format", _S, 30),
    Column("placement", _S, 100),
    Column("impression_cost", T.DecimalType(10, 4)),
    Column("was_clicked", T.BooleanType(), default="false"),
    Column("click_timestamp", _TS),
    Column("device_type", _S, 20),
    Column("geo_country", _S, 50),
    Column("loaded_at", _TS, default="now"),
)

# Landing columns of the conversion table, in load order.
CONVERSIONS = (
    Column("conversion_id", _S, 50, not_null=True),
    Column("user_id", _S, 50),
    Column("anonymous_id", _S, 50),
    Column("conversion_timestamp", _TS, not_null=True),
    Column("conversion_type", _S, 50),
    Column("conversion_value", T.DecimalType(10, 2)),
    Column("order_id", _S, 50),
    Column("product_ids", T.ArrayType(_S)),
    Column("source_session_id", _S, 50),
    Column("loaded_at", _TS, default="now"),
)

LANDING = {
    "web_events": WEB_EVENTS,
    "ad_impressions": AD_IMPRESSIONS,
    "conversions": CONVERSIONS,
}

# Natural key and event-time column of each landing table.
KEYS = {"web_events": "event_id", "ad_impressions": "impression_id", "conversions": "conversion_id"}
TIME_COLUMNS = {
    "web_events": "event_timestamp",
    "ad_impressions": "impression_timestamp",
    "conversions": "conversion_timestamp",
}


def struct_type(table: str) -> T.StructType:
    """The Spark schema of a landing table."""
    return T.StructType([T.StructField(c.name, c.dtype, True) for c in LANDING[table]])


def column_names(table: str) -> list[str]:
    return [c.name for c in LANDING[table]]


SESSIONS = T.StructType(
    [
        T.StructField("session_id", _S),
        T.StructField("visitor_id", _S),
        T.StructField("user_id", _S),
        T.StructField("session_number", T.LongType()),
        T.StructField("session_start", _TS),
        T.StructField("session_end", _TS),
        T.StructField("session_duration_seconds", T.DoubleType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("unique_pages_viewed", T.LongType()),
        T.StructField("first_touch_source", _S),
        T.StructField("first_touch_medium", _S),
        T.StructField("first_touch_campaign", _S),
        T.StructField("landing_page_referrer", _S),
        T.StructField("last_touch_source", _S),
        T.StructField("last_touch_medium", _S),
        T.StructField("last_touch_campaign", _S),
        T.StructField("device_type", _S),
        T.StructField("geo_country", _S),
        T.StructField("engagement_level", _S),
    ]
)

SESSION_COLUMNS = [f.name for f in SESSIONS.fields]

JOURNEY_COLUMNS = [
    "conversion_id",
    "conversion_timestamp",
    "conversion_value",
    "session_id",
    "session_start",
    "touchpoint_source",
    "touchpoint_medium",
    "touchpoint_campaign",
    "device_type",
    "engagement_level",
    "touchpoint_position",
    "total_touchpoints",
    "days_before_conversion",
    "ad_impressions_count",
    "ad_cost_at_touchpoint",
    "first_touch_value",
    "last_touch_value",
    "linear_attribution_value",
    "time_decay_value",
    "position_based_value",
    "touchpoint_role",
]

JOURNEYS = T.StructType(
    [
        T.StructField("conversion_id", _S),
        T.StructField("conversion_timestamp", _TS),
        T.StructField("conversion_value", T.DecimalType(10, 2)),
        T.StructField("session_id", _S),
        T.StructField("session_start", _TS),
        T.StructField("touchpoint_source", _S),
        T.StructField("touchpoint_medium", _S),
        T.StructField("touchpoint_campaign", _S),
        T.StructField("device_type", _S),
        T.StructField("engagement_level", _S),
        T.StructField("touchpoint_position", T.LongType()),
        T.StructField("total_touchpoints", T.LongType()),
        T.StructField("days_before_conversion", T.DoubleType()),
        T.StructField("ad_impressions_count", T.LongType()),
        T.StructField("ad_cost_at_touchpoint", T.DecimalType(20, 4)),
        T.StructField("first_touch_value", T.DecimalType(10, 2)),
        T.StructField("last_touch_value", T.DecimalType(10, 2)),
        T.StructField("linear_attribution_value", T.DoubleType()),
        T.StructField("time_decay_value", T.DoubleType()),
        T.StructField("position_based_value", T.DoubleType()),
        T.StructField("touchpoint_role", _S),
    ]
)
