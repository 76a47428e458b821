"""Linking conversions to the sessions that led to them, and crediting them.

A touchpoint is a session of the converting identity that started in the
``lookback_days`` up to the conversion.  A conversion matches a session when
its user id equals the session's user id, or its cookie id equals the
session's visitor id.  The disjunction is planned as one equi-join on a
(kind, id) key that each side carries once per id it has, with the cookie
match dropped where the user ids match too: Spark would otherwise fall back
to a nested-loop join.

Scale: the equi-join also keys on a time bucket.  Sessions carry the bucket
of their start; each conversion is repeated once per bucket its look-back
window overlaps.  A hot identity (one cookie with a third of all sessions) is
so spread over many join partitions, and the look-back band is checked as a
residual on rows that can match.  Spark's size estimate leaves the repeats
out, so these are always merge joins: conversions that look small would be
broadcast, and then fill the memory of every machine.  The same trick spreads impressions over
the day buckets a session spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.keys import latest_per_key, once_per_key
from clickpath.functions.time import MICROS_PER_DAY, MICROS_PER_MINUTE, days_between, epoch_micros
from clickpath.schemas import JOURNEY_COLUMNS
from clickpath.session import checkpoint_root

LOOKBACK_DAYS = 90
GRACE_MINUTES = 5
DECAY_RATE = 0.1
# Position-based (U-shaped) weights: first, middle (shared), last.
POSITION_WEIGHTS = (0.4, 0.2, 0.4)
LOOKBACK_BUCKET_DAYS = 7

COST = "decimal(20,4)"


CONVERSION_INPUTS = ("conversion_id", "user_id", "anonymous_id", "conversion_timestamp", "conversion_value",
                     "loaded_at")
IMPRESSION_INPUTS = ("impression_id", "anonymous_id", "impression_timestamp", "impression_cost")


def clean_conversions(conversions: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per conversion_id (latest ``loaded_at``, NULL oldest), rows
    without a timestamp dropped.  ``columns`` limits the columns kept (it
    must include the key, timestamp and ``loaded_at``)."""
    if columns is not None:
        conversions = conversions.select(*columns)
    return latest_per_key(conversions, "conversion_id").filter(F.col("conversion_timestamp").isNotNull())


def clean_impressions(impressions: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per impression_id; repeated ids are exact copies, so
    ``columns`` may prune the others before de-duplicating."""
    if columns is not None:
        impressions = impressions.select(*columns)
    return once_per_key(impressions, "impression_id")


def _day(ts) -> F.Column:
    return F.floor(epoch_micros(ts) / F.lit(MICROS_PER_DAY))


def session_ad_cost(sessions: DataFrame, impressions: DataFrame) -> DataFrame:
    """Impressions shown to each session's visitor during the session.

    One row per session with a visitor: ``ad_impressions_count`` counts
    impressions whose ``anonymous_id`` equals ``visitor_id`` and whose time lies
    in ``[session_start, session_end]``; ``ad_cost`` sums their cost (NULL when
    none has a cost).  ``impressions`` must hold one row per impression.
    """
    spans = sessions.filter(F.col("visitor_id").isNotNull()).select(
        "session_id",
        "visitor_id",
        "session_start",
        "session_end",
        F.explode(F.sequence(_day("session_start"), _day("session_end"))).alias("_day"),
    )
    shown = impressions.filter(
        F.col("anonymous_id").isNotNull() & F.col("impression_timestamp").isNotNull()
    ).select(
        F.col("anonymous_id").alias("_anon"),
        F.col("impression_timestamp").alias("_its"),
        F.col("impression_id").alias("_iid"),
        F.col("impression_cost").alias("_cost"),
        _day("impression_timestamp").alias("_iday"),
    )
    cond = (
        (spans["visitor_id"] == shown["_anon"])
        & (spans["_day"] == shown["_iday"])
        & shown["_its"].between(spans["session_start"], spans["session_end"])
    )
    return (
        spans.join(shown, cond, "left")
        .groupBy("session_id", "visitor_id")
        .agg(F.count("_iid").alias("ad_impressions_count"), F.sum("_cost").cast(COST).alias("ad_cost"))
    )


def touchpoints(conversions: DataFrame, sessions: DataFrame, lookback_days: int = LOOKBACK_DAYS,
                bucket_days: int = LOOKBACK_BUCKET_DAYS) -> DataFrame:
    """Every (conversion, session) pair of the same identity whose session
    started in ``[t - lookback_days, t]``; a pair matching on both ids appears
    once.  Conversions without any touchpoint are absent.

    ``conversions`` needs ``conversion_id``, ``user_id``, ``anonymous_id`` and
    ``conversion_timestamp``; all other columns of both sides are kept.

    The disjunction "same user id or conversion cookie = session visitor" is
    one equi-join: each side carries up to two keys, ``("u", user id)`` and
    ``("c", cookie / visitor)``, so sessions shuffle once.  A cookie match is
    kept only when the user ids do not also match, so no pair is repeated.
    """
    span_us = lookback_days * MICROS_PER_DAY
    bucket_us = bucket_days * MICROS_PER_DAY
    c_us = epoch_micros("conversion_timestamp")

    def keyed(df: DataFrame, user: str, cookie: str) -> DataFrame:
        keys = F.array(F.struct(F.lit("u").alias("k"), F.col(user).alias("id")),
                       F.struct(F.lit("c").alias("k"), F.col(cookie).alias("id")))
        return df.withColumn("_key", F.explode(F.filter(keys, lambda x: x["id"].isNotNull())))

    conv = keyed(conversions, "user_id", "anonymous_id").withColumn(
        "_bucket",
        F.explode(F.sequence(F.floor((c_us - F.lit(span_us)) / F.lit(bucket_us)), F.floor(c_us / F.lit(bucket_us)))),
    ).withColumnRenamed("user_id", "_c_user").withColumnRenamed("anonymous_id", "_c_anon")
    sess = keyed(sessions, "user_id", "visitor_id").withColumn(
        "_bucket", F.floor(epoch_micros("session_start") / F.lit(bucket_us))
    )
    # Compare the band in whole microseconds to keep the boundary exact.
    in_band = (sess["session_start"] <= conv["conversion_timestamp"]) & (
        (epoch_micros(conv["conversion_timestamp"]) - epoch_micros(sess["session_start"])) <= span_us
    )
    once = (conv["_key.k"] == "u") | ~F.coalesce(conv["_c_user"] == sess["user_id"], F.lit(False))
    pairs = conv.hint("merge").join(
        sess, (conv["_key"] == sess["_key"]) & (conv["_bucket"] == sess["_bucket"]) & in_band & once
    )
    return (
        pairs.drop("_key", "_bucket")
        .withColumnRenamed("_c_user", "conversion_user_id")
        .withColumnRenamed("_c_anon", "conversion_anonymous_id")
    )


def _ranked(staged: DataFrame) -> DataFrame:
    journey = Window.partitionBy("conversion_id")
    return staged.withColumns({
        "touchpoint_position": F.row_number().over(journey.orderBy("session_start", "session_id")).cast("long"),
        "total_touchpoints": F.count(F.lit(1)).over(journey).cast("long"),
        "_wsum": F.sum("_w").over(journey),
    })


def _ranked_by_day(staged: DataFrame) -> DataFrame:
    in_day = Window.partitionBy("conversion_id", "_day").orderBy("session_start", "session_id")
    per_conversion = Window.partitionBy("conversion_id")
    staged = staged.withColumn("_day", _day("session_start")).withColumn("_local", F.row_number().over(in_day))
    days = (
        staged.groupBy("conversion_id", "_day")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("_w").alias("_wday"))
        .withColumn("_offset", F.sum("_n").over(per_conversion.orderBy("_day")) - F.col("_n"))
        .withColumn("total_touchpoints", F.sum("_n").over(per_conversion).cast("long"))
        .withColumn("_wsum", F.sum("_wday").over(per_conversion))
        .select("conversion_id", "_day", "_offset", "total_touchpoints", "_wsum")
    )
    return staged.join(days, ["conversion_id", "_day"]).withColumn(
        "touchpoint_position", (F.col("_offset") + F.col("_local")).cast("long")
    ).drop("_day", "_local", "_offset")


def credit(touches: DataFrame, decay_rate: float = DECAY_RATE, weights=POSITION_WEIGHTS,
           by_day: bool = False) -> DataFrame:
    """Positions, journey length, recency and the five attribution models.

    Needs ``conversion_id``, ``conversion_timestamp``, ``conversion_value``,
    ``session_id`` and ``session_start``.  ``touchpoint_position`` ranks by
    (``session_start``, ``session_id``).  Credit on a NULL value is NULL, except
    the zeros first and last touch give to rows they do not credit.  With two
    touchpoints, position-based gives each ``weights[0]`` / ``weights[2]`` and
    the middle share goes to nobody.

    A conversion has at most two ids, and sessions of one id start over 30
    minutes apart, so a journey is small enough to rank in one window.  Where
    a conversion may reach the sessions of very many ids, ``by_day`` ranks
    within (conversion, day of session start) instead, and a small per-day
    summary gives each day's offset and the totals.  It reads the touchpoints
    twice, so they should be stored first.
    """
    v = F.col("conversion_value")
    vd = v.cast("double")
    p = F.col("touchpoint_position")
    n = F.col("total_touchpoints")
    zero = F.lit(0).cast("decimal(10,2)")
    first_w, middle_w, last_w = weights
    days_before = days_between("session_start", "conversion_timestamp")
    staged = touches.withColumns({
        "days_before_conversion": days_before,
        "_w": F.exp(F.lit(-decay_rate) * days_before),
    })
    ranked = _ranked_by_day(staged) if by_day else _ranked(staged)
    return ranked.withColumns({
        "first_touch_value": F.when(p == 1, v).otherwise(zero),
        "last_touch_value": F.when(p == n, v).otherwise(zero),
        "linear_attribution_value": vd / n,
        "time_decay_value": vd * F.col("_w") / F.col("_wsum"),
        "position_based_value": (
            F.when(n == 1, vd).when(p == 1, vd * first_w).when(p == n, vd * last_w).otherwise(vd * middle_w / (n - 2))
        ),
        "touchpoint_role": F.when(p == 1, "acquisition").when(p == n, "conversion").otherwise("nurture"),
    }).drop("_w", "_wsum")


def build_journeys(conversions: DataFrame, sessions: DataFrame, impressions: DataFrame,
                   lookback_days: int = LOOKBACK_DAYS, decay_rate: float = DECAY_RATE,
                   weights=POSITION_WEIGHTS) -> DataFrame:
    """The customer journeys table (21 columns).

    ``sessions`` is the sessions table; ``conversions`` and ``impressions`` are
    raw feeds, reduced here to one current row per key.  Ad cost is totalled
    per session before conversions are joined, so no conversion x session x
    impression product is formed.  Spend on a session in k journeys appears k
    times.
    """
    conv = clean_conversions(conversions, CONVERSION_INPUTS).select(
        "conversion_id", "user_id", "anonymous_id", "conversion_timestamp", "conversion_value"
    )
    cost = session_ad_cost(sessions, clean_impressions(impressions, IMPRESSION_INPUTS))
    sess = (
        sessions.select(
            "session_id", "visitor_id", "user_id", "session_start",
            F.col("first_touch_source").alias("touchpoint_source"),
            F.col("first_touch_medium").alias("touchpoint_medium"),
            F.col("first_touch_campaign").alias("touchpoint_campaign"),
            "device_type", "engagement_level",
        )
        .filter(F.col("visitor_id").isNotNull())
        .join(cost.drop("visitor_id"), "session_id", "left")
        .withColumn("ad_impressions_count", F.coalesce(F.col("ad_impressions_count"), F.lit(0)).cast("long"))
        .withColumnRenamed("ad_cost", "ad_cost_at_touchpoint")
    )
    touches = touchpoints(conv, sess, lookback_days)
    return credit(touches, decay_rate, weights).select(*JOURNEY_COLUMNS)


def match_sessions(conversions: DataFrame, sessions: DataFrame, grace_minutes: int = GRACE_MINUTES) -> DataFrame:
    """The session during which each conversion happened.

    A conversion matches a session when ``coalesce(user_id, anonymous_id)``
    equals the session's visitor id and the conversion lies in
    ``[session_start, session_end + grace]``.  A conversion matching none keeps
    one row with NULL session columns.  Day buckets on the session span keep a
    hot visitor's sessions spread over partitions.
    """
    grace_us = grace_minutes * MICROS_PER_MINUTE
    conv = conversions.select(
        "conversion_id", "conversion_timestamp",
        F.coalesce("user_id", "anonymous_id").alias("_key"),
        _day("conversion_timestamp").alias("_day"),
    )
    end_plus = F.timestamp_add("MICROSECOND", F.lit(grace_us), F.col("session_end"))
    spans = sessions.filter(F.col("visitor_id").isNotNull()).select(
        "session_id", "visitor_id", "session_start",
        end_plus.alias("_until"),
        F.explode(F.sequence(_day("session_start"), _day(end_plus))).alias("_sday"),
    )
    cond = (
        (conv["_key"] == spans["visitor_id"])
        & (conv["_day"] == spans["_sday"])
        & conv["conversion_timestamp"].between(spans["session_start"], spans["_until"])
    )
    return conv.join(spans, cond, "left").select("conversion_id", "conversion_timestamp", "session_id", "session_start")


def unattributed(conversions: DataFrame, sessions: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Conversions that get no touchpoint, with the reason.

    ``no_identity`` when both ids are NULL; ``no_known_visitor`` when no
    session at any time has the conversion's user id as its user id or its
    cookie as its visitor id; otherwise ``outside_lookback``.  ``conversions``
    must hold one current row per conversion.
    """
    conv = conversions.select("conversion_id", "user_id", "anonymous_id", "conversion_timestamp", "conversion_value")
    sess = sessions.filter(F.col("visitor_id").isNotNull()).select("session_id", "visitor_id", "user_id", "session_start")
    attributed = touchpoints(conv, sess, lookback_days).select("conversion_id")
    missing = conv.join(attributed, "conversion_id", "left_anti")
    users = sess.filter(F.col("user_id").isNotNull()).select(F.col("user_id").alias("_id")).distinct()
    visitors = sess.select(F.col("visitor_id").alias("_id")).distinct()
    by_user = missing.join(users, missing["user_id"] == users["_id"], "left_semi").select("conversion_id")
    by_cookie = missing.join(visitors, missing["anonymous_id"] == visitors["_id"], "left_semi").select("conversion_id")
    known = by_user.unionByName(by_cookie).distinct().withColumn("_known", F.lit(True))
    reason = (
        F.when(F.col("user_id").isNull() & F.col("anonymous_id").isNull(), "no_identity")
        .when(F.col("_known").isNull(), "no_known_visitor")
        .otherwise("outside_lookback")
    )
    return missing.join(known, "conversion_id", "left").select(
        "conversion_id", "conversion_timestamp", "conversion_value", reason.alias("reason")
    )


def touchpoints_on_key(conversions: DataFrame, sessions: DataFrame, key: str, lookback_days: int = LOOKBACK_DAYS,
                       bucket_days: int = LOOKBACK_BUCKET_DAYS) -> DataFrame:
    """(conversion, session) pairs that share ``key`` with the session started
    in ``[t - lookback_days, t]``.  Both sides carry ``key``; it is kept once."""
    span_us = lookback_days * MICROS_PER_DAY
    bucket_us = bucket_days * MICROS_PER_DAY
    c_us = epoch_micros("conversion_timestamp")
    conv = conversions.withColumn(
        "_bucket",
        F.explode(F.sequence(F.floor((c_us - F.lit(span_us)) / F.lit(bucket_us)), F.floor(c_us / F.lit(bucket_us)))),
    )
    sess = sessions.withColumn("_bucket", F.floor(epoch_micros("session_start") / F.lit(bucket_us)))
    in_band = (sess["session_start"] <= conv["conversion_timestamp"]) & (
        (epoch_micros(conv["conversion_timestamp"]) - epoch_micros(sess["session_start"])) <= span_us
    )
    return conv.hint("merge").join(sess, [key, "_bucket"]).filter(in_band).drop("_bucket")


def build_journeys_by_person(conversions: DataFrame, sessions: DataFrame, impressions: DataFrame,
                             persons: DataFrame, lookback_days: int = LOOKBACK_DAYS, decay_rate: float = DECAY_RATE,
                             weights=POSITION_WEIGHTS) -> DataFrame:
    """Journeys in which a conversion pairs with every session of the same
    person, so a login no longer splits a journey.

    ``persons`` maps (``id_type``, ``id``) to ``person_id`` for linked ids;
    an id without links is a person of its own.  A session's node is its
    visitor as a user id when the session has a user id, else as a cookie; a
    conversion's node is its user id, else its cookie.
    """
    lookup = persons.select(
        F.struct(F.col("id_type").alias("t"), F.col("id").alias("i")).alias("_node"),
        F.struct(F.lit("person").alias("t"), F.col("person_id").alias("i")).alias("_linked"),
    )

    def with_person(df: DataFrame, node) -> DataFrame:
        keyed = df.withColumn("_node", node).join(lookup, "_node", "left")
        return keyed.withColumn("_person", F.coalesce("_linked", "_node")).drop("_node", "_linked")

    conv = clean_conversions(conversions, CONVERSION_INPUTS).select(
        "conversion_id", "user_id", "anonymous_id", "conversion_timestamp", "conversion_value"
    ).filter(F.col("user_id").isNotNull() | F.col("anonymous_id").isNotNull())
    conv_node = F.when(F.col("user_id").isNotNull(), F.struct(F.lit("user").alias("t"), F.col("user_id").alias("i"))) \
        .otherwise(F.struct(F.lit("anonymous").alias("t"), F.col("anonymous_id").alias("i")))
    cost = session_ad_cost(sessions, clean_impressions(impressions, IMPRESSION_INPUTS))
    sess = (
        sessions.filter(F.col("visitor_id").isNotNull())
        .select(
            "session_id", "visitor_id", F.col("user_id").alias("_s_user"), "session_start",
            F.col("first_touch_source").alias("touchpoint_source"),
            F.col("first_touch_medium").alias("touchpoint_medium"),
            F.col("first_touch_campaign").alias("touchpoint_campaign"),
            "device_type", "engagement_level",
        )
        .join(cost.drop("visitor_id"), "session_id", "left")
        .withColumn("ad_impressions_count", F.coalesce(F.col("ad_impressions_count"), F.lit(0)).cast("long"))
        .withColumnRenamed("ad_cost", "ad_cost_at_touchpoint")
    )
    sess_node = F.struct(
        F.when(F.col("_s_user").isNotNull(), F.lit("user")).otherwise(F.lit("anonymous")).alias("t"),
        F.col("visitor_id").alias("i"),
    )
    pairs = touchpoints_on_key(with_person(conv, conv_node), with_person(sess, sess_node), "_person", lookback_days)
    checkpoint_root(pairs.sparkSession)
    return credit(pairs.checkpoint(), decay_rate, weights, by_day=True).select(*JOURNEY_COLUMNS)
