"""Attribution and propensity models learned from journeys and sessions.

* Markov removal effect: a first-order Markov chain over campaign paths
  (start -> campaigns -> conversion or null).  Transition counts are
  aggregated in Spark; the chain has one state per campaign tag and is solved
  once, for all campaigns.  Tags are free text: up to ``DENSE_TAGS`` of them are
  solved as one small matrix, more as a matrix spread over the cluster in blocks.
* Shapley value over the game "conversions whose campaign set lies inside a
  coalition".  That game is a sum of unanimity games, one per observed
  campaign set, so its exact Shapley value gives each campaign of a set an
  equal share of the set's conversions: computed by aggregation alone.
* Data-driven credit: a logistic regression (Spark ML) of whether a session
  becomes a touchpoint, on session features; each touchpoint's credit is the
  conversion value in proportion to its learned odds.
* Session propensity: a logistic regression of whether a conversion happened
  in the session, on the session's own columns, scoring every session.
"""

from __future__ import annotations

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.time import epoch_micros
from clickpath.session import checkpoint_root

START = "(start)"
CONVERSION = "(conversion)"
NULL = "(null)"
NO_CAMPAIGN = "(none)"
#: Most campaign tags whose chain is solved in one piece, as a matrix of 8 MB.
DENSE_TAGS = 1000
#: Rows and columns of a block of a larger chain's matrix.
BLOCK = 512


def _campaign_label(col: str = "touchpoint_campaign"):
    c = F.col(col)
    return F.when(c.isNull() | (c == ""), F.lit(NO_CAMPAIGN)).otherwise(c)


def journey_steps(journeys: DataFrame) -> DataFrame:
    """Converting paths as steps: (path_id, step, label, converted)."""
    return journeys.select(
        F.col("conversion_id").alias("path_id"), F.col("touchpoint_position").alias("step"),
        _campaign_label().alias("label"), F.lit(True).alias("converted"),
    )


def visitor_steps(sessions: DataFrame, journeys: DataFrame) -> DataFrame:
    """Non-converting paths as steps: the sessions, in order, of each visitor
    none of whose sessions is a touchpoint of any conversion."""
    used = journeys.select("session_id").distinct()
    idle = sessions.filter(F.col("visitor_id").isNotNull())
    visitors_used = idle.join(used, "session_id", "left_semi").select("visitor_id").distinct()
    return idle.join(visitors_used, "visitor_id", "left_anti").select(
        F.col("visitor_id").alias("path_id"), F.col("session_number").alias("step"),
        _campaign_label("first_touch_campaign").alias("label"), F.lit(False).alias("converted"),
    )


def transition_counts(steps: DataFrame) -> DataFrame:
    """(src, dst, n) over start -> steps -> conversion or null.

    Steps are numbered 1..k per path.  Consecutive steps are paired by an
    equi-join on (path, step + 1), which is unique on both sides, so no path
    is ever collected into one task however long it is.
    """
    nxt = steps.select(F.col("path_id").alias("_p"), (F.col("step") - 1).alias("_s"), F.col("label").alias("dst"))
    pairs = steps.join(nxt, (steps["path_id"] == nxt["_p"]) & (steps["step"] == nxt["_s"]), "left")
    end = F.when(F.col("converted"), F.lit(CONVERSION)).otherwise(F.lit(NULL))
    inner = pairs.select(F.col("label").alias("src"), F.coalesce(F.col("dst"), end).alias("dst"))
    starts = steps.filter(F.col("step") == 1).select(F.lit(START).alias("src"), F.col("label").alias("dst"))
    return inner.unionByName(starts).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def conversion_probabilities(counts: dict[tuple[str, str], float]) -> tuple[float, dict[str, float]]:
    """Probability of reaching conversion from start, and the same with each
    campaign removed, so that its incoming transitions end in null.

    A path that converts either avoids a campaign or visits it and converts
    from there.  One matrix inverse holds the expected visits between all
    states, which gives both parts for every campaign at once.
    """
    if not counts:
        return 0.0, {}
    states = [START] + sorted({src for src, _ in counts} - {START})
    index = {s: i for i, s in enumerate(states)}
    steps, converts = np.zeros((len(states), len(states))), np.zeros(len(states))
    totals = np.zeros(len(states))
    for (src, dst), n in counts.items():
        totals[index[src]] += n
        if dst == CONVERSION:
            converts[index[src]] += n
        elif dst != NULL:
            steps[index[src], index[dst]] += n
    visits = np.linalg.inv(np.eye(len(states)) - steps / totals[:, None])
    reaches = visits @ (converts / totals)
    without = reaches[0] - visits[0] / np.diag(visits) * reaches
    return float(reaches[0]), dict(zip(states[1:], np.clip(without[1:], 0.0, None).tolist()))


def _stored(blocks: RDD) -> RDD:
    """Blocks computed once and kept in the checkpoint folder, without the steps that led to them."""
    blocks.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    blocks.count()
    return blocks.unpersist()


def _multiplied(left: RDD, right: RDD) -> RDD:
    """The product of two matrices of ((row, column), block); blocks of zeros may be missing."""
    tasks = left.context.defaultParallelism
    by_inner = left.map(lambda b: (b[0][1], (b[0][0], b[1]))).join(right.map(lambda b: (b[0][0], (b[0][1], b[1]))), tasks)
    return by_inner.map(lambda b: ((b[1][0][0], b[1][1][0]), b[1][0][1] @ b[1][1][1])).reduceByKey(np.add, tasks)


def expected_visits(steps: RDD, states: int, error: float = 1e-12) -> RDD:
    """How often each state is visited from each, as blocks, given the chances (from, to, chance) of single steps.

    That is the sum of all powers of the steps' matrix.  Each round doubles the number of powers
    summed, so even chains with very long paths take some tens of rounds.  They end when
    no state is likelier than ``error`` to still be on its way.
    """
    size, tasks = BLOCK, steps.context.defaultParallelism

    def filled(cells) -> np.ndarray:
        block = np.zeros((size, size))
        for row, col, chance in cells:
            block[row, col] = chance
        return block

    power = _stored(steps.map(lambda s: ((s[0] // size, s[1] // size), (s[0] % size, s[1] % size, s[2]))).groupByKey(tasks).mapValues(filled))
    visits = steps.context.range(-(-states // size)).map(lambda i: ((i, i), np.eye(size)))
    while True:
        visits = _stored(visits.union(_multiplied(visits, power)).reduceByKey(np.add, tasks))
        under_way = power.map(lambda b: (b[0][0], b[1].sum(axis=1))).reduceByKey(np.add, tasks).map(lambda b: float(b[1].max())).fold(0.0, max)
        if under_way <= error:
            return visits
        power = _stored(_multiplied(power, power))


def spread_removal_effects(transitions: DataFrame) -> DataFrame:
    """``campaign_name`` and ``removal_effect`` of every campaign, solved in blocks over the cluster.

    ``transitions`` must be stored.  Start is state 0, conversion state 1.
    """
    spark = transitions.sparkSession
    tags = transitions.filter(F.col("src") != START).select("src").distinct().checkpoint()
    states = spark.createDataFrame(tags.rdd.zipWithIndex().map(lambda row: (row[0][0], row[1] + 2)), "label string, state long") \
        .unionByName(spark.createDataFrame([(START, 0), (CONVERSION, 1)], "label string, state long")).checkpoint()
    totals = transitions.groupBy("src").agg(F.sum("n").alias("total"))
    steps = transitions.join(totals, "src") \
        .join(states.select(F.col("label").alias("src"), F.col("state").alias("i")), "src") \
        .join(states.select(F.col("label").alias("dst"), F.col("state").alias("j")), "dst") \
        .select("i", "j", (F.col("n") / F.col("total")).alias("chance"))
    visits, size = expected_visits(steps.rdd.map(tuple), states.count()), BLOCK

    def wanted(block):
        """From start to each state, from each state to itself, and from each state to conversion."""
        (row, col), values = block
        if row == 0:
            yield from ((col * size + k, v, None, None) for k, v in enumerate(values[0].tolist()))
        if row == col:
            yield from ((row * size + k, None, v, None) for k, v in enumerate(values.diagonal().tolist()))
        if col == 0:
            yield from ((row * size + k, None, None, v) for k, v in enumerate(values[:, 1].tolist()))

    found = spark.createDataFrame(visits.flatMap(wanted), "state long, visits double, returns double, converts double") \
        .groupBy("state").agg(*[F.coalesce(F.max(c), F.lit(0.0)).alias(c) for c in ("visits", "returns", "converts")]).checkpoint()
    base = found.filter("state = 0").first()["converts"]
    through = F.col("visits") / F.col("returns") * F.col("converts")
    effect = F.least(through / F.lit(base), F.lit(1.0)) if base > 0 else F.lit(0.0)
    return found.filter("state > 1").join(states, "state").select(F.col("label").alias("campaign_name"), effect.alias("removal_effect"))


def removal_effects(transitions: DataFrame) -> DataFrame:
    """As :func:`spread_removal_effects`, for chains small enough to be solved in one piece."""
    base, without = conversion_probabilities({(r["src"], r["dst"]): float(r["n"]) for r in transitions.collect()})
    return transitions.sparkSession.createDataFrame(
        [(tag, 1.0 - p / base if base > 0 else 0.0) for tag, p in sorted(without.items())],
        "campaign_name string, removal_effect double")


def markov_removal_attribution(journeys: DataFrame, sessions: DataFrame, dense_tags: int = DENSE_TAGS) -> DataFrame:
    """Credit per campaign in proportion to its removal effect: the relative
    drop in conversion probability when the campaign's state is removed."""
    checkpoint_root(journeys.sparkSession)
    transitions = transition_counts(journey_steps(journeys).unionByName(visitor_steps(sessions, journeys))).checkpoint()
    small = transitions.select("src").distinct().count() <= dense_tags
    effects = removal_effects(transitions) if small else spread_removal_effects(transitions)
    totals = journeys.filter(F.col("touchpoint_position") == 1).agg(
        F.count(F.lit(1)).alias("c"), F.sum(F.col("conversion_value").cast("double")).alias("v")
    ).first()
    whole = effects.agg(F.sum("removal_effect")).first()[0]
    share = F.col("removal_effect") / F.lit(whole) if whole else F.lit(0.0)
    return effects.select("campaign_name", "removal_effect",
                          (share * F.lit(float(totals["c"] or 0))).alias("attributed_conversions"),
                          (share * F.lit(float(totals["v"] or 0.0))).alias("attributed_value"))


def shapley_attribution(journeys: DataFrame) -> DataFrame:
    """Shapley credit per campaign: each conversion's count and value shared
    equally over the distinct campaigns of its journey."""
    sets = (
        journeys.groupBy("conversion_id")
        .agg(F.array_sort(F.collect_set(_campaign_label())).alias("campaigns"),
             F.first(F.col("conversion_value").cast("double")).alias("value"))
        .groupBy("campaigns")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("value"))
    )
    share = 1.0 / F.size("campaigns")
    return (
        sets.select(F.explode("campaigns").alias("campaign_name"), (F.col("n") * share).alias("c"),
                    (F.col("value") * share).alias("v"))
        .groupBy("campaign_name")
        .agg(F.sum("c").alias("shapley_conversions"), F.sum("v").alias("shapley_value"))
    )


CATEGORICAL = ["device_type", "engagement_level", "source", "medium", "campaign"]
#: Model inputs that the text columns are hashed to, however many values they hold.
HASHED_FEATURES = 1 << 14


def _category(col: str):
    """A text column folded to lower case and trimmed; NULL and blank text
    become values of their own."""
    folded = F.lower(F.trim(F.col(col)))
    return F.when(folded.isNull(), F.lit("(none)")).when(folded == "", F.lit("(blank)")).otherwise(folded)


def session_features(sessions: DataFrame) -> DataFrame:
    """Model inputs from a session's own columns only."""
    start_us = epoch_micros("session_start")
    return sessions.select(
        "session_id",
        F.log1p(F.col("event_count").cast("double")).alias("log_events"),
        F.log1p(F.greatest(F.col("session_duration_seconds"), F.lit(0.0))).alias("log_duration"),
        F.log1p(F.col("unique_pages_viewed").cast("double")).alias("log_pages"),
        F.log1p(F.col("session_number").cast("double")).alias("log_session_number"),
        F.col("user_id").isNotNull().cast("double").alias("logged_in"),
        ((start_us / 3_600_000_000) % 24).cast("int").cast("double").alias("hour"),
        _category("device_type").alias("device_type"),
        F.col("engagement_level"),
        _category("first_touch_source").alias("source"),
        _category("first_touch_medium").alias("medium"),
        _category("first_touch_campaign").alias("campaign"),
    )


def _logistic_pipeline(label: str) -> Pipeline:
    hasher = FeatureHasher(inputCols=CATEGORICAL, outputCol="hashed", numFeatures=HASHED_FEATURES)
    numeric = ["log_events", "log_duration", "log_pages", "log_session_number", "logged_in", "hour"]
    assembler = VectorAssembler(inputCols=[*numeric, "hashed"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.001)
    return Pipeline(stages=[hasher, assembler, model])


def session_conversion_propensity(sessions: DataFrame, matches: DataFrame) -> DataFrame:
    """Probability that a session ends in a conversion, for every session with
    a visitor.  ``matches`` pairs conversions with the session they happened
    in (see :func:`clickpath.operators.journeys.match_sessions`)."""
    hits = matches.filter(F.col("session_id").isNotNull()).select("session_id").distinct() \
        .withColumn("_hit", F.lit(1.0))
    base = sessions.filter(F.col("visitor_id").isNotNull())
    data = session_features(base).join(hits, "session_id", "left") \
        .withColumn("label", F.coalesce("_hit", F.lit(0.0))).drop("_hit")
    # The optimizer passes over the data many times: cut the lineage once.
    checkpoint_root(sessions.sparkSession)
    data = data.checkpoint()
    model = _logistic_pipeline("label").fit(data)
    scored = model.transform(data)
    return scored.select("session_id", (F.col("label") > 0).alias("converted"), _prob1().alias("propensity"))


def _prob1():
    """Probability of the positive class from a classifier's output vector."""
    return vector_to_array(F.col("probability"))[1]


def data_driven_attribution(journeys: DataFrame, sessions: DataFrame) -> DataFrame:
    """Journey rows with credit in proportion to each touchpoint's learned
    odds of being part of a converting journey."""
    used = journeys.select("session_id").distinct().withColumn("_hit", F.lit(1.0))
    data = session_features(sessions.filter(F.col("visitor_id").isNotNull())).join(used, "session_id", "left") \
        .withColumn("label", F.coalesce("_hit", F.lit(0.0))).drop("_hit")
    checkpoint_root(sessions.sparkSession)
    data = data.checkpoint()
    model = _logistic_pipeline("label").fit(data)
    p = _prob1()
    odds = model.transform(data).select("session_id", (p / F.greatest(1 - p, F.lit(1e-12))).alias("_odds"))
    per_conversion = Window.partitionBy("conversion_id")
    weighted = journeys.join(odds, "session_id", "left").withColumn("_odds", F.coalesce("_odds", F.lit(1.0)))
    return weighted.select(
        "conversion_id", "session_id", "touchpoint_position", "total_touchpoints",
        F.col("touchpoint_campaign").alias("campaign_name"),
        (F.col("_odds") / F.sum("_odds").over(per_conversion)).alias("weight"),
        (F.col("conversion_value").cast("double") * F.col("_odds") / F.sum("_odds").over(per_conversion))
        .alias("data_driven_value"),
    )
