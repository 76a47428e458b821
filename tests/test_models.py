"""Identity stitching, attribution models and approximate reports against
brute-force versions computed in Python, and plan-shape checks."""

import itertools
import math
import re

import duckdb
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from clickpath.operators import models as M
from clickpath.plans import core, identity, reports
from tests.compare import duckdb_frame


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    return groups.values()


def test_identity_stitching_matches_union_find(spark, sf001):
    links = duckdb_frame(sf001, identity.IDENTITY_LINK_PAIRS_SQL)
    edges = [(("anonymous", a), ("user", u)) for a, u in zip(links.anonymous_id, links.user_id)]
    want = {}
    for comp in _components(edges):
        users = sorted(i for t, i in comp if t == "user")
        person = users[0] if users else sorted(i for _, i in comp)[0]
        for node in comp:
            want[node] = (person, len(comp))
    got = {(r.id_type, r.id): (r.person_id, r.component_size) for r in identity.identity_stitching(spark, sf001).collect()}
    assert got == want


def test_stitched_journeys_extend_plain_journeys(spark, sf001):
    plain = {(r.conversion_id, r.session_id) for r in core.journeys_of(spark, sf001).collect()}
    stitched = identity.stitched_customer_journeys(spark, sf001).collect()
    pairs = {(r.conversion_id, r.session_id) for r in stitched}
    assert plain <= pairs
    by_conv = {}
    for r in stitched:
        by_conv.setdefault(r.conversion_id, []).append(r.touchpoint_position)
    assert all(sorted(p) == list(range(1, len(p) + 1)) for p in by_conv.values())


def _journey_sets(journeys):
    sets = {}
    values = {}
    for r in journeys.collect():
        label = r.touchpoint_campaign if r.touchpoint_campaign not in (None, "") else M.NO_CAMPAIGN
        sets.setdefault(r.conversion_id, set()).add(label)
        values[r.conversion_id] = float(r.conversion_value) if r.conversion_value is not None else None
    return sets, values


def test_shapley_matches_coalition_enumeration(spark, sf001):
    journeys = core.journeys_of(spark, sf001).cache()
    sets, _ = _journey_sets(journeys)
    players = sorted(set().union(*sets.values()))
    # the game: conversions whose campaign set lies inside the coalition;
    # enumerate coalitions only over players that co-occur (exact for this game)
    want = {p: 0.0 for p in players}
    for s in sets.values():
        members = sorted(s)
        k = len(members)
        for p in members:
            others = [m for m in members if m != p]
            total = 0.0
            for size in range(k):
                for coal in itertools.combinations(others, size):
                    weight = math.factorial(size) * math.factorial(k - size - 1) / math.factorial(k)
                    total += weight * ((set(coal) | {p}) >= s) - weight * (set(coal) >= s)
            want[p] += total
    got = {r.campaign_name: r.shapley_conversions for r in M.shapley_attribution(journeys).collect()}
    assert set(got) == set(players)
    for p, v in want.items():
        assert math.isclose(got.get(p, 0.0), v, abs_tol=1e-9), p


def test_markov_removal_on_a_tiny_chain(spark):
    # Two converting paths and one that is lost; made-up campaigns.
    steps = spark.createDataFrame([("p1", 1, "a", True), ("p1", 2, "b", True), ("p2", 1, "b", True),
                                   ("p3", 1, "a", False)], "path_id string, step bigint, label string, converted boolean")
    counts = {(r.src, r.dst): float(r.n) for r in M.transition_counts(steps).collect()}
    base, without = M.conversion_probabilities(counts)
    # start->a 2/3, start->b 1/3; a->b 1/2, a->null 1/2; b->conv 1
    assert math.isclose(base, 2 / 3 * 1 / 2 + 1 / 3)
    assert math.isclose(without["b"], 0.0, abs_tol=1e-12)
    assert math.isclose(without["a"], 1 / 3)


def test_markov_removal_with_returns_matches_absorption_without_the_state():
    # Made-up transition counts with loops between a, b and c.
    counts = {(M.START, "a"): 5, (M.START, "b"): 3, ("a", "a"): 2, ("a", "b"): 4, ("a", M.CONVERSION): 1, ("b", "a"): 3,
              ("b", "c"): 2, ("b", M.NULL): 4, ("c", "b"): 1, ("c", M.CONVERSION): 2}
    base, without = M.conversion_probabilities(counts)
    for removed, got in [(None, base), *without.items()]:
        reached = dict.fromkeys({s for s, _ in counts}, 0.0)
        for _ in range(2000):  # repeated steps settle at the probability of conversion
            reached = {s: 0.0 if s == removed else sum(
                n * (1.0 if d == M.CONVERSION else reached.get(d, 0.0)) for (x, d), n in counts.items() if x == s)
                / sum(n for (x, _), n in counts.items() if x == s) for s in reached}
        assert math.isclose(got, reached[M.START], rel_tol=1e-9), removed


def test_markov_removal_with_thousands_of_campaigns():
    names = [f"campaign {i}" for i in range(3000)]
    counts = {(M.START, n): 1.0 for n in names} | {(n, M.CONVERSION): 1.0 for n in names}
    base, without = M.conversion_probabilities(counts)
    assert math.isclose(base, 1.0)
    assert all(math.isclose(without[n], 1 - 1 / len(names)) for n in names)


def test_markov_credit_sums_to_conversions(spark, sf001):
    rows = reports.markov_removal_attribution(spark, sf001).collect()
    n = core.journeys_of(spark, sf001).filter("touchpoint_position = 1").count()
    assert math.isclose(sum(r.attributed_conversions for r in rows), n, rel_tol=1e-9)


def test_session_propensity_quality(spark, sf001):
    scored = reports.session_conversion_propensity(spark, sf001).cache()
    auc = BinaryClassificationEvaluator(rawPredictionCol="propensity", labelCol="y").evaluate(
        scored.withColumn("y", F.col("converted").cast("double")))
    mean_p, share = scored.agg(F.avg("propensity"), F.avg(F.col("converted").cast("double"))).first()
    assert auc >= 0.58
    assert abs(mean_p - share) <= 0.25 * share


def test_data_driven_credit_sums_to_value(spark, sf001):
    rows = reports.data_driven_attribution(spark, sf001).groupBy("conversion_id").agg(F.sum("weight").alias("w")).collect()
    assert all(math.isclose(r.w, 1.0, rel_tol=1e-9) for r in rows)


def _exact_quantile(values, q):
    values = sorted(values)
    return values[math.ceil(q * len(values)) - 1]


def test_approx_reports_within_stated_error(spark, sf001):
    sessions = duckdb_frame(sf001, core.SESSIONS_SQL)
    sessions = sessions[sessions.first_touch_campaign.notna()]
    visitors = sessions.groupby("first_touch_campaign").visitor_id.nunique()
    approx = {r.campaign_name: r.approx_unique_visitors for r in reports.approx_campaign_visitors(spark, sf001).collect()}
    assert set(approx) == set(visitors.index)
    for c, n in visitors.items():
        assert abs(approx[c] - n) <= 0.05 * n
    for r in reports.approx_session_duration_quantiles(spark, sf001).collect():
        vals = sorted(sessions[sessions.first_touch_campaign == r.campaign_name].session_duration_seconds)
        n = len(vals)
        assert r.sessions == n
        for q, got in [(0.5, r.p50_seconds), (0.9, r.p90_seconds)]:
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= math.ceil(0.01 * n)


@pytest.mark.parametrize("job", [core.journeys_of, core.sessions_of, core.conversion_session_match,
                                 reports.unattributed_conversions, reports.spend_reconciliation,
                                 reports.daily_spend_pacing, reports.impressions_outside_sessions,
                                 reports.cohort_conversion_by_first_week, identity.stitched_customer_journeys])
def test_plans_have_no_nested_loops_or_python(spark, sf001, job):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert not re.search(r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ArrowEvalPython", plan)


def test_scans_read_only_needed_columns(spark, sf001):
    plan = core.sessions_of(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for schema in schemas:
        assert "user_agent" not in schema and "ip_address" not in schema


def test_days_to_conversion_quantiles_within_rank_error(spark, sf001):
    journeys = duckdb_frame(sf001, core.JOURNEYS_SQL)
    journeys = journeys[journeys.touchpoint_campaign.notna() & (journeys.touchpoint_campaign != "")]
    rows = reports.approx_days_to_conversion_quantiles(spark, sf001).collect()
    assert {r.campaign_name for r in rows} == set(journeys.touchpoint_campaign)
    for r in rows:
        vals = sorted(journeys[journeys.touchpoint_campaign == r.campaign_name].days_before_conversion)
        n = len(vals)
        assert r.touchpoints == n
        for q, got in [(0.5, r.p50_days), (0.9, r.p90_days)]:
            ranks = [i + 1 for i, v in enumerate(vals) if math.isclose(v, got, rel_tol=1e-12, abs_tol=1e-12)]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= math.ceil(0.01 * n)


def test_stitched_journeys_match_sql_over_union_find_persons(spark, sf001):
    links = duckdb_frame(sf001, identity.IDENTITY_LINK_PAIRS_SQL)
    edges = [(("anonymous", a), ("user", u)) for a, u in zip(links.anonymous_id, links.user_id)]
    persons = []
    for comp in _components(edges):
        users = sorted(i for t, i in comp if t == "user")
        person = users[0] if users else sorted(i for _, i in comp)[0]
        persons += [(t, i, person) for t, i in comp]
    con = duckdb.connect()
    for name in ("web_events", "ad_impressions", "conversions", "web_events_late"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf001}/{name}.parquet')")
    con.execute("CREATE TABLE persons (id_type VARCHAR, id VARCHAR, person_id VARCHAR)")
    con.executemany("INSERT INTO persons VALUES (?, ?, ?)", persons)
    stitched_sql = core.JOURNEYS_SQL.replace(
        """JOIN sessions s
    ON (c.user_id = s.user_id OR c.anonymous_id = s.visitor_id)""",
        """JOIN sessions s
    ON (SELECT coalesce(max('person:' || p.person_id),
                        CASE WHEN c.user_id IS NOT NULL THEN 'user:' || c.user_id ELSE 'anonymous:' || c.anonymous_id END)
        FROM persons p WHERE (p.id_type, p.id) = (CASE WHEN c.user_id IS NOT NULL THEN 'user' ELSE 'anonymous' END,
                                                  coalesce(c.user_id, c.anonymous_id)))
     = (SELECT coalesce(max('person:' || p.person_id),
                        CASE WHEN s.user_id IS NOT NULL THEN 'user:' ELSE 'anonymous:' END || s.visitor_id)
        FROM persons p WHERE (p.id_type, p.id) = (CASE WHEN s.user_id IS NOT NULL THEN 'user' ELSE 'anonymous' END,
                                                  s.visitor_id))
    AND s.visitor_id IS NOT NULL""")
    assert stitched_sql != core.JOURNEYS_SQL
    from tests.compare import assert_same

    assert_same(identity.stitched_customer_journeys(spark, sf001), con.sql(stitched_sql).df())


def test_connected_components_on_a_long_chain(spark):
    from clickpath.operators.components import connected_components

    # a path 0-1-2-...-63 plus a separate pair; node ids are made up
    def node(i):
        return (1, f"n{i:03d}")

    edges = [(node(i), node(i + 1)) for i in range(63)] + [(node(900), node(901))]
    df = spark.createDataFrame(edges, "src struct<rank:int,id:string>, dst struct<rank:int,id:string>")
    labels = {r.node.id: r.label.id for r in connected_components(df).collect()}
    assert all(labels[f"n{i:03d}"] == "n000" for i in range(64))
    assert labels["n900"] == labels["n901"] == "n900"
