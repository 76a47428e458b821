"""Neighbours and near-duplicates of made-up vectors against the full matrix product."""

import math

import numpy as np
from pyspark.sql import functions as F

from clickpath.llm import nearest, vectors
from tests.test_components import union_find

SCHEMA = "vec_id long, embedding array<float>, v string"
ODD = [None, [0.0] * 16, [math.nan] + [1.0] * 15, [math.inf] + [1.0] * 15, [None] + [1.0] * 15, []]


def made(n=700, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.standard_normal((n, 16))
    x[:120] = x[0] + 0.05 * rng.standard_normal((120, 16))  # one dense group
    x[200:230] = x[200]  # copies
    for i in range(300, 340):  # a chain of links
        x[i + 1] = x[i] / np.linalg.norm(x[i]) * 4 + 0.35 * rng.standard_normal(16)
    return x.astype(np.float32)


def frame(spark, x):
    rows = [(i, [float(c) for c in row], "v") for i, row in enumerate(x)]
    return spark.createDataFrame(rows + [(10_000 + i, o, "odd") for i, o in enumerate(ODD)], SCHEMA)


def test_nearest_matches_full_product(spark):
    x = made()
    got = nearest.nearest(frame(spark, x), F.col("vec_id") % 20 == 0, k=7, query_block=10, candidate_block=100).collect()
    scores = x.astype(float) @ x.astype(float).T
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        assert abs(r.score - scores[r.query_id, r.vec_id]) < 1e-12
        found.setdefault(r.query_id, []).append(r.vec_id)
    for q in range(0, len(x), 20):
        order = sorted((i for i in range(len(x)) if i != q), key=lambda i: (-round(scores[q, i], 10), i))
        assert found.pop(q) == order[:7]
    assert not found


def test_fewer_candidates_than_asked_for(spark):
    few = frame(spark, made()[:4])
    assert nearest.nearest(few, F.col("vec_id") == 0, k=20).count() == 3
    assert nearest.nearest(few.limit(0), F.col("vec_id") == 0).count() == 0


def test_near_duplicates_match_full_product(spark):
    x = made()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    want = union_find([(i, j) for i in range(len(x)) for j in range(i, len(x)) if i == j or near[i, j]])
    rows = {r.vec_id: r for r in vectors.near_duplicates(frame(spark, x), block=50).collect()}
    assert len(rows) == len(x) + len(ODD)
    recall = sum(rows[i].n_links for i in range(len(x))) / near.sum()
    assert 0.98 <= recall <= 1
    assert np.mean([rows[i].component_id == want[i] for i in range(len(x))]) >= 0.98
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows.values())
    assert all((r.n_links, r.component_id) == (0, i) for i, r in rows.items() if i >= 10_000)


def test_links_between_tight_groups(spark):
    """Every vector has more links in its own group than a neighbour list holds."""
    rng = np.random.default_rng(3)
    centres = np.zeros((2, 16))
    centres[:, 0], centres[1, 1] = 1, math.tan(math.acos(0.93))
    x = np.repeat(centres / np.linalg.norm(centres, axis=1, keepdims=True), 12, axis=0) + 0.01 * rng.standard_normal((24, 16))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    assert (unit @ unit.T).min() > 0.9
    rows = vectors.near_duplicates(frame(spark, x).filter("v = 'v'")).collect()
    assert [(r.n_links, r.component_id) for r in rows] == [(23, 0)] * 24


def test_pairs_beside_a_large_group(spark):
    """Nearly all links lie in one group; the pairs must be found all the same."""
    rng = np.random.default_rng(4)
    x = rng.standard_normal((6000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[4000:] = x[4000] + 0.01 * rng.standard_normal((2000, 64))
    x[1:4000:2] = x[:4000:2] + 0.46 * x[1:4000:2]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    pairs = [i for i in range(0, 4000, 2) if unit[i] @ unit[i + 1] > 0.901]
    rows = {r.vec_id: r for r in vectors.near_duplicates(frame(spark, x)).collect()}
    assert len(pairs) > 1000
    assert np.mean([rows[i + 1].component_id == i for i in pairs]) >= 0.98
    assert all(rows[i].n_links == 1999 for i in range(4000, 6000))


def test_no_vectors(spark):
    assert vectors.near_duplicates(frame(spark, made()[:2]).limit(0)).count() == 0
