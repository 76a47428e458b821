"""Hard negatives of made-up vectors against the full matrix of integer products."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickpath.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, score string"
ODD = [(None, 1), ([0.5] * 12, None), ([math.nan] + [1.0] * 11, 2), ([math.inf] * 12, 2), ([None] * 12, 3)]


def expected(x, labels, every, positives=5, negatives_=5):
    q = np.floor(256 * x.astype(float)).astype(int)
    out = set()
    for a in range(0, len(x), every):
        scores = q @ q[a]
        order = sorted((i for i in range(len(x)) if i != a), key=lambda i: (-scores[i], i))
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            near = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            out |= {(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(near[:negatives_], 1)}
    return out


def frame(spark, x, labels, odd=()):
    rows = [(i, [float(c) for c in v], int(k), "i", "s") for i, (v, k) in enumerate(zip(x, labels))]
    return spark.createDataFrame(rows + [(100_000 + 10 * i, v, k, "i", "s") for i, (v, k) in enumerate(odd)], SCHEMA)


@pytest.mark.parametrize("small_parts", [False, True])
def test_matches_full_product(spark, monkeypatch, small_parts):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((900, 12)).astype(np.float32) / 4
    x[100:400] = x[100]  # a third of all rows are copies
    x[500:520] = 0
    x[600:620] = -x[0]
    labels = rng.integers(0, 4, 900)
    labels[700:] = 9
    if small_parts:  # many blocks and parts of blocks
        monkeypatch.setattr(negatives, "SMALLEST_BLOCK", 100)
        monkeypatch.setattr(negatives, "LARGEST_BLOCK", 200)
    got = negatives.hard_negatives(frame(spark, x, labels, ODD), F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == expected(x, labels, 10)


def test_parts_of_a_block_fill_the_same_windows(monkeypatch):
    rng = np.random.default_rng(6)
    v = np.floor(rng.standard_normal((500, 40)) * 50)
    labels = rng.integers(0, 3, 500)
    side = {"id": np.arange(500), "label": labels, "v": v}
    some = {n: c[:20] for n, c in side.items()}
    low, high = np.zeros((20, 2)), np.tile([5000.0, 9000.0], (20, 1))
    whole = negatives.fill(some, side, low, high, False, 4)
    monkeypatch.setattr(negatives, "ROWS_AT_ONCE", 37)
    assert (negatives.fill(some, side, low, high, False, 4) == whole).all()
    scores = v[:20] @ v.T
    for a in range(20):
        for w, top in enumerate((5000, 9000)):
            fits = [i for i in range(500) if labels[i] != labels[a] and 0 <= scores[a, i] <= top]
            want = sorted(fits, key=lambda i: (-scores[a, i], i))[:4]
            assert whole["id"][whole["window"] == 2 * a + w].tolist() == want


def test_repeated_and_missing_rows(spark):
    x = np.eye(4)[[0, 0, 0, 1]] + 0.5
    few = frame(spark, x, [1, 1, 2, 2])
    once = negatives.hard_negatives(few, F.col("vec_id") == 0).collect()
    assert {tuple(r)[:4] for r in once} == {(0, 1, 1, 2)}
    assert negatives.hard_negatives(few.union(few), F.col("vec_id") == 0).collect() == once
    assert negatives.hard_negatives(few.limit(0), F.col("vec_id") == 0).count() == 0
    assert negatives.hard_negatives(few, F.lit(False)).count() == 0
