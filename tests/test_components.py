"""Components against a plain union-find, on shapes that need many links to cross."""

import random

import pytest

from clickpath.operators.components import connected_components


def union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def chain(n, order):
    ids = list(range(n))
    if order == "descending":
        ids.reverse()
    if order == "shuffled":
        random.Random(7).shuffle(ids)
    return list(zip(ids, ids[1:]))


SHAPES = {
    "ascending chain": chain(1500, "ascending"),
    "descending chain": chain(1500, "descending"),
    "shuffled chain": chain(1500, "shuffled"),
    "hub": [(0, i) for i in range(1, 3000)],
    "hub with a tail": [(9000, i) for i in range(500)] + chain(400, "shuffled") + [(5000, 5001)],
    "loops and repeats": [(1, 1), (2, 3), (3, 2), (2, 3), (3, 3)],
    "random": [(random.Random(i).randrange(800), random.Random(-i - 1).randrange(800)) for i in range(500)],
}


@pytest.mark.parametrize("shape", SHAPES)
def test_components_match_union_find(spark, shape):
    edges = SHAPES[shape]
    got = {r["node"]: r["label"] for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == union_find(edges)


def test_no_edges_and_null_ends(spark):
    assert connected_components(spark.createDataFrame([], "src string, dst string")).count() == 0
    rows = connected_components(spark.createDataFrame([(None, "a"), ("b", "c")], "src string, dst string")).collect()
    assert {(r["node"], r["label"]) for r in rows} == {("b", "b"), ("c", "b")}
