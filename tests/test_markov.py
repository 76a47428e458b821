"""Removal effects of a chain spread over the cluster in blocks.  All campaigns are made up."""

import random

import pytest

from clickpath.operators import models as M
from clickpath.session import checkpoint_root


def chain(spark, tags: int, seed: int = 3):
    """Transitions in which every tag can be reached, repeats itself and may convert."""
    draw, rows = random.Random(seed), {}
    for i in range(tags):
        for dst in {f"c{i}", f"c{draw.randrange(tags)}", f"c{draw.randrange(min(tags, 9))}", M.CONVERSION, M.NULL}:
            rows[f"c{i}", dst] = draw.randint(1, 9)
        rows[M.START, f"c{i}"] = draw.randint(1, 9)
    checkpoint_root(spark)
    return spark.createDataFrame([(*pair, n) for pair, n in rows.items()], "src string, dst string, n long").checkpoint()


@pytest.mark.parametrize("tags, block", [(40, 32)])
def test_blocks_give_the_effects_of_the_whole_matrix(spark, monkeypatch, tags, block):
    monkeypatch.setattr(M, "BLOCK", block)
    transitions = chain(spark, tags)
    whole = {r.campaign_name: r.removal_effect for r in M.removal_effects(transitions).collect()}
    spread = {r.campaign_name: r.removal_effect for r in M.spread_removal_effects(transitions).collect()}
    assert len(spread) == tags and spread == pytest.approx(whole, abs=1e-9)


def test_no_conversion_means_no_effect(spark, monkeypatch):
    checkpoint_root(spark)
    transitions = spark.createDataFrame([(M.START, "a", 2), ("a", M.NULL, 2)], "src string, dst string, n long").checkpoint()
    assert [tuple(r) for r in M.spread_removal_effects(transitions).collect()] == [("a", 0.0)]
