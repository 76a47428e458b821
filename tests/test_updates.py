"""Refreshing stored attribution and erasing visitors."""

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickpath.operators import erasure
from clickpath.sources import layers
from tests.compare import assert_same, duckdb_frame


def test_versions_of_other_runs_are_named_not_deleted(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "layer")
    rows = spark.range(3)
    old = layers.publish(rows, root)
    monkeypatch.setattr(layers, "_written", set())
    middle = layers.publish(rows, root)
    layers.publish(rows.filter("id > 0"), root)
    assert layers.drop_older(spark, root) == [old]
    assert layers.exists(spark, old) and not layers.exists(spark, middle)
    assert layers.read_layer(spark, root, ["id"]).agg(F.sum("id")).first()[0] == 3


@pytest.mark.parametrize("ids, left", [(["a"], 3), (["u"], 3), (["a", "u"], 2), ([], 4), (["A", "x"], 4)])
def test_ids_match_exactly(spark, ids, left):
    rows = spark.createDataFrame([("a", None), ("b", "u"), (None, None), ("a ", "U")], "anonymous_id string, user_id string")
    assert erasure.without_visitors(rows, ids).count() == left
