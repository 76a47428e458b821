import os

import pytest

from clickpath.session import get_spark


@pytest.fixture(scope="session")
def spark():
    return get_spark("local[4]", app="clickpath-tests", shuffle_partitions=4,
                     # Tests read whole schemas in the text of plans, which Spark would cut short.
                     extra={"spark.driver.memory": "4g", "spark.sql.maxMetadataStringLength": "10000"})


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_untied(data_root, tmp_path_factory):
    """The odd tables with rows that tie on (key, loaded_at) but differ cut to
    one variant, so that "any one of the tied rows" picks the same row in
    Spark and in DuckDB.  Exact repeats and restatements stay."""
    import duckdb

    src = os.path.join(data_root, "odd")
    out = tmp_path_factory.mktemp("odd_untied")
    keys = {"web_events": "event_id", "web_events_late": "event_id", "conversions": "conversion_id",
            "ad_impressions": "impression_id"}
    con = duckdb.connect()
    for name, key in keys.items():
        con.execute(
            f"""COPY (SELECT t.* FROM read_parquet('{src}/{name}.parquet') t
                QUALIFY dense_rank() OVER (PARTITION BY {key}, loaded_at ORDER BY md5(CAST(t AS VARCHAR))) = 1)
                TO '{out}/{name}.parquet' (FORMAT parquet)"""
        )
    return str(out)
