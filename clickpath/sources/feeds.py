"""Reading the raw feeds and fitting them to the landing schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath import schemas
from clickpath.functions.time import ntz


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A feed stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def conform(df: DataFrame, table: str, now: dt.datetime | None = None, by: str = "position") -> DataFrame:
    """Fit ``df`` to the landing schema of ``table``.

    ``by="position"`` maps source columns onto landing columns in order, as an
    ``INSERT ... SELECT *`` does; ``by="name"`` matches them by name.  Values
    are cast to the landing types, never trimmed or cut.  Landing columns the
    source omits take their default: ``loaded_at`` the load time ``now`` and
    ``was_clicked`` false; others NULL.  A NULL the source does give stays NULL.
    """
    cols = schemas.LANDING[table]
    now_col = ntz(now) if now is not None else F.localtimestamp()
    src = df.columns
    if by == "position" and len(src) > len(cols):
        raise ValueError(f"{table}: source has {len(src)} columns, landing table {len(cols)}")
    out = []
    for i, c in enumerate(cols):
        if by == "position":
            present = i < len(src)
            expr = F.col(f"`{src[i]}`") if present else None
        else:
            present = c.name in src
            expr = F.col(c.name) if present else None
        if not present:
            if c.default == "now":
                expr = now_col
            elif c.default == "false":
                expr = F.lit(False)
            else:
                expr = F.lit(None)
        out.append(expr.cast(c.dtype).alias(c.name))
    return df.select(*out)


def read_feed(spark: SparkSession, path: str, table: str, now: dt.datetime | None = None,
              by: str = "position") -> DataFrame:
    """Read a parquet feed and fit it to the landing schema of ``table``."""
    return conform(spark.read.parquet(path), table, now=now, by=by)
