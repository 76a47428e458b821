"""Building small feed tables in tests from a few named columns."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from clickpath import schemas


def ts(text: str) -> dt.datetime:
    """'2024-03-01 10:00:00[.ffffff]' as a naive datetime."""
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return dt.datetime.strptime(text, fmt)


def feed(spark, table: str, rows: list[dict]):
    """A DataFrame with the landing schema of ``table``; unnamed columns are NULL."""
    names = schemas.column_names(table)
    out = []
    for r in rows:
        unknown = set(r) - set(names)
        assert not unknown, unknown
        vals = []
        for c in schemas.LANDING[table]:
            v = r.get(c.name)
            if isinstance(v, str) and c.dtype.typeName() == "timestamp_ntz":
                v = ts(v)
            if isinstance(v, (int, float)) and c.dtype.typeName() == "decimal":
                v = Decimal(str(v))
            vals.append(v)
        out.append(tuple(vals))
    return spark.createDataFrame(out, schemas.struct_type(table))
