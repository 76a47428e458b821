"""Running Python over a table's columns in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Rows turned into Python objects at a time; bounds memory when texts are long.
ROWS_AT_ONCE = 256


def map_rows(df: DataFrame, fn: Callable[..., Iterable[tuple]], schema: str) -> DataFrame:
    """Apply ``fn`` to a few hundred rows at a time.

    ``fn`` gets one list per column of ``df`` and yields result rows as tuples
    in the order of ``schema``.  No rows give no rows.
    """
    out = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                rows = list(fn(*(c.to_pylist() for c in part.columns)))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, f.type) for c, f in zip(zip(*rows), out)], schema=out)

    return df.mapInArrow(run, schema)


def with_results(df: DataFrame, column: str, fn: Callable[[list], Iterable[tuple]], schema: str,
                 keep: tuple[str, ...]) -> DataFrame:
    """``keep`` columns of every row and, after them, what ``fn`` makes of ``column``.

    ``fn`` gets the values of a few hundred rows at a time and yields one tuple for each,
    in the order of ``schema``.  Only ``column`` goes to Python and only the results come
    back, so kept columns may be long.
    """
    out = to_arrow_schema(StructType.fromDDL(schema))

    def run(values: pa.Array) -> pa.Array:
        rows = [row for start in range(0, len(values), ROWS_AT_ONCE)
                for row in fn(values.slice(start, ROWS_AT_ONCE).to_pylist())]
        columns = zip(*rows) if rows else [()] * len(out)
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, out)], fields=list(out))

    # Spark would run a deterministic function again for every filter on its results.
    results = F.arrow_udf(run, schema).asNondeterministic()(F.col(column))
    return df.select(*keep, results.alias("_results")).select(*keep, *(f"_results.{f.name}" for f in out))


def runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of consecutive rows in which no run of equal ``keys`` is cut.

    The rows must arrive sorted by ``keys``.  A table holds whole runs only,
    so memory follows the longest run plus one batch.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = batch.num_rows - 1
        end = [batch.column(k)[last].as_py() for k in keys]
        cut = last
        while cut >= 0 and [batch.column(k)[cut].as_py() for k in keys] == end:
            cut -= 1
        if cut < 0 and held and [held[-1].column(k)[held[-1].num_rows - 1].as_py() for k in keys] == end:
            held.append(batch)
            continue
        # What is held ends with one unfinished run; it is whole once rows of
        # another key have been seen.
        whole = [*held, batch.slice(0, cut + 1)]
        if sum(b.num_rows for b in whole):
            yield pa.Table.from_batches(whole)
        held = [batch.slice(cut + 1)]
    if held:
        yield pa.Table.from_batches(held)
