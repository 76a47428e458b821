"""Storing pipeline layers as Parquet.

A *layer* is a folder of numbered versions (``v000001``, ``v000002``, ...),
optionally tagged with the run that wrote them (``v000003-<run>``).  Spark
marks a version complete with its ``_SUCCESS`` file when the write job
commits; readers take the newest complete version.  Rewriting a layer adds a
version, so a rerun or an upsert replaces the visible table without deleting
anything, and a write cut off half-way is never read: the next attempt takes
a new number.

Each version's schema is stored beside it, so a layer without rows reads back
as an empty table.

:func:`materialize` is the create-if-absent write: when the layer has a
complete version the request is skipped and nothing changes.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VERSION_PREFIX = "v"
#: Versions written by this process, which alone it may delete.
_written: set[str] = set()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


def versions(spark: SparkSession, root: str) -> list[tuple[int, str, bool]]:
    """(number, tag, complete) of each version folder, oldest first."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        number, _, tag = name[len(VERSION_PREFIX):].partition("-")
        if st.isDirectory() and name.startswith(VERSION_PREFIX) and number.isdigit():
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
            out.append((int(number), tag, done))
    return sorted(out)


def version_path(root: str, number: int, tag: str = "") -> str:
    suffix = f"-{tag}" if tag else ""
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{number:06d}{suffix}"


def current_version(spark: SparkSession, root: str, tag: str | None = None,
                    before: str | None = None) -> str | None:
    """Path of the newest complete version of a layer, or None.  ``tag``
    keeps only versions with that tag; ``before`` only versions whose tag
    sorts before it."""
    done = [(n, t) for n, t, ok in versions(spark, root)
            if ok and (tag is None or t == tag) and (before is None or t < before)]
    return version_path(root, *done[-1]) if done else None


def laid_out(df: DataFrame, date_col: str | None = None, date_of: str | None = None,
             sort_by: tuple = (), gathered: bool = False) -> DataFrame:
    """Arrange rows for a layout partitioned by a date and sorted within files.

    Rows are gathered by date, and a busy date is split over several tasks by
    its measured size, so the input is read once and a task touches few date
    folders.  Sort keys are column names or expressions.  Rows read from a layer
    of the same layout are ``gathered`` already and aren't exchanged again.
    """
    if date_col:
        df = df.withColumn(date_col, F.to_date(F.col(date_of)))
        df = df if gathered else df.hint("rebalance", date_col)
    keys = ([date_col] if date_col else []) + list(sort_by)
    return df.sortWithinPartitions(*keys) if keys else df


def write_parquet(df: DataFrame, path: str, date_col: str | None = None, date_of: str | None = None,
                  sort_by: tuple[str, ...] = (), mode: str = "errorifexists", gathered: bool = False) -> None:
    arranged = laid_out(df, date_col, date_of, sort_by, gathered)
    writer = arranged.write.mode(mode)
    if date_col:
        writer = writer.partitionBy(date_col)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, columns: list[str], schema=None) -> DataFrame:
    """Read a stored table back with exactly ``columns`` (partition folders
    dropped).  With ``schema`` an empty table reads back as zero rows."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path).select(*columns)


def store_and_read(df: DataFrame, path: str, date_col: str | None = None, date_of: str | None = None,
                   sort_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` to a new ``path`` and return the stored table."""
    write_parquet(df, path, date_col, date_of, sort_by)
    return read_parquet(df.sparkSession, path, df.columns, df.schema)


def _schema_file(version: str) -> str:
    root, _, name = version.rpartition("/")
    return f"{root}/schemas/{name}.json"


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of a small text file, or None if there is none."""
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p, _ = _fs(spark, path)
    out = fs.create(p)
    try:
        out.write(text.encode())
    finally:
        out.close()


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``."""
    fs, p, _ = _fs(spark, path)
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()] if fs.exists(p) else []


def size(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path``; 0 if there is nothing."""
    fs, p, _ = _fs(spark, path)
    return fs.getContentSummary(p).getLength() if fs.exists(p) else 0


def stored_schema(spark: SparkSession, version: str) -> StructType | None:
    """The schema a version was written with, if it was stored."""
    text = read_text(spark, _schema_file(version))
    return StructType.fromJson(json.loads(text)) if text else None


def next_version(spark: SparkSession, root: str, tag: str = "") -> str:
    """The path of a layer's next version, which no earlier write has used."""
    taken = [n for n, _, _ in versions(spark, root)]
    return version_path(root, (taken[-1] + 1) if taken else 1, tag)


def publish(df: DataFrame, root: str, date_col: str | None = None, date_of: str | None = None,
            sort_by: tuple[str, ...] = (), tag: str = "", gathered: bool = False) -> str:
    """Write ``df`` as the next version of the layer at ``root``; return its path.

    ``gathered`` is as in :func:`laid_out`.
    """
    path = next_version(df.sparkSession, root, tag)
    write_text(df.sparkSession, _schema_file(path), df.schema.json())
    _written.add(path)
    write_parquet(df, path, date_col, date_of, sort_by, gathered=gathered)
    return path


def drop_older(spark: SparkSession, root: str) -> list[str]:
    """Delete all versions of a layer but the newest complete one.

    Only versions that this process wrote are deleted; the paths of others are returned.
    """
    current = current_version(spark, root)
    older = [version_path(root, number, tag) for number, tag, _ in versions(spark, root)]
    older = [path for path in older if path != current]
    for path in _written.intersection(older):
        for made in (path, _schema_file(path)):
            fs, p, _ = _fs(spark, made)
            fs.delete(p, True)
        _written.discard(path)
    return [path for path in older if exists(spark, path)]


def read_layer(spark: SparkSession, root: str, columns: list[str], schema=None, tag: str | None = None) -> DataFrame:
    path = current_version(spark, root, tag)
    if path is None:
        raise FileNotFoundError(f"no complete version under {root}")
    return read_parquet(spark, path, columns, schema or stored_schema(spark, path))


def materialize(df: DataFrame, root: str, date_col: str | None = None, date_of: str | None = None,
                sort_by: tuple[str, ...] = ()) -> bool:
    """Store ``df`` as the layer at ``root`` unless it is stored already.

    Returns True when written.  A complete version is left untouched, so a
    rerun keeps earlier results; what a stopped write left does not count.
    """
    if current_version(df.sparkSession, root) is not None:
        return False
    publish(df, root, date_col, date_of, sort_by)
    return True
