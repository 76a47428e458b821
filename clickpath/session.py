"""Spark session settings and the shared working folder.

Jobs that must cut lineage or store intermediate layers write under the folder
the cluster names in ``spark.checkpoint.dir``.  Only a local-mode session with
no such setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target size of a shuffle partition after adaptive coalescing.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def get_spark(master: str | None = None, app: str = "clickpath", shuffle_partitions: int | None = None,
              extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


TARGET_PARTITION_BYTES = 256 * 1024 * 1024


MAX_SHUFFLE_PARTITIONS = 100_000


def shuffle_partitions_for(input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES,
                           minimum: int = 8, maximum: int = MAX_SHUFFLE_PARTITIONS) -> int:
    """Shuffle partitions for a job reading ``input_bytes`` of compressed
    Parquet: enough that each partition holds about ``target_bytes`` after
    decompression (taken as three times the file size), so partitions fit in
    executor memory.  Adaptive execution coalesces small ones at run time,
    so erring high is cheap and erring low spills.  Capped at ``maximum``:
    shuffle bookkeeping grows with maps x partitions, and past the cap larger
    partitions spill to disk instead."""
    expanded = 3 * max(int(input_bytes), 0)
    return min(maximum, max(minimum, -(-expanded // target_bytes)))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``.  A local-mode session without the
    setting gets a fresh private folder; a cluster session without it is an
    error, since a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="clickpath-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run of one job."""
    return f"{checkpoint_root(spark)}/clickpath/{name}-{uuid.uuid4().hex[:12]}"
