"""Session helpers: shared storage for checkpoints and job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without
    one gets a fresh folder of its own; a cluster session must name one,
    because a machine-local folder is not visible to other executors.
    """
    path = spark.conf.get(_CHECKPOINT_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="orderscope-")
        spark.conf.set(_CHECKPOINT_KEY, path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder under the shared folder for a job's written output."""
    return "/".join([shared_dir(spark), "orderscope", *parts])


def scratch_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the shared folder, unique to this call."""
    return "/".join([shared_dir(spark), "orderscope", "scratch", *parts, uuid.uuid4().hex])


def ship_by_value(module_name: str) -> None:
    """Pickle a module's functions by value when Spark sends them to Python
    workers, so executors need not have this package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def scale_settings(input_bytes: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings for a job reading about ``input_bytes``.

    Shuffle partitions are sized so each holds about
    ``target_partition_bytes`` before adaptive execution coalesces small
    ones; adaptive skew handling splits partitions of hot keys in joins;
    scans split files into ``target_partition_bytes`` pieces.  Apply with
    ``SparkSession.builder.config(map=...)`` or ``spark.conf.set``.
    """
    partitions = max(200, -(-int(input_bytes) // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.parquet.filterPushdown": "true",
    }
