"""Reproducible random draws keyed by row identity.

``rand(seed)`` depends on how rows are split into partitions.  These draws
hash ``(seed, tag, key)`` with xxhash64 instead, so the same arguments give
the same value for a row at any partitioning and on any cluster; each kind
of draw uses its own tag so draws are independent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderscope.session import shared_dir

_MANTISSA = (1 << 53) - 1


def keyed_hash(seed: int, tag: str, key: str | Column) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(F.lit(int(seed)), F.lit(tag), k)


def uniform01(seed: int, tag: str, key: str | Column) -> Column:
    """A uniform double in [0, 1) from 53 bits of the keyed hash."""
    return (F.shiftright(keyed_hash(seed, tag, key), 11).bitwiseAND(F.lit(_MANTISSA))) / F.lit(float(1 << 53))


def with_copy_key(df: DataFrame, key: str, name: str) -> DataFrame:
    """Add ``name``, a key for draws that tells repeated rows apart.

    It is made of ``key`` and the number of the row among those that share it, so
    copies draw independently and the files a table is split into do not matter.
    """
    copies = Window.partitionBy(key).orderBy(F.xxhash64(*df.columns))
    return df.withColumn(name, F.xxhash64(F.col(key), F.row_number().over(copies)))


def draw_index(seed: int, tag: str, key: str | Column, n: int | Column) -> Column:
    """A uniform integer in 0..n-1."""
    m = F.lit(n) if isinstance(n, int) else n
    return F.pmod(keyed_hash(seed, tag, key), m.cast("bigint"))


def draw_int(seed: int, tag: str, key: str | Column, lo: int, hi: int) -> Column:
    """A uniform integer in lo..hi, both ends included."""
    return F.lit(lo) + draw_index(seed, tag, key, hi - lo + 1)


def draw_choice(seed: int, tag: str, key: str | Column, values: Sequence[str]) -> Column:
    """A uniform pick from a list of literal values."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (draw_index(seed, tag, key, len(values)) + 1).cast("int"))


def dense_index(df: DataFrame, key: str, name: str = "idx", partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` = 0-based rank of ``key`` (keys must be unique).

    Range-partitions by the key and sorts each partition; a row's rank is
    its position in its partition plus the sizes of all earlier partitions.
    Only one row per partition is combined across partitions, so no task
    sees the whole table.  Rows and positions are checkpointed before they are
    counted: a second evaluation could draw other range bounds.
    """
    shared_dir(df.sparkSession)
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ordered = df.repartitionByRange(n, key).sortWithinPartitions(key)
    ordered = ordered.withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.withColumn("_pid", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    ).checkpoint()
    sizes = ordered.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = sizes.withColumn(
        "_off",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_off")
    return (
        # One row per partition: bounded by the partition count.
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + F.col("_pos")).cast("bigint"))
        .drop("_mid", "_pid", "_pos", "_off")
    )
