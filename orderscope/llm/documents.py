"""Shared steps of the operators over documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderscope.session import scratch_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes a table to the shared folder once and returns it read back.

    What follows reads the files, so a lost executor costs no recomputation
    and a table used twice is computed once.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(df: DataFrame, text: str) -> Column:
    """A text column as UTF-8 bytes, for Arrow code that works on bytes."""
    return df[text].cast("string").cast("binary")


def parts_for(rows: int, per_part: int) -> int:
    return max(1, -(-int(rows) // per_part))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, also when the body
    uses it inside the lambda of a higher-order function."""
    return F.transform(F.array(value), body)[0]
