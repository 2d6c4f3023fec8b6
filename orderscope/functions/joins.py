"""Joins against dimension tables.

A dimension is broadcast only when its row count, measured before the
join, is within a bound; otherwise the join is left to a shuffle (sort-merge
with adaptive skew splitting), so a dimension that grows with the data never
ends up replicated to every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimensions up to this many rows are broadcast.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, rows: int | None = None) -> DataFrame:
    """``broadcast(dim)`` when it has at most ``max_rows`` rows, else ``dim``.
    ``rows`` is the dimension's row count when the caller already knows it."""
    n = rows if rows is not None else dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on,
    how: str = "left",
    max_rows: int = BROADCAST_MAX_ROWS,
    rows: int | None = None,
) -> DataFrame:
    return fact.join(bounded_broadcast(dim, max_rows, rows), on, how)
