"""Order-table basics: exact de-duplication and distinct-order projections."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.schema import ORDER_COLUMNS

# Rows that a task may have to hold at once when it looks for repeats, and again when it then sorts them for a join.
ROWS_PER_TASK = 250_000


def spread_orders(orders: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The order table dealt by order id over tasks of bounded size.

    A compressed file can hold many millions of rows for one task, and nearly all of them
    differ, so grouping them where they are read would keep them all in its memory."""
    parts = -(-orders.count() // rows_per_task)
    return orders.repartition(parts, "order_id") if parts > 1 else orders


def comparable_rows(orders: DataFrame, columns: Iterable[str] = ORDER_COLUMNS) -> DataFrame:
    """The order id and the given columns.  A hash stands in for the columns left
    out, so that rows of one order that differ only there still differ."""
    left_out = [c for c in ORDER_COLUMNS if c not in ("order_id", *columns)]
    kept = [c for c in ORDER_COLUMNS if c not in left_out]
    # xxhash64 skips NULLs; which fields are missing has to count too.
    parts = [part for c in left_out for part in (F.col(c), F.col(c).isNull())]
    return orders.select(*kept, *([F.xxhash64(*parts).alias("left_out")] if parts else []))


def order_dedup(orders: DataFrame) -> DataFrame:
    """One row per distinct row of the order table (all 16 columns, NULLs
    equal); exact repeats collapse, rows that differ anywhere are kept."""
    return spread_orders(orders.select(*ORDER_COLUMNS)).distinct()


def distinct_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Distinct orders projected to ``order_id`` plus the given columns.

    The order table's rows that share an order_id are exact copies, so
    de-duplicating the projection that includes order_id equals projecting
    the de-duplicated table, while shuffling only the columns a query needs.
    """
    cols = ["order_id"] + [c for c in columns if c != "order_id"]
    return orders.select(*cols).distinct()


ORDER_DEDUP_SQL = "SELECT DISTINCT * FROM order_records"
