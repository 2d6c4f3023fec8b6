"""Sales timelines: the orders of a year in time order.

The sort is part of the result.  Ties on time are broken on the remaining
output columns so the order is total.  ``timeline_head`` uses
``orderBy(...).limit(n)``, which Spark plans as a per-partition top-n and a
final merge (TakeOrderedAndProject) rather than a full sort.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.functions.predicates import in_period, not_denied


def filter_period(orders: DataFrame, year: int, month: int | None = None) -> DataFrame:
    """Rows whose datetime lies in a calendar year or month; NULL times drop."""
    return orders.where(in_period("datetime", year, month))


def _spread(df: DataFrame) -> F.Column:
    """A last sort key that splits runs of rows tied on the output columns
    across range partitions.  Tied rows are interchangeable in the result,
    so the stated order is kept, while a busy instant (a bulk import at one
    timestamp) no longer lands in a single sort task."""
    return F.xxhash64("order_id") if "order_id" in df.columns else F.lit(0)


def sales_timeline(orders: DataFrame, year: int) -> DataFrame:
    """(datetime, qty) of every order of the year, by time then qty."""
    rows = filter_period(orders, year)
    return rows.orderBy("datetime", "qty", _spread(rows)).select("datetime", "qty")


def country_sales_timeline(orders: DataFrame, year: int, denylist: Iterable[str]) -> DataFrame:
    """(datetime, qty, country) of the year's orders with a present,
    non-denied country; ordered by time, then qty, then country."""
    rows = filter_period(orders, year).where(
        F.col("country").isNotNull() & not_denied("country", denylist)
    )
    return rows.orderBy("datetime", "qty", "country", _spread(rows)).select("datetime", "qty", "country")


def timeline_head(timeline: DataFrame, n: int = 20) -> DataFrame:
    """The first n rows of a timeline in its order (what a preview prints)."""
    return timeline.orderBy(*timeline.columns).limit(n)


SALES_TIMELINE_SQL = """
SELECT datetime, qty FROM order_records
WHERE datetime >= TIMESTAMP '2021-01-01' AND datetime < TIMESTAMP '2022-01-01'
ORDER BY datetime, qty
"""

COUNTRY_SALES_TIMELINE_SQL = """
SELECT datetime, qty, country FROM order_records
WHERE datetime >= TIMESTAMP '2021-01-01' AND datetime < TIMESTAMP '2022-01-01'
  AND country IS NOT NULL AND country NOT IN ('enya')
ORDER BY datetime, qty, country
"""

TIMELINE_HEAD_SQL = """
SELECT datetime, qty FROM order_records
WHERE datetime >= TIMESTAMP '2021-01-01' AND datetime < TIMESTAMP '2022-01-01'
ORDER BY datetime, qty
LIMIT 20
"""
