"""Product popularity trends: mean units per order by month or year.

A series is zero-filled: every requested (product, period) gets a row, 0.0
when it has no orders.  All products and periods come from one filtered
scan and one grouped aggregation; the (product, period) spine is built from
the arguments with ``explode`` and left-joined to the aggregate, whose size
is bounded by products x periods.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.functions.periods import month_label_of, name_spine, with_months, with_values, year_label
from orderscope.functions.predicates import in_period, in_range, period_bounds


def avg_qty_or_zero(orders: DataFrame, product: str, year: int, month: int) -> DataFrame:
    """One row (avg_qty): mean qty of a product in one calendar month, 0.0 if none."""
    slice_ = orders.where(
        (F.col("product_name") == F.lit(product)) & in_period("datetime", year, month)
    )
    return slice_.agg(F.coalesce(F.avg("qty"), F.lit(0.0)).alias("avg_qty"))


def product_period_slice(orders: DataFrame, product: str, year: int, month: int | None = None) -> DataFrame:
    """(datetime, qty) of one exactly named product within a year or month."""
    return orders.where(
        (F.col("product_name") == F.lit(product)) & in_period("datetime", year, month)
    ).select("datetime", "qty")


def _monthly_means(orders: DataFrame, year: int, products: list[str] | None) -> DataFrame:
    rows = orders.where(in_period("datetime", year))
    if products is not None:
        rows = rows.where(F.col("product_name").isin(products))
    return rows.groupBy("product_name", F.month("datetime").alias("month")).agg(
        F.avg("qty").alias("_avg")
    )


def _fill_monthly(spine: DataFrame, means: DataFrame, year: int) -> DataFrame:
    return spine.join(means, ["product_name", "month"], "left").select(
        "product_name",
        month_label_of(year, F.col("month")).alias("period"),
        F.coalesce(F.col("_avg"), F.lit(0.0)).alias("avg_qty"),
    )


def product_monthly_trends(orders: DataFrame, products: Iterable[str], year: int) -> DataFrame:
    """(product_name, period 'yyyy-MM', avg_qty): 12 rows per listed product."""
    names = list(dict.fromkeys(products))
    spark = orders.sparkSession
    spine = with_months(name_spine(spark, names))
    return _fill_monthly(spine, _monthly_means(orders, year, names), year)


def monthly_avg_qty(orders: DataFrame, product: str, year: int) -> DataFrame:
    """(period, avg_qty) for one product: the one-product case of the trends."""
    return product_monthly_trends(orders, [product], year).drop("product_name")


def product_yearly_trends(orders: DataFrame, products: Iterable[str], years: Iterable[int]) -> DataFrame:
    """(product_name, period 'yyyy', avg_qty): one row per product and listed year."""
    names = list(dict.fromkeys(products))
    year_list = sorted(set(int(y) for y in years))
    spark = orders.sparkSession
    spine = with_values(name_spine(spark, names), year_list, "year")
    if year_list:
        lo, _ = period_bounds(year_list[0])
        _, hi = period_bounds(year_list[-1])
        rows = orders.where(in_range("datetime", lo, hi))
    else:
        rows = orders.limit(0)
    means = (
        rows.where(F.col("product_name").isin(names))
        .groupBy("product_name", F.year("datetime").alias("year"))
        .agg(F.avg("qty").alias("_avg"))
    )
    return spine.join(means, ["product_name", "year"], "left").select(
        "product_name",
        year_label(F.col("year")).alias("period"),
        F.coalesce(F.col("_avg"), F.lit(0.0)).alias("avg_qty"),
    )


def yearly_avg_qty(orders: DataFrame, product: str, years: Iterable[int]) -> DataFrame:
    return product_yearly_trends(orders, [product], years).drop("product_name")


def all_products_monthly_avg_qty(orders: DataFrame, catalog: DataFrame, year: int) -> DataFrame:
    """Zero-filled monthly means for every distinct catalog product name.

    The catalog is a dimension; its names drive the spine.  The aggregate
    covers every product name in the orders of the year and is joined to the
    spine, so names outside the catalog drop out at the join.
    """
    spine = with_months(catalog.select("product_name").distinct())
    return _fill_monthly(spine, _monthly_means(orders, year, None), year)


_PRODUCTS_SQL_LIST = """('Mop'), ('Cutting board'), ('USB hub'), ('Notebook, A5 "dot grid"'), ('Crème brûlée torch')"""

AVG_QTY_OR_ZERO_SQL = """
SELECT COALESCE(AVG(qty), 0.0)::DOUBLE AS avg_qty
FROM order_records
WHERE product_name = 'Mop'
  AND datetime >= TIMESTAMP '2021-01-01 00:00:00' AND datetime < TIMESTAMP '2021-02-01 00:00:00'
"""

PRODUCT_PERIOD_SLICE_SQL = """
SELECT datetime, qty FROM order_records
WHERE product_name = 'Mop'
  AND datetime >= TIMESTAMP '2021-01-01 00:00:00' AND datetime < TIMESTAMP '2022-01-01 00:00:00'
"""

PRODUCT_MONTHLY_TRENDS_SQL = f"""
WITH p(product_name) AS (VALUES {_PRODUCTS_SQL_LIST}),
m AS (SELECT UNNEST(range(1, 13)) AS month),
a AS (
  SELECT product_name, month(datetime) AS month, AVG(qty) AS avg_qty FROM order_records
  WHERE datetime >= TIMESTAMP '2021-01-01' AND datetime < TIMESTAMP '2022-01-01'
  GROUP BY 1, 2
)
SELECT p.product_name, printf('2021-%02d', m.month) AS period, COALESCE(a.avg_qty, 0.0)::DOUBLE AS avg_qty
FROM p CROSS JOIN m LEFT JOIN a ON a.product_name = p.product_name AND a.month = m.month
"""

PRODUCT_YEARLY_TRENDS_SQL = f"""
WITH p(product_name) AS (VALUES {_PRODUCTS_SQL_LIST}),
y AS (SELECT UNNEST(range(2010, 2023)) AS year),
a AS (
  SELECT product_name, year(datetime) AS year, AVG(qty) AS avg_qty FROM order_records
  WHERE datetime IS NOT NULL GROUP BY 1, 2
)
SELECT p.product_name, CAST(y.year AS VARCHAR) AS period, COALESCE(a.avg_qty, 0.0)::DOUBLE AS avg_qty
FROM p CROSS JOIN y LEFT JOIN a ON a.product_name = p.product_name AND a.year = y.year
WHERE y.year <> 2020
"""

ALL_PRODUCTS_MONTHLY_AVG_QTY_SQL = """
WITH p AS (SELECT DISTINCT product_name FROM product_catalog),
m AS (SELECT UNNEST(range(1, 13)) AS month),
a AS (
  SELECT product_name, month(datetime) AS month, AVG(qty) AS avg_qty FROM order_records
  WHERE datetime >= TIMESTAMP '2021-01-01' AND datetime < TIMESTAMP '2022-01-01'
  GROUP BY 1, 2
)
SELECT p.product_name, printf('2021-%02d', m.month) AS period, COALESCE(a.avg_qty, 0.0)::DOUBLE AS avg_qty
FROM p CROSS JOIN m LEFT JOIN a ON a.product_name = p.product_name AND a.month = m.month
"""

MONTHLY_AVG_QTY_SQL = """
WITH m AS (SELECT UNNEST(range(1, 13)) AS month),
a AS (
  SELECT month(datetime) AS month, AVG(qty) AS avg_qty FROM order_records
  WHERE product_name = 'Mop' AND datetime >= TIMESTAMP '2021-01-01' AND datetime < TIMESTAMP '2022-01-01'
  GROUP BY 1
)
SELECT printf('2021-%02d', m.month) AS period, COALESCE(a.avg_qty, 0.0)::DOUBLE AS avg_qty
FROM m LEFT JOIN a ON a.month = m.month
"""

YEARLY_AVG_QTY_SQL = """
WITH y AS (SELECT UNNEST(range(2010, 2023)) AS year),
a AS (
  SELECT year(datetime) AS year, AVG(qty) AS avg_qty FROM order_records
  WHERE product_name = 'Mop' AND datetime IS NOT NULL GROUP BY 1
)
SELECT CAST(y.year AS VARCHAR) AS period, COALESCE(a.avg_qty, 0.0)::DOUBLE AS avg_qty
FROM y LEFT JOIN a ON a.year = y.year WHERE y.year <> 2020
"""
