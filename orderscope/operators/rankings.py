"""Rankings over aggregated sales: best sellers and leading cities.

Ranks are computed after aggregation, so each window partition holds one
row per product (or city) of a category, not the order rows behind it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderscope.operators.reports import city_category_units
from orderscope.functions.predicates import present


def top_products_per_category(orders: DataFrame, k: int = 10) -> DataFrame:
    """(product_category, product_name, units, rank) for every product whose
    competition rank within its category is at most k; ties share a rank."""
    units = (
        orders.where(present("product_category", "product_name"))
        .groupBy("product_category", "product_name")
        .agg(F.sum("qty").cast("bigint").alias("units"))
    )
    w = Window.partitionBy("product_category").orderBy(F.col("units").desc())
    ranked = units.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("product_category", "product_name", "units", "rank")


def top_city_per_category(orders: DataFrame, denylist: Iterable[str]) -> DataFrame:
    """(product_category, city, quantity): every city whose units equal its
    category's maximum under the by-city report's filters."""
    per_city = city_category_units(orders, denylist)
    # A rank limit lets Spark drop all but the leaders before the shuffle.
    place = F.rank().over(Window.partitionBy("product_category").orderBy(F.col("quantity").desc()))
    return per_city.withColumn("_place", place).where(F.col("_place") == 1).select("product_category", "city", "quantity")


TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH u AS (
  SELECT product_category, product_name, CAST(SUM(qty) AS BIGINT) AS units FROM order_records
  WHERE product_category IS NOT NULL AND product_name IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, CAST(RANK() OVER (PARTITION BY product_category ORDER BY units DESC) AS INTEGER) AS rank FROM u
)
SELECT product_category, product_name, units, rank FROM r WHERE rank <= 10
"""

TOP_CITY_PER_CATEGORY_SQL = """
WITH u AS (
  SELECT city, product_category, CAST(SUM(qty) AS BIGINT) AS quantity FROM order_records
  WHERE product_category IS NOT NULL AND city IS NOT NULL
    AND (country IS NULL OR country NOT IN ('enya'))
  GROUP BY 1, 2
)
SELECT product_category, city, quantity FROM u
WHERE quantity = (SELECT MAX(quantity) FROM u u2 WHERE u2.product_category = u.product_category)
"""
