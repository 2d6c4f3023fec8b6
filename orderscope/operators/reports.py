"""Unit-sales reports: the data of the category, country and city charts.

Every report applies its own cleaning; there is no shared "clean" table,
because the reports deliberately disagree on which rows count:

* category and country reports need a category and a present, non-denied
  country;
* the city report needs a category and a city, and keeps a NULL country
  (NULL is not a denied value).

Sums are partial-aggregated before the shuffle, so a hot country or city
costs one partial row per map task rather than a skewed reducer.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.functions.predicates import not_denied, present


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select columns under display names (which may contain spaces)."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def drop_missing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows where any named column is NULL."""
    return df.where(present(*columns))


def exclude_values(df: DataFrame, column: str, denylist: Iterable[str]) -> DataFrame:
    """Drop rows whose value is denied; keep NULLs."""
    return df.where(not_denied(column, denylist))


def _units(df: DataFrame, keys: list[str], name: str = "quantity") -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("qty").cast("bigint").alias(name))


def category_units_raw(orders: DataFrame) -> DataFrame:
    """Units per category over every row; NULL is its own group."""
    units = _units(orders, ["product_category"], "products_sold")
    return project_rename(units, {"product_category": "category", "products_sold": "products_sold"})


def country_category_units_raw(orders: DataFrame) -> DataFrame:
    """Units per country and category over every row; denied and NULL
    countries are groups of their own."""
    units = _units(orders, ["country", "product_category"], "products_sold")
    return project_rename(units, {"country": "country", "product_category": "category", "products_sold": "products_sold"})


def country_report_rows(orders: DataFrame, denylist: Iterable[str]) -> DataFrame:
    """Rows the category and by-country reports count."""
    return exclude_values(drop_missing(orders, ["product_category", "country"]), "country", denylist)


def city_report_rows(orders: DataFrame, denylist: Iterable[str]) -> DataFrame:
    """Rows the by-city report counts: a NULL country is kept."""
    return exclude_values(drop_missing(orders, ["product_category", "city"]), "country", denylist)


def category_units(orders: DataFrame, denylist: Iterable[str]) -> DataFrame:
    """Units per product category: (product_category, quantity)."""
    rows = country_report_rows(orders.select("product_category", "country", "qty"), denylist)
    return _units(rows, ["product_category"])


def country_category_units(orders: DataFrame, denylist: Iterable[str]) -> DataFrame:
    """Units per country and category: (country, quantity, product_category)."""
    rows = country_report_rows(orders.select("product_category", "country", "qty"), denylist)
    return _units(rows, ["country", "product_category"]).select(
        "country", "quantity", "product_category"
    )


def city_category_units(orders: DataFrame, denylist: Iterable[str]) -> DataFrame:
    """Units per city and category: (city, quantity, product_category)."""
    rows = city_report_rows(
        orders.select("product_category", "city", "country", "qty"), denylist
    )
    return _units(rows, ["city", "product_category"]).select("city", "quantity", "product_category")


def country_category_rollup(orders: DataFrame, denylist: Iterable[str]) -> DataFrame:
    """Units per (country, category) with per-country subtotals and a total.

    The order rows are aggregated once to (country, category); the country
    subtotals and the grand total are sums over that small table (the three
    levels share one shuffle of order rows).  The total comes from a global
    aggregate, so it exists even when no row is kept.
    """
    rows = country_report_rows(orders.select("product_category", "country", "qty"), denylist)
    detail = rows.groupBy("country", "product_category").agg(F.sum("qty").cast("bigint").alias("quantity"))
    per_country = detail.groupBy("country").agg(F.sum("quantity").cast("bigint").alias("quantity"))
    total = detail.agg(F.sum("quantity").cast("bigint").alias("quantity"))
    null_text = F.lit(None).cast("string")
    return (
        detail.select(F.lit("detail").alias("level"), "country", "product_category", "quantity")
        .unionByName(per_country.select(F.lit("country").alias("level"), "country", null_text.alias("product_category"), "quantity"))
        .unionByName(total.select(F.lit("total").alias("level"), null_text.alias("country"), null_text.alias("product_category"), "quantity"))
    )


CATEGORY_UNITS_SQL = """
SELECT product_category, CAST(SUM(qty) AS BIGINT) AS quantity
FROM order_records
WHERE product_category IS NOT NULL AND country IS NOT NULL AND country NOT IN ('enya')
GROUP BY product_category
"""

COUNTRY_CATEGORY_UNITS_SQL = """
SELECT country, CAST(SUM(qty) AS BIGINT) AS quantity, product_category
FROM order_records
WHERE product_category IS NOT NULL AND country IS NOT NULL AND country NOT IN ('enya')
GROUP BY country, product_category
"""

CITY_CATEGORY_UNITS_SQL = """
SELECT city, CAST(SUM(qty) AS BIGINT) AS quantity, product_category
FROM order_records
WHERE product_category IS NOT NULL AND city IS NOT NULL
  AND (country IS NULL OR country NOT IN ('enya'))
GROUP BY city, product_category
"""

COUNTRY_CATEGORY_ROLLUP_SQL = """
WITH kept AS (
  SELECT country, product_category, qty FROM order_records
  WHERE product_category IS NOT NULL AND country IS NOT NULL AND country NOT IN ('enya')
)
SELECT 'detail' AS level, country, product_category, CAST(SUM(qty) AS BIGINT) AS quantity
FROM kept GROUP BY country, product_category
UNION ALL
SELECT 'country', country, NULL, CAST(SUM(qty) AS BIGINT) FROM kept GROUP BY country
UNION ALL
SELECT 'total', NULL, NULL, CAST(SUM(qty) AS BIGINT) FROM kept
"""

CATEGORY_UNITS_RAW_SQL = """
SELECT product_category AS category, CAST(SUM(qty) AS BIGINT) AS products_sold
FROM order_records GROUP BY product_category
"""

COUNTRY_CATEGORY_UNITS_RAW_SQL = """
SELECT country, product_category AS category, CAST(SUM(qty) AS BIGINT) AS products_sold
FROM order_records GROUP BY country, product_category
"""
