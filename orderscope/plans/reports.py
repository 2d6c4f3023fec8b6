"""The report questions over a table folder, with default parameters.

* Top-selling categories: ``category_units``, ``country_category_units``.
* Product popularity over the year: ``product_monthly_trends``,
  ``product_yearly_trends`` (and the single-slice helpers).
* Locations with most sales: ``city_category_units``.
* Times with most sales: ``sales_timeline``, ``country_sales_timeline``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderscope.operators import reports, timelines, trends
from orderscope.plans import defaults as d
from orderscope.sources.tables import order_records, product_catalog, sql_over_orders


def category_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_units(order_records(spark, tables_dir), d.DENYLIST)


def country_category_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.country_category_units(order_records(spark, tables_dir), d.DENYLIST)


def city_category_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.city_category_units(order_records(spark, tables_dir), d.DENYLIST)


def country_category_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.country_category_rollup(order_records(spark, tables_dir), d.DENYLIST)


def avg_qty_or_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.avg_qty_or_zero(
        order_records(spark, tables_dir), d.SLICE_PRODUCT, d.REPORT_YEAR, d.SLICE_MONTH
    )


def product_period_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.product_period_slice(order_records(spark, tables_dir), d.SLICE_PRODUCT, d.REPORT_YEAR)


def product_monthly_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.product_monthly_trends(order_records(spark, tables_dir), d.TREND_PRODUCTS, d.REPORT_YEAR)


def product_yearly_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.product_yearly_trends(order_records(spark, tables_dir), d.TREND_PRODUCTS, d.TREND_YEARS)


def all_products_monthly_avg_qty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.all_products_monthly_avg_qty(
        order_records(spark, tables_dir), product_catalog(spark, tables_dir), d.REPORT_YEAR
    )


def sales_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timelines.sales_timeline(order_records(spark, tables_dir), d.REPORT_YEAR)


def country_sales_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timelines.country_sales_timeline(order_records(spark, tables_dir), d.REPORT_YEAR, d.DENYLIST)


def timeline_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timelines.timeline_head(
        timelines.sales_timeline(order_records(spark, tables_dir), d.REPORT_YEAR), d.PREVIEW_ROWS
    )


def category_units_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_units_raw(order_records(spark, tables_dir))


def country_category_units_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.country_category_units_raw(order_records(spark, tables_dir))


def monthly_avg_qty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.monthly_avg_qty(order_records(spark, tables_dir), d.SLICE_PRODUCT, d.REPORT_YEAR)


def yearly_avg_qty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.yearly_avg_qty(order_records(spark, tables_dir), d.SLICE_PRODUCT, d.TREND_YEARS)


FAILED_VALUE_BY_WEBSITE = """
SELECT website, COUNT(*) AS failed_orders, ROUND(SUM(qty * product_price), 2) AS failed_value
FROM {sales} WHERE txn_success = :outcome GROUP BY website
"""


def failed_value_by_website(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose payment failed and their value, per website, as SQL over the orders."""
    return sql_over_orders(order_records(spark, tables_dir), FAILED_VALUE_BY_WEBSITE, {"outcome": "N"})


FAILED_VALUE_BY_WEBSITE_SQL = """
SELECT website, COUNT(*) AS failed_orders, ROUND(SUM(qty * product_price), 2) AS failed_value
FROM order_records WHERE txn_success = 'N' GROUP BY website
"""
