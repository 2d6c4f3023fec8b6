"""Data-quality and dimension-consistency jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderscope.operators import dimensions, orders, quality
from orderscope.plans import defaults as d
from orderscope.sources import directory
from orderscope.sources.tables import customer_directory, order_records, product_catalog


def order_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.order_dedup(order_records(spark, tables_dir))


def column_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.column_quality_profile(order_records(spark, tables_dir))


def dirty_row_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dirty_row_share(order_records(spark, tables_dir))


def report_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.report_filter_audit(order_records(spark, tables_dir), d.DENYLIST, d.REPORT_YEAR)


def country_typo_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.country_typo_candidates(order_records(spark, tables_dir))


def city_variant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.city_variant_groups(order_records(spark, tables_dir))


def parse_customer_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return directory.parse_customer_directory(customer_directory(spark, tables_dir))


def directory_entry_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.directory_entry_issues(customer_directory(spark, tables_dir))


def repair_orders_from_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.repair_orders_from_dimensions(
        order_records(spark, tables_dir), customer_directory(spark, tables_dir), product_catalog(spark, tables_dir)
    )


def orphan_order_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.orphan_order_references(
        order_records(spark, tables_dir), customer_directory(spark, tables_dir), product_catalog(spark, tables_dir)
    )


def order_directory_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.order_directory_mismatches(
        order_records(spark, tables_dir), customer_directory(spark, tables_dir)
    )


def attach_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's customer id with the directory's name, city and country."""
    orders = order_records(spark, tables_dir).select("order_id", "customer_id")
    customers = directory.parse_customer_directory(customer_directory(spark, tables_dir))
    return dimensions.attach_customer(orders, customers)
