"""Sketches, samples and graph measures over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderscope.functions.draws import with_copy_key
from orderscope.operators import active_customers, copurchase, patterns, sketches
from orderscope.plans import defaults as d
from orderscope.session import scratch_dir
from orderscope.sources.tables import order_records, product_catalog


def approx_distinct_customers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_customers_by_country(order_records(spark, tables_dir))


def approx_qty_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_qty_quantiles_by_category(order_records(spark, tables_dir))


def heavy_hitter_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.heavy_hitter_products(order_records(spark, tables_dir), d.HEAVY_HITTER_SUPPORT)


def sampled_category_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample keyed by order id and copy number, so repeated rows are drawn independently."""
    rows = with_copy_key(order_records(spark, tables_dir), "order_id", "_copy_key")
    return sketches.sampled_category_units(
        rows, d.SAMPLE_FRACTION, d.SAMPLE_SEED, d.DENYLIST, identity=("_copy_key",)
    )


def customer_copurchase_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return copurchase.customer_copurchase_pairs(order_records(spark, tables_dir), d.MIN_PAIR_CUSTOMERS)


def copurchase_product_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return copurchase.copurchase_product_rank(
        order_records(spark, tables_dir), product_catalog(spark, tables_dir), d.RANK_DAMPING
    )


def active_customers_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly, monthly and yearly active customers of every date, from stored daily summaries."""
    path = scratch_dir(spark, "daily_customers")
    active_customers.add_daily_customers(order_records(spark, tables_dir), path)
    return active_customers.active_customers(active_customers.read_daily_customers(spark, path), d.ACTIVE_DAYS)


def product_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patterns.product_bundles(order_records(spark, tables_dir))


def next_product_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patterns.next_product_sequences(order_records(spark, tables_dir))
