"""Synthetic order jobs over a table folder's dimensions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderscope.operators import generate
from orderscope.plans import defaults as d
from orderscope.plans import storage
from orderscope.session import output_dir
from orderscope.sources.csv_io import read_order_csv, write_order_csv
from orderscope.sources.directory import parse_customer_directory
from orderscope.sources.tables import customer_directory, order_records, product_catalog, web_storefronts


def _dims(spark: SparkSession, tables_dir: str):
    directory = customer_directory(spark, tables_dir)
    customers = parse_customer_directory(directory)
    n = d.GENERATED_ORDERS_PER_CUSTOMER * directory.count()
    return n, customers, product_catalog(spark, tables_dir), web_storefronts(spark, tables_dir)


def _bounds():
    return (
        datetime.fromisoformat(d.GENERATION_START),
        datetime.fromisoformat(d.GENERATION_END),
    )


def generate_clean_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    n, customers, catalog, hosts = _dims(spark, tables_dir)
    start, end = _bounds()
    return generate.generate_orders(spark, n, customers, catalog, hosts, start, end, d.GENERATION_SEED)


def inject_order_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return generate.inject_errors(order_records(spark, tables_dir), d.ERROR_RATE, d.GENERATION_SEED)


def generate_dirty_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate, corrupt, store as headerless CSV (replacing earlier output)
    and return the stored orders read back with the declared schema."""
    n, customers, catalog, hosts = _dims(spark, tables_dir)
    start, end = _bounds()
    dirty = generate.generate_dirty_orders(
        spark, n, customers, catalog, hosts, start, end, d.GENERATION_SEED, d.ERROR_RATE
    )
    out = output_dir(spark, "generated_orders", storage.key_of(tables_dir))
    write_order_csv(dirty, out)
    return read_order_csv(spark, out)
