"""Parquet tables of an order-analytics deployment.

A deployment keeps one Parquet dataset per table under a common folder,
``<tables_dir>/<name>.parquet``.  Readers select columns explicitly so that
the scan's ReadSchema holds only what a query touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderscope.schema import ORDER_COLUMNS

ORDER_RECORDS = "order_records"
ORDER_FEED_LINES = "order_feed_lines"
CUSTOMER_DIRECTORY = "customer_directory"
PRODUCT_CATALOG = "product_catalog"
WEB_STOREFRONTS = "web_storefronts"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed order fact table, 16 columns in their fixed order."""
    return read_table(spark, tables_dir, ORDER_RECORDS).select(*ORDER_COLUMNS)


def order_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw landed CSV lines: file_name, line_no, line, received_at."""
    return read_table(spark, tables_dir, ORDER_FEED_LINES).select(
        "file_name", "line_no", "line", "received_at"
    )


def customer_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw directory entries: customer_id, entry (``name,city,country``)."""
    return read_table(spark, tables_dir, CUSTOMER_DIRECTORY).select("customer_id", "entry")


def product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PRODUCT_CATALOG).select(
        "product_id", "product_name", "product_category", "slot", "product_price"
    )


def web_storefronts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, WEB_STOREFRONTS).select("site_id", "host")


def sql_over_orders(orders: DataFrame, query: str, args: dict | None = None) -> DataFrame:
    """Run Spark SQL over an order DataFrame, which the query calls ``{sales}``;
    ``args`` binds named parameters (``:name``) instead of pasting values into
    the text.  The session's own views are left alone."""
    return orders.sparkSession.sql(query, args=args, sales=orders)


CATALOG_SCHEMA = "product_category string, slot int, product_id bigint, product_name string, product_price double"


def catalog_from_rows(spark: SparkSession, rows) -> DataFrame:
    """A product catalog from literal (category, slot, id, name, price) rows."""
    return spark.createDataFrame(list(rows), CATALOG_SCHEMA)
