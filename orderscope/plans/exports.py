"""Exports of the order table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderscope.plans import storage
from orderscope.session import output_dir
from orderscope.sources.csv_io import order_csv_lines, write_order_csv
from orderscope.sources.tables import order_records


def export_order_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the order table as a headerless CSV folder (replacing earlier
    output) under the shared folder and return its records, one for each row
    also where a text holds a line break."""
    out = output_dir(spark, "order_csv", storage.key_of(tables_dir))
    orders = order_records(spark, tables_dir)
    write_order_csv(orders, out)
    return order_csv_lines(orders)
