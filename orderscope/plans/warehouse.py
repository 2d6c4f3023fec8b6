"""The order warehouse: merged and repaired orders, stored by month under a name for SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.functions.periods import month_label
from orderscope.operators.dimensions import repair_orders_from_dimensions
from orderscope.operators.feed_ops import upsert_feed_into_orders
from orderscope.operators.orders import order_dedup
from orderscope.plans import storage
from orderscope.plans.feed import parsed_once
from orderscope.schema import ORDER_COLUMNS
from orderscope.session import output_dir
from orderscope.sources import feed
from orderscope.sources.tables import customer_directory, order_feed_lines, order_records, product_catalog

WAREHOUSE_TABLE = "order_warehouse"


def store_by_month(orders: DataFrame, table: str, path: str) -> None:
    """Replaces a table of the session's catalog by these orders, with a partition for each order
    month (``order_month``, such as 202212; null without a time), so that SQL reads only the months it asks for."""
    month = F.year("datetime") * 100 + F.month("datetime")
    by_month = orders.select(*ORDER_COLUMNS, month.alias("order_month"))
    # Also by a part of the order id, so that no task has to write a busy month alone.
    spread = by_month.repartition("order_month", F.pmod(F.xxhash64("order_id"), F.lit(8)))
    spread.write.mode("overwrite").partitionBy("order_month").option("path", path).format("parquet").saveAsTable(table)


def totals_before_and_after(before: DataFrame, after: DataFrame) -> DataFrame:
    """Orders, units and paid revenue per order month and category in two states of the order table."""
    sides = [before.withColumn("is_after", F.lit(False)), after.withColumn("is_after", F.lit(True))]
    revenue = F.when(F.col("txn_success") == "Y", F.col("qty") * F.col("product_price"))
    rows = sides[0].unionByName(sides[1]).select(
        F.when(F.col("datetime").isNotNull(), month_label("datetime")).alias("period"), "product_category", "qty", revenue.alias("revenue"), "is_after"
    )

    def on(is_after: bool, value) -> F.Column:
        return F.when(F.col("is_after") == is_after, value)

    measures = [
        agg.alias(f"{name}_{side}")
        for name, of in (
            ("orders", lambda a: F.count(on(a, 1))),
            ("units", lambda a: F.coalesce(F.sum(on(a, F.col("qty"))), F.lit(0)).cast("bigint")),
            ("revenue", lambda a: F.coalesce(F.sum(on(a, F.col("revenue"))), F.lit(0.0))),
        )
        for side, agg in (("before", of(False)), ("after", of(True)))
    ]
    return rows.groupBy("period", "product_category").agg(*measures)


def refresh_order_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges the landed feed into the orders, repairs them from the dimensions, replaces the
    warehouse table and returns how the totals of each month and category change.

    Invalid lines go to a quarantine beside the table."""
    lines = feed.spread_lines(order_feed_lines(spark, tables_dir))
    parsed = parsed_once(lines)
    root = output_dir(spark, WAREHOUSE_TABLE, storage.key_of(tables_dir))
    feed.rejected_feed_lines(parsed).write.mode("overwrite").parquet(f"{root}/quarantine")
    merged = upsert_feed_into_orders(order_records(spark, tables_dir), parsed)
    repaired = repair_orders_from_dimensions(merged, customer_directory(spark, tables_dir), product_catalog(spark, tables_dir))
    store_by_month(repaired, WAREHOUSE_TABLE, f"{root}/orders")
    stored = spark.table(WAREHOUSE_TABLE).select(*ORDER_COLUMNS)
    return totals_before_and_after(order_dedup(order_records(spark, tables_dir)), stored)
