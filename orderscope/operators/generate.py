"""Synthetic order generation and error injection.

``generate_orders`` yields any number of clean orders as a Spark job over
``spark.range``: each draw is a keyed hash of (seed, tag, order_id), and
dimension lookups are joins on dense member numbers, so the result is the
same at any partitioning.  ``inject_errors`` corrupts cells independently
with ``p = 1 - exp(-rate / 16)`` per cell; order id, quantity and price are
never touched, ids are set to -1 and other cells to NULL.

Draws, all uniform: a customer over the directory; a category over the
catalog's categories, then a product within it (so products of a small
category are drawn more often); qty in 1..90; a time ``start`` plus 1 ..
span-1 whole seconds; a payment type; a storefront host; outcome Y or N
with probability 1/2, and for N one of the failure reasons.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderscope.functions.draws import dense_index, draw_choice, draw_index, draw_int, uniform01, with_copy_key
from orderscope.functions.joins import join_dimension
from orderscope.functions.predicates import ntz_literal
from orderscope.session import shared_dir
from orderscope.schema import CORRUPTIBLE_COLUMNS, ORDER_COLUMNS, SENTINEL_COLUMNS, SENTINEL_ID

# Payment types offered at checkout.
PAYMENT_TYPES = ("card", "Internet Banking", "UPI", "Wallet")

# Reasons recorded for a failed payment.
FAILURE_REASONS = (
    "Transaction limit exceeded",
    "Invalid billing address",
    "Invalid payment method",
    "System failure",
    "Unknown",
)

SUCCESS_REASON = "N/A"

# Generated orders per task: keeps tasks short however many orders are asked for.
ROWS_PER_PARTITION = 2_000_000
QTY_RANGE = (1, 90)


def _count(df: DataFrame) -> int:
    return df.count()


def _numbered(dim: DataFrame, key: str, name: str) -> DataFrame:
    """A dimension with dense member numbers, checkpointed to the shared
    folder so the numbering runs once however often it is read."""
    shared_dir(dim.sparkSession)
    return dense_index(dim, key, name).checkpoint()


def draw_timestamp(seed: int, key: str, start: datetime, end: datetime):
    """``start`` plus a uniform whole number of seconds in 1 .. span-1."""
    span = int((end - start).total_seconds())
    if span < 2:
        raise ValueError("end must be at least two seconds after start")
    return F.timestamp_add("SECOND", F.lit(1) + draw_index(seed, "datetime", key, span - 1), ntz_literal(start))


def draw_customer(draws: DataFrame, customers: DataFrame, seed: int) -> DataFrame:
    """Add a customer drawn uniformly from the directory, with its name,
    city and country (looked up by dense member number)."""
    cust = _numbered(customers.select("customer_id", "customer_name", "city", "country"), "customer_id", "_c")
    n = _count(cust)
    picked = draws.withColumn("_c", draw_index(seed, "customer", "order_id", n))
    return join_dimension(picked, cust, "_c", how="inner", rows=n).drop("_c")


def draw_product(draws: DataFrame, catalog: DataFrame, seed: int) -> DataFrame:
    """Add a product drawn in two stages: a category uniformly over the
    catalog's categories, then a product uniformly within it."""
    within = Window.partitionBy("product_category").orderBy("slot", "product_id")
    prods = catalog.select(
        "product_category", "product_id", "product_name", "product_price",
        (F.row_number().over(within) - 1).cast("bigint").alias("_p"),
    ).checkpoint()
    n_prods = _count(prods)
    sizes = prods.groupBy("product_category").agg(F.count("*").alias("_size"))
    cats = _numbered(sizes, "product_category", "_k")
    n_cats = _count(cats)
    j = join_dimension(
        draws.withColumn("_k", draw_index(seed, "category", "order_id", n_cats)), cats, "_k", how="inner", rows=n_cats
    )
    j = j.withColumn("_p", draw_index(seed, "product", "order_id", F.col("_size")))
    j = join_dimension(j, prods, ["product_category", "_p"], how="inner", rows=n_prods)
    return j.drop("_k", "_p", "_size")


def draw_payment(draws: DataFrame, hosts: DataFrame, seed: int) -> DataFrame:
    """Add payment fields: transaction id = order id, a payment type and a
    storefront host drawn uniformly, outcome Y or N with probability 1/2,
    and for N a failure reason drawn uniformly (else N/A)."""
    sites = _numbered(hosts.select("site_id", "host"), "site_id", "_w")
    n_sites = _count(sites)
    success = F.when(uniform01(seed, "txn_success", "order_id") < 0.5, F.lit("Y")).otherwise(F.lit("N"))
    reason = draw_choice(seed, "failure_reason", "order_id", FAILURE_REASONS)
    paid = draws.select(
        "*",
        draw_choice(seed, "payment_type", "order_id", PAYMENT_TYPES).alias("payment_type"),
        draw_index(seed, "website", "order_id", n_sites).alias("_w"),
        F.col("order_id").alias("txn_id"),
        success.alias("txn_success"),
    ).withColumn("failure_reason", F.when(F.col("txn_success") == "N", reason).otherwise(F.lit(SUCCESS_REASON)))
    return (
        join_dimension(paid, sites, "_w", how="inner", rows=n_sites)
        .withColumnRenamed("host", "website")
        .drop("_w", "site_id")
    )


def generate_orders(
    spark: SparkSession,
    n: int,
    customers: DataFrame,
    catalog: DataFrame,
    hosts: DataFrame,
    start: datetime,
    end: datetime,
    seed: int = 42,
    partitions: int | None = None,
) -> DataFrame:
    """Clean orders with ids 1..n.

    ``customers``: (customer_id, customer_name, city, country);
    ``catalog``: (product_id, product_name, product_category, slot,
    product_price); ``hosts``: (site_id, host).
    """
    if partitions is None:
        partitions = max(spark.sparkContext.defaultParallelism, -(-n // ROWS_PER_PARTITION))
    base = spark.range(1, n + 1, numPartitions=partitions).withColumnRenamed("id", "order_id")
    draws = base.select(
        "order_id",
        draw_int(seed, "qty", "order_id", *QTY_RANGE).cast("int").alias("qty"),
        draw_timestamp(seed, "order_id", start, end).alias("datetime"),
    )
    orders = draw_payment(draw_product(draw_customer(draws, customers, seed), catalog, seed), hosts, seed)
    return orders.select(*ORDER_COLUMNS)


def cell_error_probability(rate: float, slots: int = 16) -> float:
    """Per-cell corruption probability for an error rate spread over a row's
    slots: ``1 - exp(-rate / slots)``."""
    return 1.0 - math.exp(-rate / slots)


def inject_errors(orders: DataFrame, rate: float = 0.15, seed: int = 42, unique_ids: bool = False) -> DataFrame:
    """Corrupt each of the 13 corruptible cells with probability
    ``cell_error_probability(rate)``: ids to -1, other cells to NULL.

    Repeated rows are corrupted independently; ``unique_ids`` says that there are
    none, which saves a shuffle."""
    p = cell_error_probability(rate)
    key = "order_id"
    if not unique_ids:
        orders, key = with_copy_key(orders, "order_id", "_copy_key"), "_copy_key"
    cols = []
    for c in ORDER_COLUMNS:
        if c in CORRUPTIBLE_COLUMNS:
            hit = uniform01(seed, f"error:{c}", key) < F.lit(p)
            dirty = F.lit(SENTINEL_ID).cast("bigint") if c in SENTINEL_COLUMNS else F.lit(None)
            cols.append(F.when(hit, dirty).otherwise(F.col(c)).cast(orders.schema[c].dataType).alias(c))
        else:
            cols.append(F.col(c))
    return orders.select(*cols)


def generate_dirty_orders(
    spark: SparkSession,
    n: int,
    customers: DataFrame,
    catalog: DataFrame,
    hosts: DataFrame,
    start: datetime,
    end: datetime,
    seed: int = 42,
    rate: float = 0.15,
) -> DataFrame:
    """Clean orders from the dimensions, then corrupted; lookups happen
    before corruption, so a -1 id keeps its customer's name."""
    clean = generate_orders(spark, n, customers, catalog, hosts, start, end, seed)
    return inject_errors(clean, rate, seed, unique_ids=True)
