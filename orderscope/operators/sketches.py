"""Approximate and sampled answers with stated error bounds.

* distinct customers per country: HyperLogLog++ (``approx_count_distinct``)
  at 1% relative standard deviation, so a 5% bound is five deviations;
* quantiles of qty per category: ``percentile_approx`` with accuracy
  10,000, a rank error of 1/10,000 (bound asked: 1%); returns values that
  occur in the data;
* heavy hitters: exact per-product sums (partial aggregation keeps the
  shuffle at one row per product per task), filtered at the support;
* sampled category units: a seeded Bernoulli sample keyed by each row's
  physical position, so repeated rows are sampled independently and the
  sample does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderscope.functions.draws import uniform01
from orderscope.operators.reports import country_report_rows
from orderscope.schema import SENTINEL_ID

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_country(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """(country, customers): estimated distinct known customers per country
    value; NULL is a group of its own."""
    rows = orders.where(F.col("customer_id") != F.lit(SENTINEL_ID))
    return rows.groupBy("country").agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers"))


def approx_qty_quantiles_by_category(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(product_category, rows, p50, p90)."""
    rows = orders.where(F.col("product_category").isNotNull())
    q = F.percentile_approx("qty", [0.5, 0.9], accuracy)
    agg = rows.groupBy("product_category").agg(F.count("*").alias("rows"), q.alias("_q"))
    return agg.select(
        "product_category",
        "rows",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
    )


def heavy_hitter_products(orders: DataFrame, support: float = 0.02) -> DataFrame:
    """(product_id, units) of products holding at least ``support`` of all
    units; units are exact, so any error bound holds."""
    rows = orders.where(F.col("product_id") != F.lit(SENTINEL_ID)).select("product_id", "qty")
    per_product = rows.groupBy("product_id").agg(F.sum("qty").cast("bigint").alias("units"))
    # The total is summed from the per-product table, so both uses share
    # one aggregation of the order rows.
    total = per_product.agg(F.sum("units")).scalar()
    return per_product.where(F.col("units") >= F.lit(support) * total)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, identity: Sequence[str | Column]) -> DataFrame:
    """Rows kept independently with probability ``fraction``, decided by a
    hash of the seed and the row's identity columns."""
    key = F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in identity])
    return df.where(uniform01(seed, "sample", key) < F.lit(fraction))


def sampled_category_units(
    orders: DataFrame,
    fraction: float,
    seed: int,
    denylist: Iterable[str],
    identity: Sequence[str | Column],
) -> DataFrame:
    """(product_category, sampled_rows, estimate): units per category of the
    top-selling-categories report, estimated as sampled units / fraction."""
    sample = bernoulli_sample(orders, fraction, seed, identity)
    kept = country_report_rows(sample, denylist)
    return kept.groupBy("product_category").agg(
        F.count("*").alias("sampled_rows"),
        (F.sum("qty") / F.lit(float(fraction))).alias("estimate"),
    )


APPROX_DISTINCT_EXACT_SQL = """
SELECT country, COUNT(DISTINCT customer_id) AS customers FROM order_records
WHERE customer_id <> -1 GROUP BY country
"""

HEAVY_HITTER_PRODUCTS_SQL = """
WITH u AS (SELECT product_id, SUM(qty) AS units FROM order_records WHERE product_id <> -1 GROUP BY 1)
SELECT product_id, CAST(units AS BIGINT) AS units FROM u
WHERE units >= 0.02 * (SELECT SUM(units) FROM u)
"""
