"""Payments: paid revenue, failure rates and failure reasons.

All three work on distinct orders, so an order landed twice is paid (or
failed) once.  Revenue is qty x unit price over payments with outcome 'Y'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderscope.functions.periods import month_label
from orderscope.functions.predicates import present
from orderscope.operators.orders import distinct_orders
from orderscope.schema import SENTINEL_ID


def monthly_revenue_by_category(orders: DataFrame) -> DataFrame:
    """(period, product_category, revenue, orders) of paid orders."""
    rows = distinct_orders(
        orders, "txn_success", "datetime", "product_category", "qty", "product_price"
    ).where((F.col("txn_success") == "Y") & present("datetime", "product_category"))
    return rows.groupBy(month_label("datetime").alias("period"), "product_category").agg(
        F.sum(F.col("qty") * F.col("product_price")).alias("revenue"),
        F.count("*").alias("orders"),
    )


def payment_failure_rates(orders: DataFrame) -> DataFrame:
    """(website, payment_type, attempts, failures, failure_rate)."""
    rows = distinct_orders(orders, "website", "payment_type", "txn_success").where(
        present("website", "payment_type") & F.col("txn_success").isin("Y", "N")
    )
    agg = rows.groupBy("website", "payment_type").agg(
        F.count("*").alias("attempts"),
        F.count(F.when(F.col("txn_success") == "N", 1)).alias("failures"),
    )
    return agg.withColumn("failure_rate", F.col("failures") / F.col("attempts"))


def failure_reason_counts(orders: DataFrame) -> DataFrame:
    """(year, failure_reason, failures) of failed payments."""
    rows = distinct_orders(orders, "txn_success", "failure_reason", "datetime").where(
        (F.col("txn_success") == "N") & present("failure_reason", "datetime")
    )
    return rows.groupBy(F.year("datetime").alias("year"), "failure_reason").agg(
        F.count("*").alias("failures")
    )


def failed_payment_recovery(orders: DataFrame, days: int = 7) -> DataFrame:
    """(failure_reason, failed_orders, failed_value, recovered_orders, recovered_value):
    failed orders and those whose customer paid for the same product within ``days`` days.

    Going back in time through the orders of one customer and product, the last paid order
    passed is the next one of each failed order; paid orders at the same instant are passed
    after it, as they do not count."""
    rows = distinct_orders(
        orders, "customer_id", "product_id", "qty", "product_price", "datetime", "txn_success", "failure_reason"
    ).where((F.col("customer_id") != SENTINEL_ID) & (F.col("product_id") != SENTINEL_ID) & F.col("datetime").isNotNull())
    paid = F.col("txn_success") == "Y"
    backwards = Window.partitionBy("customer_id", "product_id").orderBy(F.desc("datetime"), paid)
    next_paid = F.last(F.when(paid, F.col("datetime")), ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, -1))
    failed = rows.withColumn("next_paid", next_paid).where(F.col("txn_success") == "N")
    recovered = F.col("next_paid") <= F.timestamp_add("DAY", F.lit(days), F.col("datetime"))
    value = F.col("qty") * F.col("product_price")
    return failed.groupBy("failure_reason").agg(
        F.count("*").alias("failed_orders"),
        F.sum(value).alias("failed_value"),
        F.count(F.when(recovered, 1)).alias("recovered_orders"),
        F.coalesce(F.sum(F.when(recovered, value)), F.lit(0.0)).alias("recovered_value"),
    )


# Lower edges of the order-value bands (qty x unit price), ascending.
VALUE_BAND_EDGES = (0, 10, 25, 50, 100, 250, 500, 1000, 2500)


def value_band(value: F.Column) -> F.Column:
    """Label of the band holding an order value: '[lo, hi)' or '[lo, inf)'."""
    label = F.lit(f"[{VALUE_BAND_EDGES[-1]}, inf)")
    for lo, hi in reversed(list(zip(VALUE_BAND_EDGES, VALUE_BAND_EDGES[1:]))):
        label = F.when(value < hi, F.lit(f"[{lo}, {hi})")).otherwise(label)
    return label


def order_value_distribution(orders: DataFrame) -> DataFrame:
    """(year, product_category, band, orders, value): distinct orders with a
    category and a time, by year, category and order-value band."""
    rows = distinct_orders(orders, "product_category", "datetime", "qty", "product_price").where(
        present("product_category", "datetime")
    )
    value = F.col("qty") * F.col("product_price")
    return rows.groupBy(F.year("datetime").alias("year"), "product_category", value_band(value).alias("band")).agg(
        F.count("*").alias("orders"), F.sum(value).alias("value")
    )


MONTHLY_REVENUE_BY_CATEGORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_records)
SELECT strftime(datetime, '%Y-%m') AS period, product_category, SUM(qty * product_price) AS revenue,
       COUNT(*) AS orders
FROM d WHERE txn_success = 'Y' AND datetime IS NOT NULL AND product_category IS NOT NULL
GROUP BY 1, 2
"""

PAYMENT_FAILURE_RATES_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_records)
SELECT website, payment_type, COUNT(*) AS attempts,
       COUNT(*) FILTER (WHERE txn_success = 'N') AS failures,
       (COUNT(*) FILTER (WHERE txn_success = 'N'))::DOUBLE / COUNT(*) AS failure_rate
FROM d WHERE website IS NOT NULL AND payment_type IS NOT NULL AND txn_success IN ('Y', 'N')
GROUP BY 1, 2
"""

FAILURE_REASON_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_records)
SELECT CAST(year(datetime) AS INTEGER) AS year, failure_reason, COUNT(*) AS failures
FROM d WHERE txn_success = 'N' AND failure_reason IS NOT NULL AND datetime IS NOT NULL
GROUP BY 1, 2
"""

ORDER_VALUE_DISTRIBUTION_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_records WHERE product_category IS NOT NULL AND datetime IS NOT NULL),
v AS (SELECT year(datetime)::INTEGER AS year, product_category, qty * product_price AS value FROM d)
SELECT year, product_category,
       CASE WHEN value < 10 THEN '[0, 10)' WHEN value < 25 THEN '[10, 25)' WHEN value < 50 THEN '[25, 50)'
            WHEN value < 100 THEN '[50, 100)' WHEN value < 250 THEN '[100, 250)' WHEN value < 500 THEN '[250, 500)'
            WHEN value < 1000 THEN '[500, 1000)' WHEN value < 2500 THEN '[1000, 2500)' ELSE '[2500, inf)' END AS band,
       COUNT(*) AS orders, SUM(value) AS value
FROM v GROUP BY 1, 2, 3
"""

FAILED_PAYMENT_RECOVERY_SQL = """
WITH d AS (
  SELECT DISTINCT * FROM order_records WHERE customer_id <> -1 AND product_id <> -1 AND datetime IS NOT NULL
), f AS (
  SELECT failure_reason, qty * product_price AS value, EXISTS (
    SELECT 1 FROM d p WHERE p.customer_id = d.customer_id AND p.product_id = d.product_id AND p.txn_success = 'Y'
      AND p.datetime > d.datetime AND p.datetime <= d.datetime + INTERVAL 7 DAY) AS recovered
  FROM d WHERE txn_success = 'N'
)
SELECT failure_reason, COUNT(*) AS failed_orders, SUM(value) AS failed_value,
       COUNT(*) FILTER (recovered) AS recovered_orders, COALESCE(SUM(value) FILTER (recovered), 0) AS recovered_value
FROM f GROUP BY 1
"""
