"""Storefront-hours against what is normal for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderscope.functions.predicates import present


def storefront_baseline_deviation(orders: DataFrame, days: int = 28) -> DataFrame:
    """(website, window_start, attempts, failures, failure_rate, baseline_attempts, baseline_rate,
    deviation) of every storefront-hour with a payment.

    The baseline pools the storefront's payments in the same hour of day over the ``days``
    calendar dates before, whether or not each of them had any.  Payments are counted by hour
    first, so a window only holds one row for each date."""
    paid = orders.where(present("datetime", "website") & F.col("txn_success").isin("Y", "N"))
    hours = paid.groupBy("website", F.col("datetime").cast("date").alias("date"), F.hour("datetime").alias("hour")).agg(
        F.count("*").alias("attempts"), F.count(F.when(F.col("txn_success") == "N", 1)).alias("failures")
    )
    day = F.datediff("date", F.lit("1970-01-01").cast("date"))
    before = Window.partitionBy("website", "hour").orderBy(day).rangeBetween(-days, -1)
    rate = F.col("failures") / F.col("attempts")
    hours = hours.withColumns({"known": F.coalesce(F.sum("attempts").over(before), F.lit(0)), "failed": F.sum("failures").over(before)})
    usual = F.when(F.col("known") > 0, F.col("failed") / F.col("known"))
    return hours.select(
        "website",
        F.make_timestamp_ntz(F.year("date"), F.month("date"), F.dayofmonth("date"), F.col("hour"), F.lit(0), F.lit(0)).alias("window_start"),
        "attempts",
        "failures",
        rate.alias("failure_rate"),
        F.col("known").alias("baseline_attempts"),
        usual.alias("baseline_rate"),
        (rate - usual).alias("deviation"),
    )


# Over the merged orders, registered as merged_orders.
STOREFRONT_BASELINE_DEVIATION_SQL = """
WITH h AS (
  SELECT website, date_trunc('hour', datetime) AS window_start, COUNT(*) AS attempts,
         COUNT(*) FILTER (txn_success = 'N') AS failures
  FROM merged_orders
  WHERE datetime IS NOT NULL AND website IS NOT NULL AND txn_success IN ('Y', 'N') GROUP BY ALL
), b AS (
  SELECT h.*, COALESCE(SUM(p.attempts), 0)::BIGINT AS baseline_attempts, SUM(p.failures) / SUM(p.attempts) AS baseline_rate
  FROM h LEFT JOIN h p ON p.website = h.website AND hour(p.window_start) = hour(h.window_start)
    AND p.window_start::DATE BETWEEN h.window_start::DATE - 28 AND h.window_start::DATE - 1
  GROUP BY ALL
)
SELECT website, window_start, attempts, failures, failures / attempts AS failure_rate, baseline_attempts, baseline_rate,
       failures / attempts - baseline_rate AS deviation
FROM b
"""
