"""Customer behaviour: summaries, first orders, cohorts and sessions.

A reseller account may hold a large share of all orders, so nothing here
windows over all of one customer's order rows: per-customer work is done
either by grouped aggregation (partial aggregation absorbs the hot key) or
on tables already reduced to one row per customer and month/hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderscope.functions.periods import month_label
from orderscope.operators.orders import distinct_orders
from orderscope.schema import SENTINEL_ID
from orderscope.session import shared_dir


def _known_customer() -> F.Column:
    return F.col("customer_id") != F.lit(SENTINEL_ID)


def customer_order_summary(orders: DataFrame) -> DataFrame:
    """(customer_id, orders, units, first_order, last_order, paid_revenue)
    over distinct orders of known customers."""
    rows = distinct_orders(
        orders, "customer_id", "qty", "product_price", "datetime", "txn_success"
    ).where(_known_customer())
    paid = F.when(F.col("txn_success") == "Y", F.col("qty") * F.col("product_price"))
    return rows.groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        F.sum("qty").cast("bigint").alias("units"),
        F.min("datetime").alias("first_order"),
        F.max("datetime").alias("last_order"),
        F.coalesce(F.sum(paid), F.lit(0.0)).alias("paid_revenue"),
    )


def _month_index(ts: str) -> F.Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def _month_of_index(idx: F.Column) -> F.Column:
    return F.format_string("%04d-%02d", F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"))


def new_customers_by_month(orders: DataFrame) -> DataFrame:
    """(period, new_customers): customers whose first order falls in the month."""
    first = (
        orders.where(_known_customer() & F.col("datetime").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("datetime").alias("first"))
    )
    return first.groupBy(month_label("first").alias("period")).agg(
        F.count("*").alias("new_customers")
    )


def monthly_cohort_retention(orders: DataFrame) -> DataFrame:
    """(cohort, months_since, customers): active customers per first-order
    month cohort and months elapsed.  Activity is first reduced to distinct
    (customer, month), so the per-customer window that finds the cohort sees
    at most one row per calendar month."""
    active = (
        orders.where(_known_customer() & F.col("datetime").isNotNull())
        .select("customer_id", _month_index("datetime").alias("m"))
        .distinct()
    )
    joined = active.withColumn("c", F.min("m").over(Window.partitionBy("customer_id")))
    return joined.groupBy(
        _month_of_index(F.col("c")).alias("cohort"),
        (F.col("m") - F.col("c")).cast("int").alias("months_since"),
    ).agg(F.count("*").alias("customers"))


def customer_order_sessions(orders: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """(customer_id, session_start, session_end, orders, units): a session
    ends when more than ``gap_minutes`` pass without an order."""
    return sum_by_session(orders, {"units": F.col("qty").cast("bigint")}, gap_minutes)


def sum_by_session(orders: DataFrame, measures: dict[str, F.Column], gap_minutes: int = 30) -> DataFrame:
    """(customer_id, session_start, session_end, orders) and the sums of
    ``measures``, values of one order each, over every session.

    Skew-safe gaps-and-islands in two levels.  Order times are bucketed by
    hour; gaps and session starts are found inside each (customer, hour)
    window, and what crosses hours - whether an hour's first order starts a
    session, and which start an hour's early orders belong to - comes from
    a per-customer window over hour summaries (at most one row per hour of
    the calendar, however many orders a customer places).
    """
    gap_us = int(gap_minutes) * 60 * 1_000_000
    bucket = F.datediff(F.col("datetime").cast("date"), F.lit("1970-01-01").cast("date")) * 24 + F.hour(
        "datetime"
    )
    rows = (
        orders.where(_known_customer() & F.col("datetime").isNotNull())
        .select(
            "order_id", "customer_id", "datetime", bucket.cast("bigint").alias("bucket"), *(v.alias(m) for m, v in measures.items())
        )
        # One hash partitioning by (customer, hour) serves the de-duplication,
        # the per-instant collapse, the in-bucket windows and the bucket
        # summaries below without further shuffles of order rows.
        .repartition("customer_id", "bucket")
        .distinct()
    )
    # Orders at the same instant share a session: collapse them first.  The
    # collapsed table is read twice below (hour summaries and the final
    # join), so it is checkpointed to the shared folder: the order rows are
    # scanned and shuffled once, the (customer, hour) partitioning is kept,
    # and a lost executor recomputes from here.
    shared_dir(orders.sparkSession)
    points = (
        rows.groupBy("customer_id", "bucket", "datetime")
        .agg(F.count("*").alias("n"), *(F.sum(m).alias(m) for m in measures))
        .checkpoint()
    )

    def gap_exceeded(prev: str, cur: str) -> F.Column:
        return F.expr(f"timestampdiff(MICROSECOND, {prev}, {cur})") > gap_us

    # Inside each (customer, hour): the gap to the previous order, the
    # sessions that start after the hour's first order, and the latest such
    # start so far.  Whether the first order starts a session depends on the
    # previous hour, settled below.
    in_bucket = Window.partitionBy("customer_id", "bucket").orderBy("datetime")
    points = points.withColumn("prev", F.lag("datetime").over(in_bucket))
    points = points.withColumn(
        "local_start", F.when(F.col("prev").isNotNull() & gap_exceeded("prev", "datetime"), F.col("datetime"))
    )
    points = points.withColumn(
        "run_start", F.max("local_start").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )

    # One summary row per (customer, hour), windowed per customer: the first
    # order starts a session when the customer's previous order (the last of
    # an earlier hour) is more than the gap before it; the latest start of
    # earlier hours is carried forward.
    by_bucket = Window.partitionBy("customer_id").orderBy("bucket")
    summary = points.groupBy("customer_id", "bucket").agg(
        F.min("datetime").alias("first_t"), F.max("datetime").alias("last_t"), F.max("local_start").alias("last_local")
    )
    summary = summary.withColumn("prev_last", F.lag("last_t").over(by_bucket))
    summary = summary.withColumn("first_start", F.col("prev_last").isNull() | gap_exceeded("prev_last", "first_t"))
    summary = summary.withColumn(
        "bucket_last_start", F.coalesce("last_local", F.when(F.col("first_start"), F.col("first_t")))
    )
    summary = summary.withColumn(
        "carried", F.max("bucket_last_start").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1))
    ).select("customer_id", "bucket", "first_t", "first_start", "carried")

    joined = points.join(summary, ["customer_id", "bucket"])
    session_start = F.coalesce("run_start", F.when(F.col("first_start"), F.col("first_t")), "carried")
    return joined.groupBy("customer_id", session_start.alias("session_start")).agg(
        F.max("datetime").alias("session_end"),
        F.sum("n").cast("bigint").alias("orders"),
        *(F.sum(m).alias(m) for m in measures),
    )


# Bands of days between consecutive orders: (label, lower bound in days).
INTERVAL_BANDS = (("0d", 0), ("1d", 1), ("2-6d", 2), ("7-13d", 7), ("14-29d", 14), ("30-89d", 30), ("90d+", 90))


def repeat_purchase_intervals(orders: DataFrame) -> DataFrame:
    """(product_category, band, intervals): days from each distinct order of
    a known customer to that customer's previous order (by time, then order
    id; the first order has none), counted per category of the later order
    and band of whole days.

    The previous order is found as in ``customer_order_sessions``: inside
    (customer, hour) windows, and for an hour's first order from a
    per-customer window over hour summaries, so no task holds all of one
    customer's orders.
    """
    hour = F.datediff(F.col("datetime").cast("date"), F.lit("1970-01-01").cast("date")) * 24 + F.hour("datetime")
    shared_dir(orders.sparkSession)
    rows = (
        distinct_orders(orders, "customer_id", "datetime", "product_category")
        .where(_known_customer() & F.col("datetime").isNotNull())
        .withColumn("bucket", hour.cast("bigint"))
        .repartition("customer_id", "bucket")
        .checkpoint()
    )
    in_bucket = Window.partitionBy("customer_id", "bucket").orderBy("datetime", "order_id")
    rows = rows.withColumn("prev", F.lag("datetime").over(in_bucket))
    summary = rows.groupBy("customer_id", "bucket").agg(F.max("datetime").alias("last_t"))
    summary = summary.withColumn(
        "prev_bucket_last", F.lag("last_t").over(Window.partitionBy("customer_id").orderBy("bucket"))
    ).drop("last_t")
    joined = rows.join(summary, ["customer_id", "bucket"]).withColumn(
        "prev", F.coalesce("prev", "prev_bucket_last")
    )
    days = F.floor(F.expr("timestampdiff(SECOND, prev, datetime)") / 86400)
    band = F.lit(INTERVAL_BANDS[0][0])
    for label, lo in INTERVAL_BANDS[1:]:
        band = F.when(days >= lo, F.lit(label)).otherwise(band)
    return (
        joined.where(F.col("prev").isNotNull() & F.col("product_category").isNotNull())
        .groupBy("product_category", band.alias("band"))
        .agg(F.count("*").alias("intervals"))
    )


def customer_lifetime_value(orders: DataFrame) -> DataFrame:
    """(cohort, months_since, cohort_customers, revenue, cumulative_revenue):
    paid revenue of each first-order-month cohort by months since its first
    month, and its running total.  Distinct orders of known customers with a
    time; revenue is qty x price of payments with outcome 'Y'."""
    rows = distinct_orders(orders, "customer_id", "datetime", "qty", "product_price", "txn_success").where(
        _known_customer() & F.col("datetime").isNotNull()
    )
    paid = F.when(F.col("txn_success") == "Y", F.col("qty") * F.col("product_price")).otherwise(F.lit(0.0))
    monthly = rows.groupBy("customer_id", _month_index("datetime").alias("m")).agg(F.sum(paid).alias("rev"))
    monthly = monthly.withColumn("c", F.min("m").over(Window.partitionBy("customer_id")))
    by_age = monthly.groupBy("c", (F.col("m") - F.col("c")).cast("int").alias("months_since")).agg(
        F.sum("rev").alias("revenue")
    )
    sizes = monthly.where(F.col("m") == F.col("c")).groupBy("c").agg(F.count("*").alias("cohort_customers"))
    w = Window.partitionBy("c").orderBy("months_since").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return by_age.join(sizes, "c").select(
        _month_of_index(F.col("c")).alias("cohort"),
        "months_since",
        "cohort_customers",
        "revenue",
        F.sum("revenue").over(w).alias("cumulative_revenue"),
    )


CUSTOMER_ORDER_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_records)
SELECT customer_id, COUNT(DISTINCT order_id) AS orders, CAST(SUM(qty) AS BIGINT) AS units,
       MIN(datetime) AS first_order, MAX(datetime) AS last_order,
       COALESCE(SUM(CASE WHEN txn_success = 'Y' THEN qty * product_price END), 0.0) AS paid_revenue
FROM d WHERE customer_id <> -1 GROUP BY customer_id
"""

NEW_CUSTOMERS_BY_MONTH_SQL = """
WITH f AS (
  SELECT customer_id, MIN(datetime) AS first FROM order_records
  WHERE customer_id <> -1 AND datetime IS NOT NULL GROUP BY 1
)
SELECT strftime(first, '%Y-%m') AS period, COUNT(*) AS new_customers FROM f GROUP BY 1
"""

MONTHLY_COHORT_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT customer_id, year(datetime) * 12 + month(datetime) - 1 AS m FROM order_records
  WHERE customer_id <> -1 AND datetime IS NOT NULL
), c AS (SELECT customer_id, MIN(m) AS c FROM a GROUP BY 1)
SELECT printf('%04d-%02d', c.c // 12, c.c % 12 + 1) AS cohort, CAST(a.m - c.c AS INTEGER) AS months_since,
       COUNT(*) AS customers
FROM a JOIN c USING (customer_id) GROUP BY 1, 2
"""

CUSTOMER_ORDER_SESSIONS_SQL = """
WITH d AS (
  SELECT DISTINCT * FROM order_records WHERE customer_id <> -1 AND datetime IS NOT NULL
), g AS (
  SELECT *, LAG(datetime) OVER (PARTITION BY customer_id ORDER BY datetime) AS prev FROM d
), s AS (
  SELECT *, SUM(CASE WHEN prev IS NULL OR datetime - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
         OVER (PARTITION BY customer_id ORDER BY datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g
)
SELECT customer_id, MIN(datetime) AS session_start, MAX(datetime) AS session_end,
       COUNT(*) AS orders, CAST(SUM(qty) AS BIGINT) AS units
FROM s GROUP BY customer_id, sid
"""

CUSTOMER_LIFETIME_VALUE_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_records WHERE customer_id <> -1 AND datetime IS NOT NULL),
m AS (
  SELECT customer_id, year(datetime) * 12 + month(datetime) - 1 AS m,
         SUM(CASE WHEN txn_success = 'Y' THEN qty * product_price ELSE 0.0 END) AS rev
  FROM d GROUP BY 1, 2
), c AS (SELECT customer_id, MIN(m) AS c FROM m GROUP BY 1),
a AS (
  SELECT c.c, CAST(m.m - c.c AS INTEGER) AS months_since, SUM(m.rev) AS revenue
  FROM m JOIN c USING (customer_id) GROUP BY 1, 2
), s AS (SELECT c, COUNT(*) AS cohort_customers FROM c GROUP BY 1)
SELECT printf('%04d-%02d', a.c // 12, a.c % 12 + 1) AS cohort, a.months_since, s.cohort_customers, a.revenue,
       SUM(a.revenue) OVER (PARTITION BY a.c ORDER BY a.months_since ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS cumulative_revenue
FROM a JOIN s USING (c)
"""

REPEAT_PURCHASE_INTERVALS_SQL = """
WITH d AS (SELECT DISTINCT order_id, customer_id, datetime, product_category FROM order_records
           WHERE customer_id <> -1 AND datetime IS NOT NULL),
l AS (SELECT *, LAG(datetime) OVER (PARTITION BY customer_id ORDER BY datetime, order_id) AS prev FROM d),
g AS (SELECT product_category, floor(date_diff('second', prev, datetime) / 86400) AS days FROM l
      WHERE prev IS NOT NULL AND product_category IS NOT NULL)
SELECT product_category,
       CASE WHEN days >= 90 THEN '90d+' WHEN days >= 30 THEN '30-89d' WHEN days >= 14 THEN '14-29d'
            WHEN days >= 7 THEN '7-13d' WHEN days >= 2 THEN '2-6d' WHEN days >= 1 THEN '1d' ELSE '0d' END AS band,
       COUNT(*) AS intervals
FROM g GROUP BY 1, 2
"""
