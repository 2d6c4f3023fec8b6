"""Sales over the calendar: hours, days, months and years.

Zero-filled series join a spine generated from the arguments (hours 0..23,
the dates of a year, the listed years) to an aggregate whose size is
bounded by the calendar, never by the number of orders.  All calendar
fields come from the stored wall-clock value, independent of the session
time zone.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderscope.functions.periods import month_label
from orderscope.functions.predicates import in_period, in_range, not_denied, period_bounds, present


def _date_spine(spark, start: date, end_inclusive: date, column: str = "day") -> DataFrame:
    return spark.range(1).select(
        F.explode(
            F.sequence(F.lit(start), F.lit(end_inclusive), F.expr("INTERVAL 1 DAY"))
        ).alias(column)
    )


def _zero_filled(agg: DataFrame, period: str, periods: Column, name: str) -> DataFrame:
    """Per category, one row for every period of ``periods`` with the summed
    ``_units`` of ``agg`` (0 when absent).  Each category's totals are folded
    into one map (bounded by the calendar) and the periods exploded from it,
    so the category list and the values come from the same aggregate and
    the rows stay grouped by category for the window that follows."""
    entry = F.when(F.col(period).isNotNull(), F.struct(F.col(period), F.col("_units")))
    per_category = agg.groupBy("product_category").agg(F.map_from_entries(F.collect_list(entry)).alias("_m"))
    rows = per_category.select("product_category", "_m", F.explode(periods).alias(period))
    return rows.select(
        "product_category",
        period,
        F.coalesce(F.try_element_at("_m", F.col(period)), F.lit(0)).cast("bigint").alias(name),
    )


def units_by_hour_of_day(orders: DataFrame, year: int) -> DataFrame:
    """(hour, orders, units) for hours 0..23 of the year's orders."""
    agg = (
        orders.where(in_period("datetime", year))
        .groupBy(F.hour("datetime").alias("hour"))
        .agg(F.count("*").alias("orders"), F.sum("qty").cast("bigint").alias("units"))
    )
    hours = orders.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    return hours.join(agg, "hour", "left").select(
        "hour",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
    )


def daily_units(orders: DataFrame, year: int) -> DataFrame:
    """(day, orders, units) for every date of the year, zero-filled."""
    agg = (
        orders.where(in_period("datetime", year))
        .groupBy(F.col("datetime").cast("date").alias("day"))
        .agg(F.count("*").alias("orders"), F.sum("qty").cast("bigint").alias("units"))
    )
    days = _date_spine(orders.sparkSession, date(year, 1, 1), date(year, 12, 31))
    return days.join(agg, "day", "left").select(
        "day",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
    )


def country_monthly_units(orders: DataFrame, denylist: Iterable[str]) -> DataFrame:
    """(country, period, orders, units) over rows with a time and a present,
    non-denied country."""
    rows = orders.where(present("datetime", "country") & not_denied("country", denylist))
    return rows.groupBy("country", month_label("datetime").alias("period")).agg(
        F.count("*").alias("orders"), F.sum("qty").cast("bigint").alias("units")
    )


def category_month_pivot(orders: DataFrame, year: int) -> DataFrame:
    """One row per category (over all years) with monthly unit totals
    m01..m12 of the year.  A single conditional aggregation: every category
    appears, and months without orders are 0."""
    rows = orders.where(F.col("product_category").isNotNull())
    in_year = in_period("datetime", year)
    cols = [
        F.coalesce(
            F.sum(F.when(in_year & (F.month("datetime") == m), F.col("qty"))), F.lit(0)
        )
        .cast("bigint")
        .alias(f"m{m:02d}")
        for m in range(1, 13)
    ]
    return rows.groupBy("product_category").agg(*cols)


def category_yearly_growth(orders: DataFrame, years: Iterable[int]) -> DataFrame:
    """(product_category, year, units, prev_units, growth), zero-filled over
    the listed consecutive years; the first year has no previous value."""
    year_list = sorted(set(int(y) for y in years))
    lo, _ = period_bounds(year_list[0])
    _, hi = period_bounds(year_list[-1])
    # One aggregate over every row with a category: rows outside the years
    # (or without a time) land in a NULL year and only contribute the
    # category itself to the spine.
    year = F.when(in_range("datetime", lo, hi), F.year("datetime"))
    agg = (
        orders.where(F.col("product_category").isNotNull())
        .groupBy("product_category", year.alias("year"))
        .agg(F.sum("qty").cast("bigint").alias("_units"))
    )
    filled = _zero_filled(agg, "year", F.array(*[F.lit(y) for y in year_list]), "units")
    w = Window.partitionBy("product_category").orderBy("year")
    prev = F.lag("units").over(w)
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, prev)
    out = filled.withColumn("prev_units", prev.cast("bigint"))
    growth = F.when(
        F.col("prev_units").isNotNull() & (F.col("prev_units") != 0),
        (F.col("units") - F.col("prev_units")) / F.col("prev_units"),
    )
    return out.select(
        "product_category", F.col("year").cast("int").alias("year"), "units", "prev_units",
        growth.cast("double").alias("growth"),
    )


def rolling_units_30d(orders: DataFrame, year: int, window_days: int = 30) -> DataFrame:
    """(product_category, day, day_units, units_30d) for every category and
    date of the year; the trailing sum covers days d-29..d, also before the
    year.  The daily aggregate is bounded by categories x days, and the
    rolling window runs over that zero-filled daily table."""
    first = date(year, 1, 1)
    last = date(year, 12, 31)
    lead_in = first - timedelta(days=window_days - 1)
    day = F.when(
        in_range("datetime", datetime(lead_in.year, lead_in.month, lead_in.day), datetime(year + 1, 1, 1)),
        F.col("datetime").cast("date"),
    )
    daily = (
        orders.where(F.col("product_category").isNotNull())
        .groupBy("product_category", day.alias("day"))
        .agg(F.sum("qty").cast("bigint").alias("_units"))
    )
    days = F.sequence(F.lit(lead_in), F.lit(last), F.expr("INTERVAL 1 DAY"))
    filled = _zero_filled(daily, "day", days, "day_units")
    w = Window.partitionBy("product_category").orderBy("day").rowsBetween(-(window_days - 1), 0)
    out = filled.withColumn("units_30d", F.sum("day_units").over(w).cast("bigint"))
    return out.where(F.col("day") >= F.lit(first)).select("product_category", "day", "day_units", "units_30d")


UNITS_BY_HOUR_OF_DAY_SQL = """
WITH h AS (SELECT UNNEST(range(0, 24)) AS hour),
a AS (
  SELECT hour(datetime) AS hour, COUNT(*) AS orders, SUM(qty) AS units FROM order_records
  WHERE datetime >= TIMESTAMP '2021-01-01' AND datetime < TIMESTAMP '2022-01-01' GROUP BY 1
)
SELECT CAST(h.hour AS INTEGER) AS hour, CAST(COALESCE(a.orders, 0) AS BIGINT) AS orders,
       CAST(COALESCE(a.units, 0) AS BIGINT) AS units
FROM h LEFT JOIN a ON a.hour = h.hour
"""

DAILY_UNITS_SQL = """
WITH d AS (SELECT CAST(UNNEST(range(DATE '2021-01-01', DATE '2022-01-01', INTERVAL 1 DAY)) AS DATE) AS day),
a AS (
  SELECT CAST(datetime AS DATE) AS day, COUNT(*) AS orders, SUM(qty) AS units FROM order_records
  WHERE datetime >= TIMESTAMP '2021-01-01' AND datetime < TIMESTAMP '2022-01-01' GROUP BY 1
)
SELECT d.day, CAST(COALESCE(a.orders, 0) AS BIGINT) AS orders, CAST(COALESCE(a.units, 0) AS BIGINT) AS units
FROM d LEFT JOIN a ON a.day = d.day
"""

COUNTRY_MONTHLY_UNITS_SQL = """
SELECT country, strftime(datetime, '%Y-%m') AS period, COUNT(*) AS orders, CAST(SUM(qty) AS BIGINT) AS units
FROM order_records
WHERE datetime IS NOT NULL AND country IS NOT NULL AND country NOT IN ('enya')
GROUP BY 1, 2
"""

CATEGORY_MONTH_PIVOT_SQL = "SELECT product_category, " + ", ".join(
    f"CAST(COALESCE(SUM(qty) FILTER (WHERE datetime >= TIMESTAMP '2021-01-01' "
    f"AND datetime < TIMESTAMP '2022-01-01' AND month(datetime) = {m}), 0) AS BIGINT) AS m{m:02d}"
    for m in range(1, 13)
) + " FROM order_records WHERE product_category IS NOT NULL GROUP BY product_category"

CATEGORY_YEARLY_GROWTH_SQL = """
WITH c AS (SELECT DISTINCT product_category FROM order_records WHERE product_category IS NOT NULL),
y AS (SELECT UNNEST(range(2010, 2023)) AS year),
a AS (
  SELECT product_category, year(datetime) AS year, SUM(qty) AS units FROM order_records
  WHERE product_category IS NOT NULL AND datetime IS NOT NULL GROUP BY 1, 2
),
f AS (
  SELECT c.product_category, y.year, CAST(COALESCE(a.units, 0) AS BIGINT) AS units
  FROM c CROSS JOIN y LEFT JOIN a ON a.product_category = c.product_category AND a.year = y.year
),
l AS (
  SELECT *, CASE WHEN year > 2010 THEN LAG(units) OVER (PARTITION BY product_category ORDER BY year) END AS prev_units FROM f
)
SELECT product_category, CAST(year AS INTEGER) AS year, units, CAST(prev_units AS BIGINT) AS prev_units,
       CASE WHEN prev_units IS NULL OR prev_units = 0 THEN NULL
            ELSE (units - prev_units)::DOUBLE / prev_units END AS growth
FROM l
"""

ROLLING_UNITS_30D_SQL = """
WITH c AS (SELECT DISTINCT product_category FROM order_records WHERE product_category IS NOT NULL),
d AS (SELECT CAST(UNNEST(range(DATE '2021-01-01' - INTERVAL 29 DAY, DATE '2022-01-01', INTERVAL 1 DAY)) AS DATE) AS day),
a AS (
  SELECT product_category, CAST(datetime AS DATE) AS day, SUM(qty) AS units FROM order_records
  WHERE product_category IS NOT NULL AND datetime IS NOT NULL GROUP BY 1, 2
),
f AS (
  SELECT c.product_category, d.day, CAST(COALESCE(a.units, 0) AS BIGINT) AS day_units
  FROM c CROSS JOIN d LEFT JOIN a ON a.product_category = c.product_category AND a.day = d.day
),
r AS (
  SELECT *, CAST(SUM(day_units) OVER (PARTITION BY product_category ORDER BY day
        ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS BIGINT) AS units_30d FROM f
)
SELECT product_category, day, day_units, units_30d FROM r WHERE day >= DATE '2021-01-01'
"""
