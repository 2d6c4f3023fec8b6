"""How many different customers ordered in any range of dates, from one stored summary per date.

A summary is a HyperLogLog sketch of the date's customers.  Sketches of several dates merge
into that of all their customers, so no range needs the orders again.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderscope.functions.periods import with_values
from orderscope.functions.predicates import ntz_literal
from orderscope.schema import SENTINEL_ID

# Sketches of 2^14 registers: a standard error of 0.8%, and next to none for small numbers.
SKETCH_BITS = 14


def daily_customers(orders: DataFrame) -> DataFrame:
    """(day, sketch): the known customers of each date with an order."""
    known = orders.where((F.col("customer_id") != SENTINEL_ID) & F.col("datetime").isNotNull())
    return known.groupBy(F.col("datetime").cast("date").alias("day")).agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"))


def add_daily_customers(orders: DataFrame, path: str, after: date | None = None) -> None:
    """Adds the summaries of all dates after ``after`` to those stored at ``path``; only
    orders of these dates are read."""
    if after is not None:
        orders = orders.where(F.col("datetime") >= ntz_literal(after + timedelta(days=1)))
    daily_customers(orders).write.mode("append").parquet(path)


def read_daily_customers(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("day date, sketch binary").parquet(path)


def customers_between(daily: DataFrame, first: date, last: date) -> int:
    """The number of different customers from one date to another, both included."""
    days = daily.where(F.col("day").between(F.lit(first), F.lit(last)))
    return days.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n")).first()["n"] or 0


def active_customers(daily: DataFrame, lengths: Iterable[int]) -> DataFrame:
    """(day, days, customers) for every date from the first to the last and each length of range
    that ends there.

    Dates are cut into blocks as long as the range.  Any range is then the end of one block
    and the beginning of the next, so each sketch is merged twice, however long the range."""
    bounds = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    spine = bounds.select("first", F.explode(F.sequence("first", "last")).alias("day"))
    days = spine.join(daily, "day", "left").select("day", F.datediff("day", "first").alias("at"), "sketch")
    days = with_values(days, lengths, "days").withColumn("block", F.floor(F.col("at") / F.col("days")))
    block = Window.partitionBy("days", "block")

    def merged(order: Column) -> Column:
        """The sketch of all dates so far; null while none of them had an order."""
        so_far = block.orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        return F.when(F.count("sketch").over(so_far) > 0, F.hll_union_agg("sketch").over(so_far))

    ranges = days.select("day", "days", "at", merged(F.asc("at")).alias("up_to"), merged(F.desc("at")).alias("onwards"))
    begins = ranges.select("days", (F.col("at") + F.col("days") - 1).alias("at"), F.col("onwards").alias("before"))
    # A range that begins before the first date counts the block's beginning alone.
    both = ranges.join(begins, ["days", "at"], "left")
    customers = F.hll_sketch_estimate(F.coalesce(F.hll_union("up_to", "before"), "up_to", "before"))
    return both.select("day", "days", F.coalesce(customers, F.lit(0)).cast("bigint").alias("customers"))
