"""Jobs over the landed order feed: manifests, lateness, versions, merges.

All of them start from ``parse_feed_lines``; a line's validity is decided
once per line in the JVM.  File order is arrival order: ascending
received_at, then file_name.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderscope.functions.joins import join_dimension
from orderscope.functions.periods import literal_rows
from orderscope.operators.orders import comparable_rows, spread_orders
from orderscope.schema import ORDER_COLUMNS
from orderscope.session import shared_dir
from orderscope.sources.feed import valid_feed_rows


def feed_file_manifest(parsed: DataFrame) -> DataFrame:
    """Per landed file: arrival, line counts, distinct orders and the order
    time range of its valid rows."""
    valid = F.col("reason").isNull()
    per_order = parsed.groupBy("file_name", "order_id", valid.alias("_valid")).agg(
        F.min("received_at").alias("received_at"),
        F.count("*").alias("n"),
        F.min("datetime").alias("lo"),
        F.max("datetime").alias("hi"),
    )
    return per_order.groupBy("file_name").agg(
        F.min("received_at").alias("received_at"),
        F.sum("n").cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("_valid"), F.col("n"))), F.lit(0)).cast("bigint").alias("valid_lines"),
        F.coalesce(F.sum(F.when(~F.col("_valid"), F.col("n"))), F.lit(0)).cast("bigint").alias("rejected_lines"),
        F.count(F.when(F.col("_valid"), F.col("order_id"))).alias("distinct_orders"),
        F.min(F.when(F.col("_valid"), F.col("lo"))).alias("min_datetime"),
        F.max(F.when(F.col("_valid"), F.col("hi"))).alias("max_datetime"),
    )


# Lag buckets: (name, lower bound in hours); each excludes the next bound.
LAG_BUCKETS = (
    ("negative", None),
    ("0-1h", 0),
    ("1-6h", 1),
    ("6-24h", 6),
    ("1-7d", 24),
    ("7-30d", 24 * 7),
    ("30d+", 24 * 30),
)


def arrival_lag_profile(parsed: DataFrame) -> DataFrame:
    """(bucket, rows, share): the delay from order time to file arrival of
    valid rows, in fixed buckets, zero-filled."""
    rows = valid_feed_rows(parsed).where(F.col("datetime").isNotNull())
    lag_us = F.expr("timestampdiff(MICROSECOND, datetime, received_at)")
    hour_us = 3600 * 1_000_000
    bucket = F.lit("negative")
    for name, lo in LAG_BUCKETS[1:]:
        bucket = F.when(lag_us >= F.lit(lo * hour_us), F.lit(name)).otherwise(bucket)
    counts = rows.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("n"))
    spine = literal_rows(parsed.sparkSession, [(b, i) for i, (b, _) in enumerate(LAG_BUCKETS)], ["bucket", "ord"])
    filled = spine.join(counts, "bucket", "left").select(
        "bucket", "ord", F.coalesce("n", F.lit(0)).cast("bigint").alias("rows")
    )
    total = F.sum("rows").over(Window.partitionBy())
    return filled.select(
        "bucket",
        "rows",
        F.when(total > 0, F.col("rows") / total).otherwise(F.lit(0.0)).alias("share"),
    )


def feed_order_versions(orders: DataFrame, parsed: DataFrame) -> DataFrame:
    """Orders seen in the feed with at least two distinct versions across the
    feed and the order table.  Only order ids the feed mentions are pulled
    from the order table (a semi-join), so the version count shuffles the
    feed-sized slice of it."""
    feed = valid_feed_rows(parsed)
    feed_ids = feed.select("order_id").distinct()
    records = orders.select(*ORDER_COLUMNS).join(feed_ids, "order_id", "left_semi")
    pool = feed.select(
        *ORDER_COLUMNS, F.lit(1).alias("_f"), F.lit(False).alias("_r"), "received_at"
    ).unionByName(
        records.select(
            *ORDER_COLUMNS, F.lit(0).alias("_f"), F.lit(True).alias("_r"),
            F.lit(None).cast("timestamp_ntz").alias("received_at"),
        )
    )
    versions = pool.groupBy(*ORDER_COLUMNS).agg(
        F.sum("_f").alias("_f"), F.max("_r").alias("_r"),
        F.min("received_at").alias("lo"), F.max("received_at").alias("hi"),
    )
    per_order = versions.groupBy("order_id").agg(
        F.count("*").alias("versions"),
        F.sum("_f").cast("bigint").alias("feed_lines"),
        F.max("_r").alias("in_records"),
        F.min("lo").alias("first_received"),
        F.max("hi").alias("last_received"),
    )
    return per_order.where((F.col("feed_lines") >= 1) & (F.col("versions") >= 2))


def latest_feed_versions(parsed: DataFrame, columns: Iterable[str] = ORDER_COLUMNS) -> DataFrame:
    """The given columns of the latest arrived valid row of each order id in the
    feed: greatest (received_at, file_name, line_no).  ``max_by`` aggregates partially
    before the shuffle, so an order restated many times stays cheap."""
    feed = valid_feed_rows(parsed)
    key = F.struct("received_at", "file_name", "line_no")
    row = F.struct(*columns)
    return feed.groupBy("order_id").agg(F.max_by(row, key).alias("r")).select("r.*")


def upsert_feed_into_orders(orders: DataFrame, parsed: DataFrame, columns: Iterable[str] = ORDER_COLUMNS) -> DataFrame:
    """One row per order id of the order table and the valid feed: the
    latest arrived feed version where the feed has one, else the table's row.
    A job that needs only some ``columns`` of these rows shuffles less by naming them."""
    latest = latest_feed_versions(parsed, columns)
    in_feed = valid_feed_rows(parsed).select("order_id", F.lit(True).alias("in_feed"))
    # Not an anti join: Spark would move that below the spreading and shuffle the whole table for each of the two.
    marked = spread_orders(comparable_rows(orders, columns)).distinct().join(in_feed, "order_id", "left")
    kept = marked.where(F.col("in_feed").isNull()).select(*columns)
    return kept.unionByName(latest)


def file_watermarks(files: DataFrame, allowance_hours: int = 24) -> DataFrame:
    """(file_name, watermark): the latest order time of all files that arrived
    earlier minus the allowance, null for the first file.

    ``files`` has file_name, received_at and latest, in one or more rows per
    file.  The running maximum is computed in two levels so no task holds
    every file: within each arrival day, over the files of that day; across
    days, over one summary row per day.
    """
    shared_dir(files.sparkSession)
    files = (
        files.groupBy("file_name")
        .agg(F.min("received_at").alias("received_at"), F.max("latest").alias("latest"))
        .withColumn("day", F.col("received_at").cast("date"))
        .checkpoint()
    )
    in_day = Window.partitionBy("day").orderBy("received_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("prev_in_day", F.max("latest").over(in_day))
    days = files.groupBy("day").agg(F.max("latest").alias("latest"))
    across = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("day", F.max("latest").over(across).alias("prev_days"))
    latest = F.greatest("prev_in_day", "prev_days")
    return files.join(days, "day").select("file_name", F.timestamp_add("HOUR", F.lit(-allowance_hours), latest).alias("watermark"))


def late_feed_rows(parsed: DataFrame, allowance_hours: int = 24) -> DataFrame:
    """(file_name, line_no, order_id, datetime, watermark) of valid rows whose
    order time is before the watermark of their file."""
    rows = valid_feed_rows(parsed).where(F.col("datetime").isNotNull())
    # Files without a valid timed row neither move the watermark nor have rows to judge.
    files = file_watermarks(rows.select("file_name", "received_at", F.col("datetime").alias("latest")), allowance_hours)
    j = join_dimension(rows, files, "file_name", how="inner")
    return j.where(F.col("datetime") < F.col("watermark")).select(
        "file_name", "line_no", "order_id", "datetime", "watermark"
    )


def storefront_outage_windows(parsed: DataFrame, min_attempts: int = 10, threshold: float = 0.5) -> DataFrame:
    """(website, start, end, hours, attempts, failures): runs of consecutive
    storefront-hours whose payment failure rate reaches ``threshold`` over at
    least ``min_attempts`` attempts, merged into incidents; ``end`` is the
    first hour after the run.  Valid feed rows with a time, a storefront and
    outcome Y or N count.  Runs are found with a per-storefront window over
    failing hours (bounded by the calendar): an hour's index minus its rank
    is constant along a run."""
    rows = valid_feed_rows(parsed).where(
        F.col("datetime").isNotNull() & F.col("website").isNotNull() & F.col("txn_success").isin("Y", "N")
    )
    hour_index = F.datediff(F.col("datetime").cast("date"), F.lit("1970-01-01").cast("date")) * 24 + F.hour("datetime")
    hours = rows.groupBy("website", hour_index.cast("bigint").alias("h")).agg(
        F.count("*").alias("attempts"), F.count(F.when(F.col("txn_success") == "N", 1)).alias("failures")
    )
    failing = hours.where(
        (F.col("attempts") >= min_attempts) & (F.col("failures") / F.col("attempts") >= threshold)
    )
    run = F.col("h") - F.row_number().over(Window.partitionBy("website").orderBy("h"))
    runs = failing.withColumn("_run", run).groupBy("website", "_run").agg(
        F.min("h").alias("h0"),
        F.max("h").alias("h1"),
        F.count("*").alias("hours"),
        F.sum("attempts").alias("attempts"),
        F.sum("failures").alias("failures"),
    )
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return runs.select(
        "website",
        F.timestamp_add("HOUR", F.col("h0"), epoch).alias("start"),
        F.timestamp_add("HOUR", F.col("h1") + 1, epoch).alias("end"),
        "hours",
        F.col("attempts").cast("bigint").alias("attempts"),
        F.col("failures").cast("bigint").alias("failures"),
    )
