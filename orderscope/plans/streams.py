"""Streaming jobs over a table folder's landed feed.

The feed table is read as a file stream; each job keeps its checkpoint and
output under the session's shared folder, keyed by the input location, so
running a job again processes only files it has not seen (none, for a
static table) and returns the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderscope.plans import defaults as d
from orderscope.plans import storage
from orderscope.session import output_dir
from orderscope.sources.tables import ORDER_FEED_LINES, table_path
from orderscope.streaming import feed_stream


def _paths(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    landing = table_path(tables_dir, ORDER_FEED_LINES)
    return landing, output_dir(spark, "streams", name, storage.key_of(tables_dir))


def streaming_category_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    landing, out = _paths(spark, tables_dir, "category_units")
    feed_stream.run_category_totals(spark, landing, out, d.DENYLIST)
    return feed_stream.read_category_totals(spark, out)


def streaming_order_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    landing, out = _paths(spark, tables_dir, "first_lines")
    feed_stream.run_first_versions(spark, landing, out)
    return feed_stream.read_first_versions(spark, out)


def hourly_category_units_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    landing, out = _paths(spark, tables_dir, "hourly_units")
    feed_stream.run_hourly_category_units(spark, landing, out, d.LATENESS_HOURS)
    return feed_stream.read_hourly_category_units(spark, out)


def hourly_failure_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    landing, out = _paths(spark, tables_dir, "hourly_payment_failures")
    feed_stream.run_hourly_failures(spark, landing, out, d.LATENESS_HOURS)
    return feed_stream.read_failure_spikes(spark, out, d.SPIKE_MIN_ATTEMPTS, d.SPIKE_THRESHOLD)


def live_customer_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    landing, out = _paths(spark, tables_dir, "customer_sessions")
    feed_stream.run_customer_sessions(spark, landing, out, d.SESSION_GAP_MINUTES, d.LATENESS_HOURS)
    return feed_stream.read_customer_sessions(spark, out)
