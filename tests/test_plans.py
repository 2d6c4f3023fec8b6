"""Properties of the physical plans: scans, pushed filters, Python steps."""

import pytest

from orderscope.operators import quality as quality_operators
from orderscope.operators.orders import spread_orders
from orderscope.plans import analytics, quality, reports
from orderscope.sources.tables import order_records


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str, table: str) -> int:
    return sum(1 for line in plan.splitlines() if "FileScan parquet" in line and f"{table}.parquet" in line)


@pytest.mark.parametrize("job", [reports.product_monthly_trends, reports.product_yearly_trends])
def test_trends_scan_orders_once(spark, tables_dir, job):
    plan = _plan(job(spark, tables_dir))
    assert _scans(plan, "order_records") == 1


def test_report_filters_reach_the_scan(spark, tables_dir):
    plan = _plan(reports.category_units(spark, tables_dir))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "IsNotNull(product_category)" in scan and "IsNotNull(country)" in scan
    assert "ReadSchema: struct<product_category:string,qty:int,country:string>" in scan


def test_time_range_is_pushed(spark, tables_dir):
    plan = _plan(reports.sales_timeline(spark, tables_dir))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "GreaterThanOrEqual(datetime,2021-01-01T00:00)" in scan
    assert "LessThan(datetime,2022-01-01" in scan


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "job",
    [
        reports.category_units,
        reports.country_category_units,
        reports.city_category_units,
        reports.product_monthly_trends,
        reports.sales_timeline,
        analytics.customer_order_sessions,
        analytics.monthly_cohort_retention,
        analytics.rolling_units_30d,
        quality.column_quality_profile,
        quality.country_typo_candidates,
    ],
)
def test_no_python_in_jvm_jobs(spark, tables_dir, job):
    plan = _plan(job(spark, tables_dir))
    assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_sessions_read_order_rows_once(spark, tables_dir):
    # The per-instant table is checkpointed; the final plan reads it, not the orders.
    plan = _plan(analytics.customer_order_sessions(spark, tables_dir))
    assert _scans(plan, "order_records") == 0


def test_scale_settings():
    from orderscope.session import scale_settings

    conf = scale_settings(100 * 2**40)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert scale_settings(1)["spark.sql.shuffle.partitions"] == "200"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_hot_instant_spreads_over_sort_partitions(spark):
    from pyspark.sql import functions as F

    from orderscope.operators.timelines import sales_timeline

    # Made-up orders: half of them at one instant with the same quantity.
    df = spark.range(20000).select(
        F.col("id").alias("order_id"),
        F.when(F.col("id") % 2 == 0, F.lit("2021-06-01 00:00:00"))
        .otherwise(F.format_string("2021-07-%02d 10:00:00", (F.col("id") % 28 + 1).cast("int")))
        .cast("timestamp_ntz")
        .alias("datetime"),
        F.lit(1).alias("qty"),
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = sales_timeline(df, 2021)
        sizes = [n for n in out.withColumn("_p", F.spark_partition_id()).groupBy("_p").count().collect()]
        hot = out.where(F.col("datetime") == F.lit("2021-06-01 00:00:00").cast("timestamp_ntz"))
        hot_parts = hot.withColumn("_p", F.spark_partition_id()).select("_p").distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert hot_parts > 1
    assert max(r["count"] for r in sizes) < 10000


def test_profile_spreads_a_table_of_one_large_file(spark, tables_dir, monkeypatch):
    monkeypatch.setattr(quality_operators, "spread_orders", lambda orders: spread_orders(orders, 100), raising=False)
    assert "REPARTITION_BY_NUM" in _plan(quality_operators.column_quality_profile(order_records(spark, tables_dir)))


def test_profile_shuffles_no_repeating_column_row_by_row(spark, tables_dir, monkeypatch):
    monkeypatch.setattr(quality_operators, "spread_orders", lambda orders: spread_orders(orders, 100))
    plan = _plan(quality_operators.column_quality_profile(order_records(spark, tables_dir)))
    # Right below the spreading is the scan of its columns.
    scan = next(line for line in plan.partition("REPARTITION_BY_NUM")[2].splitlines() if "FileScan parquet" in line)
    assert "customer_name" in scan and "website" not in scan
    assert _scans(plan, "order_records") == 2
