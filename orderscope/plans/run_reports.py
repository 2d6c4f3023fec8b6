"""Run the four report questions and publish each result in its own folder.

Question 1: category_units, country_category_units.  Question 2:
product_monthly_trends, product_yearly_trends.  Question 3:
city_category_units.  Question 4: sales_timeline, country_sales_timeline.

The columns that the reports need are copied from the orders once, and every
report is computed from that copy with its own filters and default
parameters.  A report is written to a staging folder
and renamed into place when its job has committed, so a stopped run leaves
no partial report visible; a restarted run skips published reports and
computes only the missing ones.  The manifest (report, rows) is rewritten at
the end from the published folders, so a rerun of a finished run gives the
same outputs and manifest.  The job over a table folder keeps a folder of reports
for each state of the order table, so new orders give new reports.  Timelines are written range-partitioned in
their sort order: part file i holds the i-th time range, sorted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.operators import reports, timelines, trends
from orderscope.plans import defaults as d
from orderscope.plans import storage
from orderscope.session import output_dir
from orderscope.sources.tables import ORDER_RECORDS, order_records, table_path

REPORTS = (
    "category_units",
    "country_category_units",
    "product_monthly_trends",
    "product_yearly_trends",
    "city_category_units",
    "sales_timeline",
    "country_sales_timeline",
)

REPORT_COLUMNS = ("order_id", "product_name", "product_category", "city", "country", "qty", "datetime")


def build_reports(orders: DataFrame) -> dict[str, DataFrame]:
    return {
        "category_units": reports.category_units(orders, d.DENYLIST),
        "country_category_units": reports.country_category_units(orders, d.DENYLIST),
        "product_monthly_trends": trends.product_monthly_trends(orders, d.TREND_PRODUCTS, d.REPORT_YEAR),
        "product_yearly_trends": trends.product_yearly_trends(orders, d.TREND_PRODUCTS, d.TREND_YEARS),
        "city_category_units": reports.city_category_units(orders, d.DENYLIST),
        "sales_timeline": timelines.sales_timeline(orders, d.REPORT_YEAR),
        "country_sales_timeline": timelines.country_sales_timeline(orders, d.REPORT_YEAR, d.DENYLIST),
    }


def run_all_reports(
    spark: SparkSession, orders: DataFrame, out_dir: str, stop_after: int | None = None
) -> DataFrame:
    """Publish every missing report under ``out_dir/<report>`` and write
    ``out_dir/_manifest``; ``stop_after`` ends the run after that many newly
    written reports (to exercise restarts).  Returns the manifest."""
    source = f"{out_dir}/_orders"
    if not storage.is_complete(spark, source):
        orders.select(*REPORT_COLUMNS).write.mode("overwrite").parquet(source)
    built = build_reports(spark.read.parquet(source))
    written = 0
    for name in REPORTS:
        final = f"{out_dir}/{name}"
        if storage.is_complete(spark, final):
            continue
        if stop_after is not None and written >= stop_after:
            return read_manifest(spark, out_dir)
        staging = f"{out_dir}/_staging/{name}-{uuid.uuid4().hex}"
        built[name].write.mode("overwrite").parquet(staging)
        if not storage.rename(spark, staging, final):
            raise OSError(f"could not publish {final}")
        written += 1
    rows = [(name, spark.read.parquet(f"{out_dir}/{name}").count()) for name in REPORTS]
    manifest = spark.createDataFrame(rows, "report string, rows bigint")
    manifest.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/_manifest")
    return read_manifest(spark, out_dir)


def read_manifest(spark: SparkSession, out_dir: str) -> DataFrame:
    path = f"{out_dir}/_manifest"
    if not storage.is_complete(spark, path):
        return spark.createDataFrame([], "report string, rows bigint")
    return spark.read.parquet(path).select("report", F.col("rows").cast("bigint"))


def run_all_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = storage.state_of(spark, table_path(tables_dir, ORDER_RECORDS))
    out = output_dir(spark, "reports", storage.key_of(f"{tables_dir} {state}"))
    return run_all_reports(spark, order_records(spark, tables_dir), out)
