from datetime import datetime

import pytest
from pyspark.sql import functions as F

from orderscope.operators import feed_ops
from orderscope.operators.orders import spread_orders
from orderscope.plans import run_reports, storage
from orderscope.plans.exports import export_order_csv
from orderscope.schema import FEED_ROW_SCHEMA, ORDER_COLUMNS, ORDER_SCHEMA
from orderscope.session import scratch_dir
from orderscope.sources import feed
from orderscope.sources.csv_io import csv_scan, order_csv_lines, read_order_csv, write_order_csv
from orderscope.sources.tables import order_feed_lines, order_records
from tests.feed_rules import check_line

NOON = datetime(2022, 3, 1, 12)


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def _rules_valid(spark, tables_dir):
    out = []
    for r in order_feed_lines(spark, tables_dir).collect():
        reason, _, values = check_line(r.line)
        if reason is None:
            out.append((*values, r.file_name, r.line_no, r.received_at))
    return out


def test_csv_round_trip(spark, tables_dir_01):
    orders = order_records(spark, tables_dir_01)
    path = scratch_dir(spark, "csv")
    write_order_csv(orders, path)
    back = read_order_csv(spark, path)
    assert _rows(back) == _rows(orders)


def test_spark_csv_reader_round_trip(spark, tables_dir):
    orders = order_records(spark, tables_dir)
    path = scratch_dir(spark, "csv-spark")
    write_order_csv(orders, path)
    assert _rows(csv_scan(spark, path)) == _rows(orders)
    assert csv_scan(spark, path, infer=True).columns == list(ORDER_COLUMNS)


def test_csv_line_format(spark):
    # An order row made up for the test: quoting, the null token and an empty city.
    row = (1, -1, None, 3, 'Notebook, A5 "dot grid"', "null", "card", 7, 12.0, None, "Kenya", "", "a.example", None, "N", "Declined, retry later")
    df = spark.createDataFrame(
        [row],
        "order_id long, customer_id long, customer_name string, product_id long, product_name string, "
        "product_category string, payment_type string, qty int, product_price double, datetime timestamp_ntz, "
        "country string, city string, website string, txn_id long, txn_success string, failure_reason string")
    df = df.withColumn("datetime", F.lit("2022-12-03 10:15:00.001").cast("timestamp_ntz"))
    line = order_csv_lines(df).first().line
    assert line == '1,-1,null,3,"Notebook, A5 ""dot grid""","null",card,7,12.0,2022-12-03T10:15:00.001Z,Kenya,,a.example,null,N,"Declined, retry later"'


def test_export_job_replaces_output(spark, tables_dir):
    a = export_order_csv(spark, tables_dir).count()
    b = export_order_csv(spark, tables_dir).count()
    assert a == b == order_records(spark, tables_dir).count()


def test_run_all_reports_resumes(spark, tables_dir):
    orders = order_records(spark, tables_dir)
    out = scratch_dir(spark, "reports")
    partial = run_reports.run_all_reports(spark, orders, out, stop_after=3)
    assert partial.count() == 0
    published = [n for n in run_reports.REPORTS if storage.is_complete(spark, f"{out}/{n}")]
    assert published == list(run_reports.REPORTS[:3])
    manifest = {r.report: r.rows for r in run_reports.run_all_reports(spark, orders, out).collect()}
    again = {r.report: r.rows for r in run_reports.run_all_reports(spark, orders, out).collect()}
    assert manifest == again
    assert set(manifest) == set(run_reports.REPORTS)
    built = run_reports.build_reports(orders)
    for name in run_reports.REPORTS:
        assert manifest[name] == built[name].count()


def test_reports_follow_the_order_table(spark, tables_dir):
    orders = order_records(spark, tables_dir)
    folder = scratch_dir(spark, "growing")
    orders.limit(500).write.parquet(f"{folder}/order_records.parquet")
    for size in (500, 900):
        got = {r.report: r.rows for r in run_reports.run_all_reports_job(spark, folder).collect()}
        now = order_records(spark, folder)
        assert now.count() == size
        assert got == {name: df.count() for name, df in run_reports.build_reports(now).items()}
        orders.limit(400).write.mode("append").parquet(f"{folder}/order_records.parquet")


def test_csv_keeps_every_text(spark):
    texts = ["a\nb", "\n", "c\r\nd\re", "\r", 'say "hi", then', '"', "", "null", "NULL", " padded ", "é,\u2028", None, "x" * 100_000 + "\n" + '"' * 999]
    plain = (1, 7, "name", 2, "Mop", "Household", "card", 3, 0.5, datetime(2022, 1, 2, 3, 4, 5, 1000), "France", "Lyon", "a.example", 1, "Y", "N/A")
    rows = [(i, plain[1], t, *plain[3:11], texts[-1 - i], *plain[12:15], t) for i, t in enumerate(texts)]
    orders = spark.createDataFrame(rows + rows[:1], ORDER_SCHEMA)
    path = scratch_dir(spark, "csv")
    write_order_csv(orders, path)
    for back in (read_order_csv(spark, path), csv_scan(spark, path)):
        assert sorted(map(tuple, back.collect()), key=str) == sorted(rows + rows[:1], key=str)
    assert csv_scan(spark, path, infer=True).count() == len(rows) + 1


def test_merge_spreads_a_table_of_one_large_file(spark, tables_dir, monkeypatch):
    monkeypatch.setattr(feed_ops, "spread_orders", lambda orders: spread_orders(orders, 100), raising=False)
    parsed = feed.parse_feed_lines(order_feed_lines(spark, tables_dir))
    merged = feed_ops.upsert_feed_into_orders(order_records(spark, tables_dir), parsed)
    assert "REPARTITION_BY_NUM" in merged._jdf.queryExecution().executedPlan().toString()


def test_merge_shuffles_the_order_table_once(spark, tables_dir, monkeypatch):
    monkeypatch.setattr(feed_ops, "spread_orders", lambda orders: spread_orders(orders, 100))
    parsed = feed.parse_feed_lines(order_feed_lines(spark, tables_dir))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = feed_ops.upsert_feed_into_orders(order_records(spark, tables_dir), parsed)
        plan = merged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The order table, the ids in the feed and the feed's latest rows.
    assert plan.count("Exchange hashpartitioning") == 3


def _order(order_id, **values):
    """An order row made up for the tests."""
    return tuple((dict.fromkeys(ORDER_COLUMNS) | {"order_id": order_id, "qty": 1, "product_price": 2.0} | values).values())


@pytest.mark.parametrize("rows_per_task", [2, 100])
def test_merge_keeps_rows_that_differ(spark, monkeypatch, rows_per_task):
    monkeypatch.setattr(feed_ops, "spread_orders", lambda orders: spread_orders(orders, rows_per_task))
    rows = [_order(1), _order(1), _order(2, city="Lyon"), _order(2, country="Lyon"), _order(None), _order(3), _order(3, city="")]
    lines = [(*_order(order_id, qty=qty), "a.csv", qty, NOON) for order_id, qty in ((3, 5), (3, 6), (4, 7))]
    parsed = spark.createDataFrame(lines, FEED_ROW_SCHEMA).withColumn("reason", F.lit(None).cast("string"))
    merged = feed_ops.upsert_feed_into_orders(spark.createDataFrame(rows, ORDER_SCHEMA), parsed)
    assert _rows(merged) == sorted([_order(1), *rows[2:5], _order(3, qty=6), _order(4, qty=7)], key=repr)
    few = feed_ops.upsert_feed_into_orders(spark.createDataFrame(rows, ORDER_SCHEMA), parsed, ("qty", "product_price"))
    assert _rows(few) == _rows(merged, ("qty", "product_price"))
