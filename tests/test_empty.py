"""Operators on empty input: no errors, and zero-filled outputs keep their spines."""

from orderscope.operators import calendar, customers, feed_ops, payments, quality, reports, timelines, trends
from orderscope.schema import ORDER_SCHEMA
from orderscope.sources import feed


def test_empty_orders(spark):
    empty = spark.createDataFrame([], ORDER_SCHEMA)
    assert reports.category_units(empty, ["enya"]).count() == 0
    assert reports.city_category_units(empty, ["enya"]).count() == 0
    rollup = reports.country_category_rollup(empty, ["enya"]).collect()
    assert [(r.level, r.quantity) for r in rollup] == [("total", None)]
    monthly = trends.product_monthly_trends(empty, ["Mop", "Glue"], 2021).collect()
    assert len(monthly) == 24 and all(r.avg_qty == 0.0 for r in monthly)
    assert trends.avg_qty_or_zero(empty, "Mop", 2021, 1).first().avg_qty == 0.0
    assert timelines.sales_timeline(empty, 2021).count() == 0
    hours = calendar.units_by_hour_of_day(empty, 2021).collect()
    assert len(hours) == 24 and all(r.orders == 0 and r.units == 0 for r in hours)
    assert calendar.daily_units(empty, 2021).count() == 365
    assert calendar.rolling_units_30d(empty, 2021).count() == 0
    assert customers.customer_order_sessions(empty).count() == 0
    assert customers.monthly_cohort_retention(empty).count() == 0
    assert payments.payment_failure_rates(empty).count() == 0
    share = quality.dirty_row_share(empty).first()
    assert (share.rows, share.dirty_rows, share.dirty_share) == (0, 0, 0.0)
    audit = quality.report_filter_audit(empty, ["enya"], 2021).collect()
    assert len(audit) == 16 and all(r.rows == 0 for r in audit)
    profile = quality.column_quality_profile(empty).collect()
    assert len(profile) == 16 and all(r.rows == 0 and r.distinct_values == 0 for r in profile)


def test_empty_feed(spark):
    lines = spark.createDataFrame([], "file_name string, line_no bigint, line string, received_at timestamp_ntz")
    parsed = feed.parse_feed_lines(lines)
    assert parsed.count() == 0
    lag = feed_ops.arrival_lag_profile(parsed).collect()
    assert len(lag) == 7 and all(r.rows == 0 and r.share == 0.0 for r in lag)
    assert feed_ops.late_feed_rows(parsed).count() == 0
    assert feed_ops.feed_file_manifest(parsed).count() == 0
