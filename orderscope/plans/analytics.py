"""Sales, customer and payment analytics over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderscope.operators import calendar, customers, locations, payments, rankings
from orderscope.plans import defaults as d
from orderscope.sources.tables import order_records


def top_products_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_products_per_category(order_records(spark, tables_dir), d.TOP_K)


def top_city_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_city_per_category(order_records(spark, tables_dir), d.DENYLIST)


def units_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.units_by_hour_of_day(order_records(spark, tables_dir), d.REPORT_YEAR)


def daily_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.daily_units(order_records(spark, tables_dir), d.REPORT_YEAR)


def country_monthly_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.country_monthly_units(order_records(spark, tables_dir), d.DENYLIST)


def category_month_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.category_month_pivot(order_records(spark, tables_dir), d.REPORT_YEAR)


def category_yearly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.category_yearly_growth(order_records(spark, tables_dir), d.GROWTH_YEARS)


def rolling_units_30d(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.rolling_units_30d(order_records(spark, tables_dir), d.REPORT_YEAR)


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_order_summary(order_records(spark, tables_dir))


def new_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.new_customers_by_month(order_records(spark, tables_dir))


def monthly_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.monthly_cohort_retention(order_records(spark, tables_dir))


def customer_order_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_order_sessions(order_records(spark, tables_dir), d.SESSION_GAP_MINUTES)


def monthly_revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments.monthly_revenue_by_category(order_records(spark, tables_dir))


def payment_failure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments.payment_failure_rates(order_records(spark, tables_dir))


def failure_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments.failure_reason_counts(order_records(spark, tables_dir))


def order_value_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments.order_value_distribution(order_records(spark, tables_dir))


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_lifetime_value(order_records(spark, tables_dir))


def repeat_purchase_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.repeat_purchase_intervals(order_records(spark, tables_dir))


def failed_payment_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments.failed_payment_recovery(order_records(spark, tables_dir))


def customer_location_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return locations.customer_location_history(order_records(spark, tables_dir))
