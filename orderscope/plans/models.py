"""Learning jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderscope.operators import models, recommend
from orderscope.plans import defaults as d
from orderscope.sources.tables import order_records, product_catalog


def payment_failure_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.payment_failure_model(order_records(spark, tables_dir))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.customer_segments(order_records(spark, tables_dir))


def monthly_units_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.monthly_units_forecast(order_records(spark, tables_dir))


def recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend.recommend_products(
        order_records(spark, tables_dir), product_catalog(spark, tables_dir), d.RECOMMENDATION_CUTOFF, d.RECOMMENDED_PRODUCTS
    )
