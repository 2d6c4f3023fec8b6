"""Learned views of the orders: payment-failure scoring, customer segments
and a monthly unit forecast.

The failure model and the segments are Spark ML estimators trained on
DataFrames (distributed gradient steps and Lloyd iterations).  The
forecast fits one small regression per category over its monthly history,
which is bounded by the calendar, in ``applyInPandas``.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.operators.orders import distinct_orders
from orderscope.schema import SENTINEL_ID
from orderscope.session import shared_dir, ship_by_value

ship_by_value(__name__)

MISSING = "(missing)"

# Order attributes the failure model may use, none derived from the outcome.
FAILURE_CATEGORICAL = ("payment_type", "website", "product_category")
FAILURE_NUMERIC = ("log_qty", "log_price", "log_value", "hour", "month")


def _failure_features(orders: DataFrame) -> DataFrame:
    d = distinct_orders(
        orders, "payment_type", "website", "product_category", "qty", "product_price", "datetime", "txn_success"
    )
    label = F.when(F.col("txn_success") == "N", 1.0).when(F.col("txn_success") == "Y", 0.0)
    return d.select(
        "order_id",
        label.alias("label"),
        *[F.coalesce(F.col(c), F.lit(MISSING)).alias(c) for c in FAILURE_CATEGORICAL],
        F.log1p("qty").alias("log_qty"),
        F.log1p("product_price").alias("log_price"),
        F.log1p(F.col("qty") * F.col("product_price")).alias("log_value"),
        F.coalesce(F.hour("datetime"), F.lit(-1)).cast("double").alias("hour"),
        F.coalesce(F.month("datetime"), F.lit(0)).cast("double").alias("month"),
    )


def failure_pipeline() -> Pipeline:
    idx = StringIndexer(
        inputCols=list(FAILURE_CATEGORICAL), outputCols=[f"{c}_i" for c in FAILURE_CATEGORICAL], handleInvalid="keep"
    )
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in FAILURE_CATEGORICAL], outputCols=[f"{c}_v" for c in FAILURE_CATEGORICAL])
    asm = VectorAssembler(inputCols=[f"{c}_v" for c in FAILURE_CATEGORICAL] + list(FAILURE_NUMERIC), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=200, tol=1e-6, regParam=1e-4)
    return Pipeline(stages=[idx, enc, asm, lr])


def payment_failure_model(orders: DataFrame, holdout_every: int = 5) -> DataFrame:
    """(order_id, p_failure) for the held-out orders (order_id divisible by
    ``holdout_every``); trained on the other orders with a known outcome."""
    feats = _failure_features(orders)
    held = F.col("order_id") % holdout_every == 0
    train = feats.where(~held & F.col("label").isNotNull())
    model = failure_pipeline().fit(train)
    scored = model.transform(feats.where(held))
    return scored.select("order_id", vector_to_array("probability")[1].alias("p_failure"))


SEGMENT_FEATURES = ("log_orders", "log_units", "log_spend", "failure_rate")


def customer_features(orders: DataFrame) -> DataFrame:
    """Per known customer: distinct orders, units, paid spend and the share
    of failed payments among known outcomes."""
    d = distinct_orders(orders, "customer_id", "qty", "product_price", "txn_success").where(
        F.col("customer_id") != F.lit(SENTINEL_ID)
    )
    agg = d.groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        F.sum("qty").cast("bigint").alias("units"),
        F.coalesce(F.sum(F.when(F.col("txn_success") == "Y", F.col("qty") * F.col("product_price"))), F.lit(0.0)).alias("spend"),
        F.count(F.when(F.col("txn_success") == "N", 1)).alias("_failed"),
        F.count(F.when(F.col("txn_success").isin("Y", "N"), 1)).alias("_known"),
    )
    return agg.select(
        "customer_id", "orders", "units", "spend",
        F.when(F.col("_known") > 0, F.col("_failed") / F.col("_known")).otherwise(F.lit(0.0)).alias("failure_rate"),
    )


def customer_segments(orders: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """(customer_id, segment, orders, units, spend, failure_rate): k-means
    on standardised log order count, log units, log spend and failure rate."""
    # One row per customer, read by the scaler, k-means and the final
    # assignment: checkpointed once instead of re-aggregating the orders.
    shared_dir(orders.sparkSession)
    feats = customer_features(orders).select(
        "*",
        F.log1p("orders").alias("log_orders"),
        F.log1p("units").alias("log_units"),
        F.log1p("spend").alias("log_spend"),
    ).checkpoint()
    asm = VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    km = KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed)
    model = Pipeline(stages=[asm, scaler, km]).fit(feats)
    return model.transform(feats).select(
        "customer_id", F.col("segment").cast("int").alias("segment"), "orders", "units", "spend", "failure_rate"
    )


# --- forecast -------------------------------------------------------------------

FORECAST_SCHEMA = "product_category string, period string, units_forecast double"


def fit_seasonal_trend(months: np.ndarray, units: np.ndarray, horizon: int, half_life: float = 18.0) -> np.ndarray:
    """Forecast ``horizon`` months after the last one: least squares of
    log(1 + units) on a linear trend and month-of-year effects, over all
    months (zero-filled), where a month counts half as much as one
    ``half_life`` months later; returns units."""
    last = int(months.max())
    idx = np.arange(int(months.min()), last + 1)
    series = pd.Series(units, index=months).reindex(idx, fill_value=0).to_numpy(dtype=float)
    y = np.log1p(series)

    def design(m: np.ndarray) -> np.ndarray:
        season = np.zeros((len(m), 12))
        season[np.arange(len(m)), m % 12] = 1.0
        return np.column_stack([(m - last).astype(float), season])

    weight = 0.5 ** ((last - idx) / (2 * half_life))
    coef, *_ = np.linalg.lstsq(design(idx) * weight[:, None], y * weight, rcond=None)
    future = np.arange(last + 1, last + 1 + horizon)
    return np.clip(np.expm1(design(future) @ coef), 0.0, None), future


def _forecast_group(horizon: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        values, future = fit_seasonal_trend(pdf["m"].to_numpy(), pdf["units"].to_numpy(), horizon)
        return pd.DataFrame(
            {
                "product_category": pdf["product_category"].iloc[0],
                "period": [f"{m // 12:04d}-{m % 12 + 1:02d}" for m in future],
                "units_forecast": values,
            }
        )

    return run


def monthly_units_forecast(orders: DataFrame, horizon: int = 12) -> DataFrame:
    """(product_category, period, units_forecast) for the ``horizon`` months
    after each category's last month with orders."""
    monthly = (
        orders.where(F.col("product_category").isNotNull() & F.col("datetime").isNotNull())
        .groupBy("product_category", (F.year("datetime") * 12 + F.month("datetime") - 1).alias("m"))
        .agg(F.sum("qty").cast("bigint").alias("units"))
    )
    return monthly.groupBy("product_category").applyInPandas(_forecast_group(horizon), FORECAST_SCHEMA)
