"""Products to offer to each customer, learned from what all customers bought."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.functions.draws import dense_index
from orderscope.functions.predicates import ntz_literal
from orderscope.schema import SENTINEL_ID
from orderscope.session import shared_dir, ship_by_value

ship_by_value(__name__)

FACTORS = 4
REGULARIZATION = 0.1
CONFIDENCE = 1.0
ITERATIONS = 10
# Scores held at a time by a task.
_BLOCK_SCORES = 2_000_000


def recommend_products(
    orders: DataFrame, catalog: DataFrame, cutoff: datetime | str, k: int = 5, factors: int = FACTORS, seed: int = 42
) -> DataFrame:
    """(customer_id, rank, product_id): the ``k`` catalog products that suit each customer best
    among those it has not bought before ``cutoff``, or all of them if fewer remain.

    Customers and products get factors from the purchases of all customers (alternating least
    squares on implicit feedback); a product's score is the product of both.  Products without
    a purchase come last, by id.  The products' factors, a few numbers for each catalog row,
    go to every task; customers stay distributed."""
    known = (F.col("customer_id") != SENTINEL_ID) & (F.col("product_id") != SENTINEL_ID) & (F.col("datetime") < ntz_literal(cutoff))
    bought = orders.where(known).select("customer_id", "product_id").distinct()
    shared_dir(orders.sparkSession)
    baskets = bought.groupBy("customer_id").agg(F.collect_list("product_id").alias("products"))
    # The learner takes 32-bit numbers for customers and products.
    baskets = dense_index(baskets, "customer_id", "customer").checkpoint()
    ids = np.array(sorted(r["product_id"] for r in catalog.select("product_id").distinct().collect()), np.int64)
    if not len(ids) or baskets.isEmpty():
        return baskets.select("customer_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("product_id")).limit(0)

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            products, customers = batch.column(1).flatten().to_numpy(), np.repeat(batch.column(0).to_numpy(), batch.column(1).value_lengths().to_numpy())
            at = np.minimum(np.searchsorted(ids, products), len(ids) - 1)
            listed = ids[at] == products
            yield pa.RecordBatch.from_arrays([pa.array(customers[listed].astype(np.int32)), pa.array(at[listed].astype(np.int32))], ["customer", "product"])

    pairs = baskets.select("customer", "products").mapInArrow(numbered, "customer int, product int").withColumn("bought", F.lit(1.0))
    als = ALS(
        rank=factors, maxIter=ITERATIONS, regParam=REGULARIZATION, alpha=CONFIDENCE, implicitPrefs=True, seed=seed,
        userCol="customer", itemCol="product", ratingCol="bought", checkpointInterval=5,
    )
    model = als.fit(pairs)
    weights = np.zeros((len(ids), factors))
    for r in model.itemFactors.collect():
        weights[r["id"]] = r["features"]

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, _BLOCK_SCORES // len(ids))
        for batch in batches:
            for first in range(0, batch.num_rows, step):
                rows = batch.slice(first, step)
                own = rows.column(2).fill_null([0.0] * factors) if rows.column(2).null_count else rows.column(2)
                scores = own.flatten().to_numpy().reshape(-1, factors) @ weights.T
                lengths = rows.column(1).value_lengths().to_numpy()
                products, owner = rows.column(1).flatten().to_numpy(), np.repeat(np.arange(len(rows)), lengths)
                at = np.minimum(np.searchsorted(ids, products), len(ids) - 1)
                has = ids[at] == products
                scores[owner[has], at[has]] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                left = np.isfinite(np.take_along_axis(scores, best, axis=1))
                who, rank = np.nonzero(left)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(who)), pa.array((rank + 1).astype(np.int32)), pa.array(ids[best[who, rank]])],
                    ["customer_id", "rank", "product_id"],
                )

    tastes = model.userFactors.select(F.col("id").alias("customer"), F.col("features").cast("array<double>").alias("features"))
    rows = baskets.join(tastes, "customer", "left").select("customer_id", "products", "features")
    return rows.mapInArrow(chosen, "customer_id long, rank int, product_id long")
