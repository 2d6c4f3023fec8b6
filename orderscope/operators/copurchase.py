"""Co-purchase analysis: product pairs bought by the same customers and
product centrality in the co-purchase graph.

Pair counts are a sparse matrix product: with B the customer x product
incidence matrix, the counts are the off-diagonal entries of B^T B.  Each
partition of baskets computes its share of B^T B with numpy over Arrow
batches and emits only aggregated (product_a, product_b, customers)
entries; a grouped sum then adds the partitions' shares.  No step emits one
row per pair of a single customer's purchases, and the per-batch work is
bounded by the number of distinct products in the batch (tiled for very
large product sets).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.schema import SENTINEL_ID
from orderscope.session import ship_by_value, shared_dir

ship_by_value(__name__)

# Products per tile of the per-batch Gram computation.
PRODUCT_TILE = 2048

_PAIR_SCHEMA = "product_a long, product_b long, customers long"


def customer_baskets(orders: DataFrame) -> DataFrame:
    """(customer_id, products): the distinct known products of each known
    customer over all time; one row per customer."""
    known = (F.col("customer_id") != F.lit(SENTINEL_ID)) & (F.col("product_id") != F.lit(SENTINEL_ID))
    pairs = orders.where(known).select("customer_id", "product_id").distinct()
    return pairs.groupBy("customer_id").agg(F.collect_list("product_id").alias("products"))


def _gram_entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        baskets = pdf["products"].to_numpy()
        if len(baskets) == 0:
            continue
        lengths = np.fromiter((len(b) for b in baskets), dtype=np.int64, count=len(baskets))
        if lengths.sum() == 0:
            continue
        flat = np.concatenate([np.asarray(b, dtype=np.int64) for b in baskets])
        ids, cols = np.unique(flat, return_inverse=True)
        rows = np.repeat(np.arange(len(baskets)), lengths)
        n, p = len(baskets), len(ids)
        out_a, out_b, out_c = [], [], []
        for t0 in range(0, p, PRODUCT_TILE):
            m0 = (cols >= t0) & (cols < t0 + PRODUCT_TILE)
            x0 = np.zeros((n, min(PRODUCT_TILE, p - t0)), dtype=np.float32)
            x0[rows[m0], cols[m0] - t0] = 1.0
            for t1 in range(t0, p, PRODUCT_TILE):
                if t1 == t0:
                    x1 = x0
                else:
                    m1 = (cols >= t1) & (cols < t1 + PRODUCT_TILE)
                    x1 = np.zeros((n, min(PRODUCT_TILE, p - t1)), dtype=np.float32)
                    x1[rows[m1], cols[m1] - t1] = 1.0
                g = x0.T @ x1
                if t1 == t0:
                    g = np.triu(g, k=1)
                a, b = np.nonzero(g)
                out_a.append(ids[a + t0])
                out_b.append(ids[b + t1])
                out_c.append(np.rint(g[a, b]).astype(np.int64))
        yield pd.DataFrame(
            {
                "product_a": np.concatenate(out_a),
                "product_b": np.concatenate(out_b),
                "customers": np.concatenate(out_c),
            }
        )


def copurchase_pair_counts(orders: DataFrame) -> DataFrame:
    """(product_a, product_b, customers) for every pair a < b bought by at
    least one common customer."""
    partial = customer_baskets(orders).mapInPandas(_gram_entries, _PAIR_SCHEMA)
    return partial.groupBy("product_a", "product_b").agg(F.sum("customers").cast("bigint").alias("customers"))


def customer_copurchase_pairs(orders: DataFrame, min_customers: int = 3) -> DataFrame:
    return copurchase_pair_counts(orders).where(F.col("customers") >= min_customers)


def copurchase_product_rank(
    orders: DataFrame,
    catalog: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_iterations: int = 1000,
    check_every: int = 5,
) -> DataFrame:
    """(product_id, rank): PageRank of catalog products in the co-purchase
    graph, edges weighted by shared customers, iterated to convergence.

    Each power iteration joins the rank vector with the transition table
    and sums per target product; the mass of products without co-purchases
    is a scalar subquery spread evenly.  Every iterate (one row per
    product) is checkpointed to the shared folder before the next is
    planned: plans stay the same size, lineage is cut, and a lost executor
    costs at most one iteration.  Every ``check_every`` iterations, the run
    stops when no rank changed by more than ``tolerance`` relatively in the
    last iteration.
    """
    spark = orders.sparkSession
    shared_dir(spark)
    nodes = catalog.select("product_id").distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "product_id long, rank double")
    pairs = copurchase_pair_counts(orders)
    node_a = nodes.select(F.col("product_id").alias("product_a"))
    node_b = nodes.select(F.col("product_id").alias("product_b"))
    pairs = pairs.join(node_a, "product_a", "left_semi").join(node_b, "product_b", "left_semi")
    edges = pairs.select(F.col("product_a").alias("src"), F.col("product_b").alias("dst"), "customers").unionByName(
        pairs.select(F.col("product_b").alias("src"), F.col("product_a").alias("dst"), "customers")
    )
    out_weight = edges.groupBy("src").agg(F.sum("customers").alias("w"))
    trans = edges.join(out_weight, "src").select("src", "dst", (F.col("customers") / F.col("w")).alias("p")).checkpoint()
    dangling = nodes.join(trans.select(F.col("src").alias("product_id")), "product_id", "left_anti").checkpoint()

    base = (1.0 - damping) / n
    rank = nodes.select("product_id", F.lit(1.0 / n).alias("rank")).checkpoint()
    for i in range(1, max_iterations + 1):
        mass = rank.join(dangling, "product_id", "left_semi").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        contrib = (
            rank.join(trans, rank.product_id == trans.src)
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
            .withColumnRenamed("dst", "product_id")
        )
        new = nodes.join(contrib, "product_id", "left").select(
            "product_id",
            (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0)) + F.lit(damping / n) * mass).alias("rank"),
        )
        new = new.checkpoint()
        if i % check_every and i < max_iterations:
            rank = new
            continue
        change = (
            new.alias("new")
            .join(rank.alias("old"), "product_id")
            .agg(F.max(F.abs(F.col("new.rank") - F.col("old.rank")) / F.col("new.rank")))
            .first()[0]
        )
        rank = new
        if change is None or change < tolerance:
            return rank
    raise RuntimeError(f"ranks still changed after {max_iterations} iterations")
