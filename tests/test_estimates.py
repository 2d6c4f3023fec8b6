import math
from collections import defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from orderscope.functions.draws import with_copy_key
from orderscope.operators import copurchase, sketches
from orderscope.plans import estimates
from orderscope.sources.tables import order_records, product_catalog
from tests.oracle import assert_same, duck_rows


def test_distinct_within_bound(spark, tables_dir_01):
    got = {r.country: r.customers for r in estimates.approx_distinct_customers_by_country(spark, tables_dir_01).collect()}
    want = dict(duck_rows(tables_dir_01, sketches.APPROX_DISTINCT_EXACT_SQL))
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_quantiles_rank_error(spark, tables_dir_01):
    rows = order_records(spark, tables_dir_01).where("product_category is not null").select("product_category", "qty").collect()
    by_cat = defaultdict(list)
    for r in rows:
        by_cat[r.product_category].append(r.qty)
    got = estimates.approx_qty_quantiles_by_category(spark, tables_dir_01).collect()
    assert {r.product_category for r in got} == set(by_cat)
    for r in got:
        vals = np.array(by_cat[r.product_category])
        n = len(vals)
        assert r.rows == n
        for phi, q in ((0.5, r.p50), (0.9, r.p90)):
            assert q in vals
            assert (vals < q).sum() <= (phi + 0.01) * n
            assert (vals <= q).sum() >= (phi - 0.01) * n


def test_heavy_hitters(spark, tables_dir_01):
    assert_same(estimates.heavy_hitter_products(spark, tables_dir_01), tables_dir_01, sketches.HEAVY_HITTER_PRODUCTS_SQL)


def test_sample_bound(spark, tables_dir_01):
    got = {r.product_category: r for r in estimates.sampled_category_units(spark, tables_dir_01).collect()}
    rows = order_records(spark, tables_dir_01).where(
        "product_category is not null and country is not null and country <> 'enya'"
    ).select("product_category", "qty").collect()
    f = 0.01
    for cat in {r.product_category for r in rows}:
        qs = [r.qty for r in rows if r.product_category == cat]
        s = sum(q * q for q in qs)
        if cat in got:
            assert abs(got[cat].estimate - sum(qs)) <= 4 * math.sqrt((1 - f) / f * s)


def test_sample_does_not_depend_on_files(spark, tables_dir, tmp_path):
    orders = order_records(spark, tables_dir)
    copy = str(tmp_path / "orders")
    orders.repartition(3).write.parquet(copy)
    samples = []
    for table in (orders, spark.read.parquet(copy)):
        keyed = with_copy_key(table, "order_id", "key")
        rows = sketches.bernoulli_sample(keyed, 0.05, 1, ["key"]).select("order_id").collect()
        samples.append(sorted(r.order_id for r in rows))
    assert samples[0] == samples[1] and samples[0]


def _baskets(spark, tables_dir):
    baskets = defaultdict(set)
    for r in order_records(spark, tables_dir).select("customer_id", "product_id").collect():
        if r.customer_id != -1 and r.product_id != -1:
            baskets[r.customer_id].add(r.product_id)
    return baskets


def test_pairs_brute_force(spark, tables_dir_01):
    want = defaultdict(int)
    for items in _baskets(spark, tables_dir_01).values():
        for a, b in combinations(sorted(items), 2):
            want[(a, b)] += 1
    got = {(r.product_a, r.product_b): r.customers for r in estimates.customer_copurchase_pairs(spark, tables_dir_01).collect()}
    assert got == {k: v for k, v in want.items() if v >= 3}


def test_pair_tiles(spark, monkeypatch):
    # Baskets made up for the test; a tiny tile forces the tiled path.
    monkeypatch.setattr(copurchase, "PRODUCT_TILE", 2)
    rows = [(c, p) for c, ps in {1: [1, 2, 3, 4, 5], 2: [2, 3, 5], 3: [5, 1], 4: [9]}.items() for p in ps]
    df = spark.createDataFrame(rows, "customer_id long, product_id long")
    got = {(r.product_a, r.product_b): r.customers for r in copurchase.copurchase_pair_counts(df).collect()}
    want = defaultdict(int)
    for ps in ([1, 2, 3, 4, 5], [2, 3, 5], [5, 1]):
        for a, b in combinations(sorted(ps), 2):
            want[(a, b)] += 1
    assert got == dict(want)


def test_rank_matches_linear_solve(spark, tables_dir):
    nodes = sorted(r.product_id for r in product_catalog(spark, tables_dir).collect())
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for items in _baskets(spark, tables_dir).values():
        items = [p for p in items if p in idx]
        for a, b in combinations(items, 2):
            w[idx[a], idx[b]] += 1
            w[idx[b], idx[a]] += 1
    d = 0.85
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for a in range(n):
        m[a] = w[a] / out[a] if out[a] > 0 else 1.0 / n
    # rank = (1-d)/n + d * M^T rank, solved exactly.
    r = np.linalg.solve(np.eye(n) - d * m.T, np.full(n, (1 - d) / n))
    got = {row.product_id: row.rank for row in estimates.copurchase_product_rank(spark, tables_dir).collect()}
    assert set(got) == set(nodes)
    for p in nodes:
        assert math.isclose(got[p], r[idx[p]], rel_tol=1e-6)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
