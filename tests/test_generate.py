import math
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from orderscope.functions.draws import dense_index
from orderscope.operators import generate
from orderscope.schema import CORRUPTIBLE_COLUMNS, ORDER_COLUMNS, SENTINEL_COLUMNS
from orderscope.sources.directory import parse_customer_directory
from orderscope.sources.tables import customer_directory, order_records, product_catalog, web_storefronts

START = datetime(2010, 1, 1, 0, 0, 0, 1000)
END = datetime(2023, 1, 1)
N = 40000


@pytest.fixture(scope="module")
def dims(spark, tables_dir):
    return (
        parse_customer_directory(customer_directory(spark, tables_dir)),
        product_catalog(spark, tables_dir),
        web_storefronts(spark, tables_dir),
    )


@pytest.fixture(scope="module")
def generated(spark, dims):
    customers, catalog, hosts = dims
    return generate.generate_orders(spark, N, customers, catalog, hosts, START, END, seed=42).collect()


def _within(count, n, p, sds=4):
    se = math.sqrt(n * p * (1 - p))
    return abs(count - n * p) <= sds * se + 1e-9


def test_dense_index_is_rank(spark):
    df = spark.createDataFrame([(k,) for k in [50, 3, 7, 1000, -4, 12]], "k long")
    got = sorted((r.k, r.idx) for r in dense_index(df, "k", partitions=3).collect())
    assert got == [(-4, 0), (3, 1), (7, 2), (12, 3), (50, 4), (1000, 5)]


def test_laws(generated, dims):
    customers, catalog, hosts = dims
    cust = {r.customer_id: (r.customer_name, r.city, r.country) for r in customers.collect()}
    prods = {r.product_id: r for r in catalog.collect()}
    host_set = {r.host for r in hosts.collect()}
    assert sorted(r.order_id for r in generated) == list(range(1, N + 1))
    for r in generated:
        assert (r.customer_name, r.city, r.country) == cust[r.customer_id]
        p = prods[r.product_id]
        assert (r.product_name, r.product_category, r.product_price) == (p.product_name, p.product_category, p.product_price)
        assert 1 <= r.qty <= 90
        assert START < r.datetime < END
        assert (r.datetime - START).microseconds == 0
        assert r.payment_type in generate.PAYMENT_TYPES
        assert r.website in host_set
        assert r.txn_id == r.order_id
        assert r.txn_success in ("Y", "N")
        if r.txn_success == "Y":
            assert r.failure_reason == "N/A"
        else:
            assert r.failure_reason in generate.FAILURE_REASONS


def test_shares(generated, dims):
    customers, catalog, hosts = dims
    n_cust = customers.count()
    cats = Counter(r.product_category for r in catalog.collect())
    by_cat = Counter(r.product_category for r in generated)
    for c in cats:
        assert _within(by_cat[c], N, 1 / len(cats))
    by_prod = Counter(r.product_id for r in generated)
    for r in catalog.collect():
        assert _within(by_prod[r.product_id], N, 1 / len(cats) / cats[r.product_category])
    by_cust = Counter(r.customer_id for r in generated)
    for cid in [r.customer_id for r in customers.collect()]:
        assert _within(by_cust[cid], N, 1 / n_cust)
    assert _within(sum(r.txn_success == "N" for r in generated), N, 0.5)
    pay = Counter(r.payment_type for r in generated)
    for p in generate.PAYMENT_TYPES:
        assert _within(pay[p], N, 0.25)
    qty = Counter(r.qty for r in generated)
    for q in range(1, 91):
        assert _within(qty[q], N, 1 / 90)


def test_partitioning_does_not_change_rows(spark, dims):
    customers, catalog, hosts = dims
    a = generate.generate_orders(spark, 3000, customers, catalog, hosts, START, END, seed=7, partitions=1)
    b = generate.generate_orders(spark, 3000, customers.repartition(5), catalog, hosts, START, END, seed=7, partitions=13)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    c = generate.generate_orders(spark, 3000, customers, catalog, hosts, START, END, seed=8, partitions=1)
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, c.collect()))


def test_error_injection(spark, tables_dir_01):
    orders = order_records(spark, tables_dir_01)
    dirty = generate.inject_errors(orders, 0.15, 42)
    p = generate.cell_error_probability(0.15)
    assert abs(p - 0.00933) < 1e-4
    pairs = list(zip(orders.orderBy("order_id", "customer_id").collect(), dirty.orderBy("order_id", "customer_id").collect()))
    assert len(pairs) == orders.count()
    any_changed = 0
    for c in ORDER_COLUMNS:
        changed = eligible = 0
        for before, after in pairs:
            if c not in CORRUPTIBLE_COLUMNS:
                assert before[c] == after[c]
                continue
            clean = before[c] is not None and not (c in SENTINEL_COLUMNS and before[c] == -1)
            if before[c] != after[c]:
                assert after[c] == (-1 if c in SENTINEL_COLUMNS else None)
            if clean:
                eligible += 1
                changed += before[c] != after[c]
        if c in CORRUPTIBLE_COLUMNS:
            assert _within(changed, eligible, p), c
    for before, after in pairs:
        any_changed += tuple(before) != tuple(after)
    assert any_changed <= len(pairs) * (1 - (1 - p) ** 13) + 4 * math.sqrt(len(pairs) * 0.115 * 0.885)


def test_dirty_generation_keeps_names(spark, dims):
    customers, catalog, hosts = dims
    rows = generate.generate_dirty_orders(spark, 20000, customers, catalog, hosts, START, END, 42, 0.15).collect()
    sentinel = [r for r in rows if r.customer_id == -1]
    assert sentinel and any(r.customer_name is not None for r in sentinel)
    p = generate.cell_error_probability(0.15)
    dirty_rows = sum(any(r[c] is None or (c in SENTINEL_COLUMNS and r[c] == -1) for c in CORRUPTIBLE_COLUMNS) for r in rows)
    assert _within(dirty_rows, len(rows), 1 - (1 - p) ** 13)


def test_dense_index_numbers_many_keys_without_gaps(spark, tmp_path):
    path = str(tmp_path / "keys")
    spark.range(50_000).selectExpr("id * 7 as k").coalesce(1).write.parquet(path)
    for partitions in (3, 8):
        got = dense_index(spark.read.parquet(path), "k", partitions=partitions)
        assert got.where("idx * 7 = k").count() == got.count() == 50_000


def test_repeated_orders_are_corrupted_independently(spark, tables_dir):
    from orderscope.operators.generate import inject_errors
    from orderscope.sources.tables import order_records

    orders = order_records(spark, tables_dir).limit(300)
    dirty = inject_errors(orders.union(orders), rate=5.0)
    assert dirty.distinct().count() > 400
