"""Jobs that build on several tables or on learned models.  Rows written out here are made up for the tests."""

import collections
import itertools
import unicodedata
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from orderscope.functions.predicates import ntz_literal
from orderscope.operators import baselines, locations, payments, recommend
from orderscope.operators.dimensions import REPAIR_ORDERS_FROM_DIMENSIONS_SQL
from orderscope.operators.orders import comparable_rows, order_dedup
from orderscope.plans import models as model_jobs
from orderscope.schema import ORDER_COLUMNS, ORDER_SCHEMA
from orderscope.sources.tables import order_records, product_catalog
from tests.oracle import rows_equal

NOON = datetime(2022, 3, 1, 12)


def orders_of(spark, rows):
    """Order rows of which only the given columns matter."""
    plain = {f.name: None for f in ORDER_SCHEMA} | {"customer_id": 1, "product_id": 7, "qty": 1, "product_price": 10.0}
    full = [plain | {"order_id": i, "datetime": NOON} | row for i, row in enumerate(rows)]
    return spark.createDataFrame([tuple(r[c] for c in ORDER_COLUMNS) for r in full], ORDER_SCHEMA)


def same(got, want):
    got, want = (sorted(map(tuple, rows), key=str) for rows in (got, want))
    assert len(got) == len(want)
    assert all(rows_equal(g, w) for g, w in zip(got, want, strict=True))


def test_recovery_within_a_week(spark):
    def at(success, reason=None, **later):
        return {"txn_success": success, "failure_reason": reason, "datetime": NOON + timedelta(**later)}

    rows = [
        at("N", "exactly a week", days=-7), at("N", "too long", days=-7, microseconds=-1), at("N", "same instant"), at("Y"),
        at("N", "nothing after", days=1), at("N", "other product") | {"product_id": 8}, at("Y", days=2) | {"customer_id": 2},
        at("N", None, hours=-1), at("N", None, hours=-1),
    ]
    got = {r.failure_reason: (r.failed_orders, r.recovered_orders, r.recovered_value) for r in payments.failed_payment_recovery(orders_of(spark, rows)).collect()}
    assert got == {
        "exactly a week": (1, 1, 10.0), "too long": (1, 0, 0.0), "same instant": (1, 0, 0.0), "nothing after": (1, 0, 0.0),
        "other product": (1, 0, 0.0), None: (2, 2, 20.0),
    }


def test_unicode_form_and_spaces_make_no_move(spark):
    town = "Orl\u00e9ans"
    towns = [town, unicodedata.normalize("NFD", town) + " ", "\u3000" + town, "Lyon", "Lyon", "lyon", "", town]
    rows = [{"city": t, "country": "France", "datetime": NOON + timedelta(days=20 * i)} for i, t in enumerate(towns)]
    got = locations.customer_location_history(orders_of(spark, rows)).orderBy("version").collect()
    assert [(r.version, r.city, r.orders) for r in got] == [(1, town, 3), (2, "Lyon", 2), (3, "lyon", 1), (4, "", 1), (5, town, 1)]
    assert [r.valid_to for r in got] == [*(r.valid_from for r in got[1:]), None]


def test_baseline_leaves_out_the_day_itself_and_what_is_older(spark):
    days = [(-29, "N"), (-28, "N"), (-28, "Y"), (-1, "Y"), (0, "N"), (0, "Y")]
    rows = [{"website": "a", "txn_success": s, "datetime": NOON + timedelta(days=d, minutes=5)} for d, s in days]
    got = baselines.storefront_baseline_deviation(orders_of(spark, rows)).where(F.col("window_start") == ntz_literal(NOON))
    assert [tuple(r)[2:] for r in got.collect()] == [(2, 1, 0.5, 3, 1 / 3, 0.5 - 1 / 3)]


def test_repeats_are_told_apart_by_columns_left_out(spark):
    rows = [{"city": "Lyon"}, {"city": "Lyon"}, {"country": "Lyon"}, {"city": ""}, {"city": None}, {"order_id": None}, {"order_id": None}]
    rows += [{"order_id": 2, "product_price": price} for price in (0.0, -0.0, float("nan"), float("nan"))]
    orders = orders_of(spark, [{"order_id": 1} | row for row in rows])
    for columns in (("qty",), ("order_id", "city"), ("product_price", "datetime")):
        few, whole = comparable_rows(orders, columns).distinct().select(*columns), order_dedup(orders).select(*columns)
        assert sorted(map(str, few.collect())) == sorted(map(str, whole.collect()))
    assert comparable_rows(orders, ("qty",)).distinct().count() == 7


TOTALS = """
SELECT strftime(datetime, '%Y-%m') AS period, product_category, COUNT(*), SUM(qty)::BIGINT,
       COALESCE(SUM(qty * product_price) FILTER (txn_success = 'Y'), 0)
FROM {} GROUP BY ALL
"""


def test_recommendations(spark, data_root):
    tables = f"{data_root}/sf0.1"
    got = collections.defaultdict(list)
    for r in model_jobs.recommend_products(spark, tables).orderBy("customer_id", "rank").collect():
        got[r.customer_id].append((r.rank, r.product_id))
    known = order_records(spark, tables).where("customer_id <> -1 AND product_id <> -1 AND datetime IS NOT NULL")
    before, later = collections.defaultdict(set), collections.defaultdict(set)
    for r in known.selectExpr("customer_id", "product_id", "datetime >= timestamp_ntz'2022-01-01 00:00:00' AS late").distinct().collect():
        (later if r.late else before)[r.customer_id].add(r.product_id)
    catalog = {r.product_id for r in product_catalog(spark, tables).collect()}
    times = collections.Counter(p for basket in before.values() for p in basket)
    best = sorted(catalog, key=lambda p: (-times[p], p))
    baseline = hits = 0
    for customer, basket in before.items():
        n = min(5, len(catalog - basket))
        offered = [p for _, p in got.pop(customer, [])]
        assert len(set(offered)) == len(offered) == n and set(offered) <= catalog - basket
        baseline += len(later[customer] & set(itertools.islice((p for p in best if p not in basket), 5)))
        hits += len(later[customer] & set(offered))
    assert not got and baseline >= 500 and hits >= 0.85 * baseline, (hits, baseline)


def test_few_products_left_to_recommend(spark):
    catalog = spark.createDataFrame([(p,) for p in (7, 8, 9)], "product_id long")
    rows = [{"product_id": p} for p in (7, 8, 99)] + [{"customer_id": 2, "product_id": p} for p in (7, 8, 9)]
    rows += [{"customer_id": 3, "product_id": 99}, {"customer_id": 4, "datetime": datetime(2023, 1, 1)}, {"customer_id": -1}]
    got = recommend.recommend_products(orders_of(spark, rows), catalog, datetime(2022, 6, 1), k=5).collect()
    assert sorted((r.customer_id, r.rank) for r in got) == [(1, 1), (3, 1), (3, 2), (3, 3)]
    assert [r.product_id for r in got if r.customer_id == 1] == [9]
    assert recommend.recommend_products(orders_of(spark, rows).limit(0), catalog, datetime(2022, 6, 1)).count() == 0
