"""Patterns over customers' orders against brute force."""

import collections
import itertools
import math
from datetime import date, timedelta

import pytest

from orderscope.operators import active_customers as active
from orderscope.operators import patterns
from orderscope.plans import estimates
from orderscope.session import scratch_dir
from orderscope.sources.tables import order_records


def orders_by_customer(spark, tables, where):
    found = collections.defaultdict(set)
    for r in order_records(spark, tables).where("customer_id <> -1").where(where).select("customer_id", "product_id", "datetime").distinct().collect():
        found[r.customer_id].add((r.datetime, r.product_id))
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_active_customers(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    days = collections.defaultdict(set)
    for customer, orders in orders_by_customer(spark, tables, "datetime IS NOT NULL").items():
        for time, _ in orders:
            days[time.date()].add(customer)
    first, last = min(days), max(days)
    got = {(r.day, r.days): r.customers for r in estimates.active_customers_any_period(spark, tables).collect()}
    assert len(got) == 3 * ((last - first).days + 1)
    for length in (7, 28, 365):
        window = collections.Counter()
        for i in range((last - first).days + 1):
            day = first + timedelta(days=i)
            window.update(days[day])
            window.subtract(days[day - timedelta(days=length)])
            window = +window
            assert abs(got[day, length] - len(window)) <= 0.05 * len(window)


def test_new_dates_are_added_to_stored_ones(spark, tables_dir):
    orders, path, middle = order_records(spark, tables_dir), scratch_dir(spark, "days"), date(2021, 5, 1)
    active.add_daily_customers(orders.where("datetime < timestamp_ntz'2021-05-02 00:00:00'"), path)
    active.add_daily_customers(orders, path, after=middle)
    stored = active.read_daily_customers(spark, path)
    assert stored.count() == stored.select("day").distinct().count() == active.daily_customers(orders).count()
    exact = orders.where("customer_id <> -1 AND CAST(datetime AS date) BETWEEN '2021-04-01' AND '2021-06-30'").select("customer_id").distinct().count()
    assert abs(active.customers_between(stored, date(2021, 4, 1), date(2021, 6, 30)) - exact) <= 0.05 * exact
    assert active.customers_between(stored, date(1999, 1, 1), date(1999, 2, 1)) == 0


def test_bundles(spark, tables_dir):
    baskets = [{p for _, p in orders} for orders in orders_by_customer(spark, tables_dir, "product_id <> -1").values()]
    n, least = len(baskets), max(10, math.ceil(len(baskets) / 10))
    times = collections.Counter(p for b in baskets for p in b)
    level = {frozenset([p]) for p, c in times.items() if c >= least}
    common, want = {p for s in level for p in s}, {}
    while level:
        wider = {s | {p} for s in level for p in common - s}
        level = {s for s in wider if sum(s <= b for b in baskets) >= least}
        want |= {",".join(map(str, sorted(s))): (len(s), sum(s <= b for b in baskets)) for s in level if len(s) >= 3}
    got = estimates.product_bundles(spark, tables_dir).collect()
    assert {r.products: (r.size, r.customers) for r in got} == want and len(got) == len(want) > 0
    for r in got:
        chance = math.prod(times[int(p)] / n for p in r.products.split(","))
        assert math.isclose(r.lift, r.customers / n / chance, rel_tol=1e-9)


def test_sequences(spark, tables_dir):
    histories = [sorted(h) for h in orders_by_customer(spark, tables_dir, "product_id <> -1 AND datetime IS NOT NULL").values()]
    least = max(10, math.ceil(len(histories) / 5))

    def followers(sequence):
        found = 0
        for history in histories:
            now, steps = None, iter(sequence)
            want = next(steps)
            for time, product in history:
                if product == want and (now is None or time > now):
                    now, want = time, next(steps, None)
                    if want is None:
                        found += 1
                        break
        return found

    common = [p for p in {p for h in histories for _, p in h} if followers([p]) >= least]
    level, known = [(p,) for p in common], {(p,): followers([p]) for p in common}
    while level:
        level = [s for s in ((*a, p) for a, p in itertools.product(level, common)) if known.setdefault(s, followers(s)) >= least]
    want = {",".join(map(str, s)): (len(s), c, c / known[s[:-1]]) for s, c in known.items() if len(s) > 1 and c >= least}
    got = estimates.next_product_sequences(spark, tables_dir).collect()
    assert {r.sequence: (r.length, r.customers, r.follow_rate) for r in got} == want and len(got) == len(want) > 0


def test_frequent_sets_of_made_up_baskets(spark):
    baskets = spark.createDataFrame([(i, [1, 2, 5] if i % 3 else [2, 5, 9, 10**12]) for i in range(30)], "customer_id long, products array<long>")
    got = {tuple(r["items"]): r.freq for r in patterns.frequent_sets(baskets, 20).collect()}
    assert got == {(1,): 20, (2,): 30, (5,): 30, (1, 2): 20, (1, 5): 20, (2, 5): 30, (1, 2, 5): 20}
    assert patterns.frequent_sets(baskets, 31).count() == 0
