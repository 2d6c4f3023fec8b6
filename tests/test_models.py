import numpy as np

from orderscope.operators import models
from orderscope.plans import models as model_jobs
from orderscope.sources.tables import order_records


def _auc(scores, labels):
    order = np.argsort(scores)
    ranks = np.empty(len(scores))
    ranks[order] = np.arange(1, len(scores) + 1)
    # average ranks of ties
    s = np.asarray(scores)[order]
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[order[i : j + 1]] = (i + j + 2) / 2
        i = j + 1
    pos = np.asarray(labels) == 1
    n1, n0 = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_failure_model_quality(spark, tables_dir_01):
    scored = {r.order_id: r.p_failure for r in model_jobs.payment_failure_model(spark, tables_dir_01).collect()}
    orders = order_records(spark, tables_dir_01).select("order_id", "txn_success").distinct().collect()
    held = {r.order_id for r in orders if r.order_id % 5 == 0}
    assert set(scored) == held
    assert all(0.0 <= p <= 1.0 for p in scored.values())
    labelled = [(scored[r.order_id], 1 if r.txn_success == "N" else 0) for r in orders
                if r.order_id in held and r.txn_success in ("Y", "N")]
    assert len(labelled) >= 2000
    auc = _auc([s for s, _ in labelled], [y for _, y in labelled])
    assert auc >= 0.62, auc


def test_segments_cover_customers(spark, tables_dir_01):
    seg = model_jobs.customer_segments(spark, tables_dir_01).collect()
    known = {r.customer_id for r in order_records(spark, tables_dir_01).where("customer_id <> -1").select("customer_id").distinct().collect()}
    assert sorted(r.customer_id for r in seg) == sorted(known)
    assert {r.segment for r in seg} <= set(range(4))
    assert len({r.segment for r in seg}) > 1


def test_forecast_recovers_seasonal_trend(spark):
    # A made-up series: exact log-linear trend with a month-of-year pattern.
    season = np.log1p(np.array([5, 3, 4, 6, 8, 7, 6, 5, 4, 6, 9, 12], dtype=float))
    rows = []
    for m in range(2015 * 12, 2022 * 12):
        units = np.expm1(1.0 + 0.01 * (m - 2015 * 12) + season[m % 12])
        rows.append(("Cat", m, float(units)))
    months = np.array([r[1] for r in rows])
    units = np.array([r[2] for r in rows])
    values, future = models.fit_seasonal_trend(months, units, 12)
    want = np.expm1(1.0 + 0.01 * (future - 2015 * 12) + season[future % 12])
    assert np.allclose(values, want, rtol=1e-6)


def test_forecast_shape(spark, tables_dir_01):
    got = model_jobs.monthly_units_forecast(spark, tables_dir_01).collect()
    cats = {r.product_category for r in order_records(spark, tables_dir_01).where("product_category is not null").select("product_category").distinct().collect()}
    assert {r.product_category for r in got} == cats
    for c in cats:
        periods = sorted(r.period for r in got if r.product_category == c)
        assert len(periods) == 12 and periods[0] == "2023-01" and periods[-1] == "2023-12"
    assert all(r.units_forecast >= 0 for r in got)
