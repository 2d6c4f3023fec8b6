import pytest
from pyspark.sql import functions as F

from orderscope.operators import calendar, customers, dimensions, locations, orders, payments, quality, rankings
from orderscope.plans import analytics, quality as quality_jobs
from orderscope.sources import directory
from tests.oracle import assert_same

CASES = [
    (analytics.top_products_per_category, rankings.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (analytics.top_city_per_category, rankings.TOP_CITY_PER_CATEGORY_SQL),
    (analytics.units_by_hour_of_day, calendar.UNITS_BY_HOUR_OF_DAY_SQL),
    (analytics.daily_units, calendar.DAILY_UNITS_SQL),
    (analytics.country_monthly_units, calendar.COUNTRY_MONTHLY_UNITS_SQL),
    (analytics.category_month_pivot, calendar.CATEGORY_MONTH_PIVOT_SQL),
    (analytics.category_yearly_growth, calendar.CATEGORY_YEARLY_GROWTH_SQL),
    (analytics.rolling_units_30d, calendar.ROLLING_UNITS_30D_SQL),
    (analytics.customer_order_summary, customers.CUSTOMER_ORDER_SUMMARY_SQL),
    (analytics.new_customers_by_month, customers.NEW_CUSTOMERS_BY_MONTH_SQL),
    (analytics.monthly_cohort_retention, customers.MONTHLY_COHORT_RETENTION_SQL),
    (analytics.customer_order_sessions, customers.CUSTOMER_ORDER_SESSIONS_SQL),
    (analytics.monthly_revenue_by_category, payments.MONTHLY_REVENUE_BY_CATEGORY_SQL),
    (analytics.payment_failure_rates, payments.PAYMENT_FAILURE_RATES_SQL),
    (analytics.failure_reason_counts, payments.FAILURE_REASON_COUNTS_SQL),
    (analytics.failed_payment_recovery, payments.FAILED_PAYMENT_RECOVERY_SQL),
    (analytics.customer_location_history, locations.CUSTOMER_LOCATION_HISTORY_SQL),
    (quality_jobs.order_dedup, orders.ORDER_DEDUP_SQL),
    (quality_jobs.column_quality_profile, quality.COLUMN_QUALITY_PROFILE_SQL),
    (quality_jobs.dirty_row_share, quality.DIRTY_ROW_SHARE_SQL),
    (quality_jobs.report_filter_audit, quality.REPORT_FILTER_AUDIT_SQL),
    (quality_jobs.parse_customer_directory, directory.PARSE_CUSTOMER_DIRECTORY_SQL),
    (quality_jobs.directory_entry_issues, dimensions.DIRECTORY_ENTRY_ISSUES_SQL),
    (quality_jobs.repair_orders_from_dimensions, dimensions.REPAIR_ORDERS_FROM_DIMENSIONS_SQL),
    (quality_jobs.orphan_order_references, dimensions.ORPHAN_ORDER_REFERENCES_SQL),
    (quality_jobs.order_directory_mismatches, dimensions.ORDER_DIRECTORY_MISMATCHES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_sf001(spark, tables_dir_01, job, sql):
    assert_same(job(spark, tables_dir_01), tables_dir_01, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), odd, sql)


def test_sessions_edges(spark):
    # A gap of exactly 30 minutes stays in the session; 30 minutes and one
    # microsecond starts a new one; equal times share a session; sessions
    # crossing an hour and a day boundary are found.
    rows = [
        (1, 7, "2021-01-01 23:50:00"),
        (2, 7, "2021-01-02 00:20:00"),
        (3, 7, "2021-01-02 00:20:00"),
        (4, 7, "2021-01-02 00:50:00.000001"),
        (5, 7, "2021-01-02 03:00:00"),
        (6, 8, "2021-01-02 03:10:00"),
    ]
    df = spark.createDataFrame(rows, "order_id long, customer_id long, ts string").select(
        "order_id", "customer_id", F.col("ts").cast("timestamp_ntz").alias("datetime"), F.lit(1).alias("qty")
    )
    got = sorted(
        (r.customer_id, str(r.session_start), str(r.session_end), r.orders)
        for r in customers.customer_order_sessions(df).collect()
    )
    assert got == [
        (7, "2021-01-01 23:50:00", "2021-01-02 00:20:00", 3),
        (7, "2021-01-02 00:50:00.000001", "2021-01-02 00:50:00.000001", 1),
        (7, "2021-01-02 03:00:00", "2021-01-02 03:00:00", 1),
        (8, "2021-01-02 03:10:00", "2021-01-02 03:10:00", 1),
    ]


def test_country_typos_brute_force(spark):
    # Values and counts invented for the test.
    counts = {"Kenya": 50, "enya": 5, "Kenya ": 3, "Keyna": 2, "Peru": 10, "Perú": 9, "Chad": 4, "": 1, "K": 2}
    rows = [(v,) for v, n in counts.items() for _ in range(n)]
    df = spark.createDataFrame(rows, "country string")
    got = {r.country: (r.rows, r.suggestion, r.suggestion_rows) for r in quality.country_typo_candidates(df).collect()}

    def dist1(a, b):
        if a == b:
            return False
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        s, t = (a, b) if len(a) < len(b) else (b, a)
        return len(t) == len(s) + 1 and any(t[:i] + t[i + 1 :] == s for i in range(len(t)))

    want = {}
    for v, n in counts.items():
        better = [(m, w) for w, m in counts.items() if m > n and dist1(v, w)]
        if better:
            m, w = sorted(better, key=lambda x: (-x[0], x[1]))[0]
            want[v] = (n, w, m)
    assert got == want


def test_city_variants(spark):
    # Composed and decomposed spellings and padded values, made up for the test.
    cities = ["Córdoba", "Córdoba", "Córdoba ", " Córdoba", "Quito", "quito", "Lima"]
    df = spark.createDataFrame([(c,) for c in cities], "city string")
    got = sorted((r.canonical, r.city) for r in quality.city_variant_groups(df).collect())
    assert [c for _, c in got] == sorted(cities[:4], key=lambda c: c)
    assert {g for g, _ in got} == {"Córdoba"}


def test_sessions_random_brute_force(spark):
    import random
    from datetime import datetime, timedelta

    rnd = random.Random(7)
    rows = []
    oid = 0
    for cust in (1, 2, 3):
        t = datetime(2021, 5, 1, 22, 0, 0)
        for _ in range(300):
            t += timedelta(minutes=rnd.choice([0, 1, 5, 29, 30, 31, 45, 90, 600]), seconds=rnd.choice([0, 0, 1]))
            oid += 1
            rows.append((oid, cust, t, rnd.randint(1, 9)))
            if rnd.random() < 0.05:
                rows.append((oid, cust, t, rows[-1][3]))  # an exact repeat
    df = spark.createDataFrame(rows, "order_id long, customer_id long, datetime timestamp_ntz, qty int")
    got = sorted(tuple(r) for r in customers.customer_order_sessions(df).collect())
    want = []
    for cust in (1, 2, 3):
        pts = sorted({(r[0], r[2], r[3]) for r in rows if r[1] == cust}, key=lambda x: x[1])
        sessions = []
        for _, t, q in pts:
            if sessions and t - sessions[-1][1] <= timedelta(minutes=30):
                s = sessions[-1]
                sessions[-1] = (s[0], t, s[2] + 1, s[3] + q)
            else:
                sessions.append((t, t, 1, q))
        want += [(cust, *s) for s in sessions]
    assert got == sorted(want)


WHITE_SPACE = "".join(
    chr(c) for c in [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_value_checks_brute_force_on_tables(spark, data_root, folder):
    import unicodedata
    from collections import Counter

    from orderscope.sources.tables import order_records

    tables = f"{data_root}/{folder}"
    rows = order_records(spark, tables).select("country", "city").collect()

    cities = Counter(r.city for r in rows if r.city is not None)
    canon = {c: unicodedata.normalize("NFC", c).strip(WHITE_SPACE) for c in cities}
    groups = Counter(canon.values())
    want = sorted((canon[c], c, n) for c, n in cities.items() if groups[canon[c]] >= 2)
    got = sorted(tuple(r) for r in quality_jobs.city_variant_groups(spark, tables).collect())
    assert got == want

    countries = Counter(r.country for r in rows if r.country is not None)

    def one_edit(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        s, t = sorted((a, b), key=len)
        return len(t) == len(s) + 1 and any(t[:i] + t[i + 1 :] == s for i in range(len(t)))

    want = {}
    for v, n in countries.items():
        better = sorted((-m, w) for w, m in countries.items() if m > n and one_edit(v, w))
        if better:
            want[v] = (n, better[0][1], -better[0][0])
    got = {r.country: (r.rows, r.suggestion, r.suggestion_rows) for r in quality_jobs.country_typo_candidates(spark, tables).collect()}
    assert got == want
    assert folder != "sf0.01" or "enya" in got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_added_queries_match_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same(analytics.order_value_distribution(spark, tables), tables, payments.ORDER_VALUE_DISTRIBUTION_SQL)
    assert_same(analytics.customer_lifetime_value(spark, tables), tables, customers.CUSTOMER_LIFETIME_VALUE_SQL)
    assert_same(analytics.repeat_purchase_intervals(spark, tables), tables, customers.REPEAT_PURCHASE_INTERVALS_SQL)
