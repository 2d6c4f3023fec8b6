import pytest
from pyspark.sql import functions as F

from orderscope.operators import reports, timelines, trends
from orderscope.plans import reports as plans
from orderscope.schema import ORDER_SCHEMA
from tests.oracle import assert_same

# Hand-made order rows covering the report rules: a failed payment, month and
# year edges, a denied country, a missing country, category, city and time,
# the year 2020, sentinel ids and a time tie.
GOLDEN = [
    (1, 1, "Ana Ruiz", 1140, "Parasol", "Home", "card", 10, 14.5, "2021-01-05 08:00:00.001", "Canada", "Vancouver", "a.example", 1, "Y", "N/A"),
    (2, 1, "Ana Ruiz", 1140, "Parasol", "Home", "UPI", 21, 14.5, "2021-01-31 23:59:59.001", "Canada", "Vancouver", "b.example", 2, "N", "Unknown"),
    (3, 2, "Léo Paz", 2260, "Sextant", "Tech", "Wallet", 5, 431.25, "2021-02-01 00:00:00.001", "Spain", "Córdoba", "a.example", 3, "Y", "N/A"),
    (4, 3, "Kim Oda", 1140, "Parasol", "Home", "card", 40, 14.5, "2021-03-14 02:30:00.001", "enya", "Nairobi", "a.example", 4, "Y", "N/A"),
    (5, 2, "Léo Paz", 2260, "Sextant", "Tech", "card", 7, 431.25, "2021-12-31 23:59:59.001", None, "Córdoba", "b.example", 5, "Y", "N/A"),
    (6, 1, "Ana Ruiz", 3390, "Blotter", None, "card", 90, 2.15, "2022-01-01 00:00:00.001", "Canada", "Vancouver", "a.example", 6, "Y", "N/A"),
    (7, 4, "Sam Noor", 3390, "Blotter", "School", "UPI", 1, 2.15, "2010-01-01 00:00:01.001", "Kenya", None, "a.example", 7, "Y", "N/A"),
    (8, 1, "Ana Ruiz", 1140, "Parasol", "Home", "card", 3, 14.5, None, "Canada", "Vancouver", "b.example", 8, "Y", "N/A"),
    (9, 2, "Léo Paz", 1140, "Parasol", "Home", "card", 50, 14.5, "2020-02-29 12:00:00.001", "Spain", "Córdoba", "a.example", 9, "Y", "N/A"),
    (10, -1, None, -1, None, "Tech", None, 2, 23.4, "2021-01-05 08:00:00.001", "Kenya", "Nairobi", None, None, None, None),
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [r[:9] + (r[9],) + r[10:] for r in GOLDEN]
    df = spark.createDataFrame(rows, ORDER_SCHEMA.simpleString().replace("timestamp_ntz", "string"))
    return df.withColumn("datetime", F.col("datetime").cast("timestamp_ntz"))


def as_dict(df, *keys):
    out = {}
    for r in df.collect():
        d = r.asDict()
        k = tuple(d.pop(x) for x in keys)
        out[k] = tuple(d.values()) if len(d) > 1 else next(iter(d.values()))
    return out


def test_category_units_golden(golden):
    got = as_dict(reports.category_units(golden, ["enya"]), "product_category")
    assert got == {("Home",): 84, ("Tech",): 7, ("School",): 1}


def test_country_category_units_golden(golden):
    got = as_dict(reports.country_category_units(golden, ["enya"]), "country", "product_category")
    assert got == {
        ("Canada", "Home"): 34,
        ("Spain", "Home"): 50,
        ("Spain", "Tech"): 5,
        ("Kenya", "School"): 1,
        ("Kenya", "Tech"): 2,
    }


def test_city_units_keeps_missing_country(golden):
    got = as_dict(reports.city_category_units(golden, ["enya"]), "city", "product_category")
    assert got == {
        ("Vancouver", "Home"): 34,
        ("Córdoba", "Home"): 50,
        ("Córdoba", "Tech"): 12,
        ("Nairobi", "Tech"): 2,
    }


def test_raw_groups_keep_nulls(golden):
    got = as_dict(reports.category_units_raw(golden), "category")
    assert got == {("Home",): 124, ("Tech",): 14, ("School",): 1, (None,): 90}


def test_rollup_levels(golden):
    rows = reports.country_category_rollup(golden, ["enya"]).collect()
    total = [r.quantity for r in rows if r.level == "total"]
    assert total == [92]
    countries = {r.country: r.quantity for r in rows if r.level == "country"}
    assert countries == {"Canada": 34, "Spain": 55, "Kenya": 3}


def test_monthly_trend_zero_fill(golden):
    got = as_dict(trends.product_monthly_trends(golden, ["Parasol", "Nothing"], 2021), "product_name", "period")
    assert len(got) == 24
    assert got[("Parasol", "2021-01")] == 15.5
    assert got[("Parasol", "2021-03")] == 40.0
    assert got[("Parasol", "2021-02")] == 0.0
    assert all(v == 0.0 for (p, _), v in got.items() if p == "Nothing")


def test_yearly_trend_gapped_years(golden):
    got = as_dict(trends.product_yearly_trends(golden, ["Parasol"], [2019, 2021, 2022]), "product_name", "period")
    assert got == {("Parasol", "2019"): 0.0, ("Parasol", "2021"): 71 / 3, ("Parasol", "2022"): 0.0}
    got = as_dict(trends.yearly_avg_qty(golden, "Parasol", [2020]), "period")
    assert got == {("2020",): 50.0}


def test_avg_qty_or_zero(golden):
    assert trends.avg_qty_or_zero(golden, "Parasol", 2021, 1).collect()[0].avg_qty == 15.5
    assert trends.avg_qty_or_zero(golden, "Parasol", 2021, 2).collect()[0].avg_qty == 0.0


def test_timelines_order(golden):
    ids = {(r.datetime.isoformat(), r.qty) for r in golden.collect() if r.datetime}
    rows = timelines.sales_timeline(golden, 2021).collect()
    assert [r.qty for r in rows] == [2, 10, 21, 5, 40, 7]
    assert all((r.datetime.isoformat(), r.qty) in ids for r in rows)
    rows = timelines.country_sales_timeline(golden, 2021, ["enya"]).collect()
    assert [r.qty for r in rows] == [2, 10, 21, 5]
    head = timelines.timeline_head(timelines.sales_timeline(golden, 2021), 3).collect()
    assert [r.qty for r in head] == [2, 10, 21]


def test_time_zone_independent_month(golden):
    # 02:30 on 2021-03-14 does not exist in US Pacific time; the month and
    # the filter must still use the stored wall-clock value.
    got = trends.product_period_slice(golden, "Parasol", 2021, 3).collect()
    assert [r.datetime.isoformat() for r in got] == ["2021-03-14T02:30:00.001000"]


@pytest.mark.parametrize(
    "job,sql,ordered",
    [
        (plans.category_units, reports.CATEGORY_UNITS_SQL, False),
        (plans.country_category_units, reports.COUNTRY_CATEGORY_UNITS_SQL, False),
        (plans.city_category_units, reports.CITY_CATEGORY_UNITS_SQL, False),
        (plans.country_category_rollup, reports.COUNTRY_CATEGORY_ROLLUP_SQL, False),
        (plans.avg_qty_or_zero, trends.AVG_QTY_OR_ZERO_SQL, False),
        (plans.product_period_slice, trends.PRODUCT_PERIOD_SLICE_SQL, False),
        (plans.product_monthly_trends, trends.PRODUCT_MONTHLY_TRENDS_SQL, False),
        (plans.product_yearly_trends, trends.PRODUCT_YEARLY_TRENDS_SQL, False),
        (plans.all_products_monthly_avg_qty, trends.ALL_PRODUCTS_MONTHLY_AVG_QTY_SQL, False),
        (plans.sales_timeline, timelines.SALES_TIMELINE_SQL, True),
        (plans.country_sales_timeline, timelines.COUNTRY_SALES_TIMELINE_SQL, True),
        (plans.timeline_head, timelines.TIMELINE_HEAD_SQL, True),
    ],
)
def test_reports_match_sql(spark, tables_dir_01, job, sql, ordered):
    assert_same(job(spark, tables_dir_01), tables_dir_01, sql, ordered=ordered)


def test_category_law(spark, tables_dir_01):
    cat = {r.product_category: r.quantity for r in plans.category_units(spark, tables_dir_01).collect()}
    by_country = plans.country_category_units(spark, tables_dir_01).groupBy("product_category").agg(
        F.sum("quantity").alias("q")
    )
    assert cat == {r.product_category: r.q for r in by_country.collect()}


def test_report_scan_prunes_columns(spark, tables_dir_01):
    plan = plans.category_units(spark, tables_dir_01)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<product_category:string,qty:int,country:string>" in plan
    assert "customer_name" not in plan


def test_sql_over_orders_binds_parameters(golden):
    from orderscope.sources.tables import sql_over_orders

    got = sql_over_orders(
        golden, "SELECT SUM(qty) AS q FROM {sales} WHERE product_name = :p", args={"p": "Parasol"}
    ).first().q
    assert got == 124


def test_catalog_from_rows_and_attach(spark, golden):
    from orderscope.operators.dimensions import attach_product
    from orderscope.sources.tables import catalog_from_rows

    catalog = catalog_from_rows(spark, [("Home", 0, 1140, "Parasol", 14.5), ("Tech", 0, 2260, "Sextant", 431.25)])
    draws = spark.createDataFrame([(1, "Home", 0), (2, "Tech", 0), (3, "Tech", 5)], "order_id long, product_category string, slot int")
    got = {r.order_id: r.product_name for r in attach_product(draws, catalog).collect()}
    assert got == {1: "Parasol", 2: "Sextant", 3: None}


@pytest.mark.parametrize(
    "job,sql",
    [
        (plans.category_units_raw, reports.CATEGORY_UNITS_RAW_SQL),
        (plans.country_category_units_raw, reports.COUNTRY_CATEGORY_UNITS_RAW_SQL),
        (plans.monthly_avg_qty, trends.MONTHLY_AVG_QTY_SQL),
        (plans.yearly_avg_qty, trends.YEARLY_AVG_QTY_SQL),
    ],
)
def test_building_blocks_match_sql(spark, tables_dir_01, job, sql):
    assert_same(job(spark, tables_dir_01), tables_dir_01, sql)


def test_attach_customer_matches_sql(spark, tables_dir_01):
    from orderscope.operators import dimensions
    from orderscope.plans import quality

    df = quality.attach_customer(spark, tables_dir_01).select("customer_id", "order_id", "customer_name", "city", "country")
    assert_same(df, tables_dir_01, dimensions.ATTACH_CUSTOMER_SQL)
