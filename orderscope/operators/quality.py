"""Data-quality checks of the order table.

Profiles and audits are single-pass aggregations; value-level checks
(typos, Unicode variants) first reduce the table to its distinct values
with their row counts and then work on that small table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderscope.functions.periods import literal_rows
from orderscope.functions.predicates import in_period, not_denied
from orderscope.functions.text import nfc, one_deletions, strip_white_space
from orderscope.operators.orders import spread_orders
from orderscope.session import shared_dir
from orderscope.schema import CORRUPTIBLE_COLUMNS, ORDER_COLUMNS, SENTINEL_COLUMNS, SENTINEL_ID


# Columns that tell orders or customers apart: the more orders, the more values.  The other
# columns name products, prices, places, shops and outcomes, which repeat in every part of the table.
GROWING_COLUMNS = ("order_id", "customer_id", "customer_name", "datetime", "txn_id")


def column_quality_profile(orders: DataFrame) -> DataFrame:
    """(column_name, rows, missing, sentinel, distinct_values), one row per
    order column.

    Each row is unpivoted into (column, value-as-text) pairs; a grouped
    aggregation on the pair collapses repeats map-side, and a second
    aggregation per column counts distinct values, NULLs and sentinels.
    Text is compared exactly; the text form of numbers and timestamps is
    one-to-one, so distinct texts are distinct values.

    Only the columns whose values grow with the table are spread over tasks of
    bounded size first; the others collapse where they are read.
    """

    def counted(rows: DataFrame) -> DataFrame:
        as_text = rows.select(*[F.col(c).cast("string").alias(c) for c in rows.columns])
        pairs = as_text.unpivot([], rows.columns, "column_name", "value")
        return pairs.groupBy("column_name", "value").agg(F.count("*").alias("n"))

    repeating = orders.select(*[c for c in ORDER_COLUMNS if c not in GROWING_COLUMNS])
    per_value = counted(spread_orders(orders.select(*GROWING_COLUMNS))).unionByName(counted(repeating))
    is_sentinel = F.col("column_name").isin(list(SENTINEL_COLUMNS)) & (
        F.col("value") == F.lit(str(SENTINEL_ID))
    )
    prof = per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("missing"),
        F.coalesce(F.sum(F.when(is_sentinel, F.col("n"))), F.lit(0)).cast("bigint").alias("sentinel"),
        F.count("value").alias("distinct_values"),
    )
    # Every column gets a row, also for an empty table.
    names = literal_rows(orders.sparkSession, [(c,) for c in ORDER_COLUMNS], ["column_name"])
    return names.join(prof, "column_name", "left").select(
        "column_name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "missing", "sentinel", "distinct_values")],
    )


def dirty_flag() -> F.Column:
    """True where a row carries a corrupted cell: a sentinel id or a NULL in
    a corruptible column."""
    cond = F.lit(False)
    for c in CORRUPTIBLE_COLUMNS:
        if c in SENTINEL_COLUMNS:
            cond = cond | (F.col(c) == F.lit(SENTINEL_ID))
        else:
            cond = cond | F.col(c).isNull()
    return cond


def dirty_row_share(orders: DataFrame) -> DataFrame:
    """One row (rows, dirty_rows, dirty_share)."""
    agg = orders.agg(
        F.count("*").alias("rows"),
        F.count(F.when(dirty_flag(), 1)).alias("dirty_rows"),
    )
    return agg.withColumn(
        "dirty_share", F.when(F.col("rows") > 0, F.col("dirty_rows") / F.col("rows")).otherwise(F.lit(0.0))
    )


# Reports and their row tests, in the order each report applies them.
AUDITED_REPORTS = (
    ("category_units", ("missing_category", "missing_country", "denied_country")),
    ("country_category_units", ("missing_category", "missing_country", "denied_country")),
    ("city_category_units", ("missing_category", "missing_city", "denied_country")),
    ("country_sales_timeline", ("outside_year", "missing_country", "denied_country")),
)


def report_filter_audit(orders: DataFrame, denylist: Iterable[str], year: int) -> DataFrame:
    """(report, reason, rows): how many rows each report keeps, and under
    which first failing test it drops the others.  One scan; the row-level
    verdicts are aggregated, then spread over a zero-filled spine of every
    (report, reason)."""
    deny = list(denylist)
    fails = {
        "missing_category": F.col("product_category").isNull(),
        "missing_country": F.col("country").isNull(),
        "missing_city": F.col("city").isNull(),
        "denied_country": ~not_denied("country", deny),
        "outside_year": ~F.coalesce(in_period("datetime", year), F.lit(False)),
    }

    def verdict(tests):
        expr = F.lit("kept")
        for t in reversed(tests):
            expr = F.when(fails[t], F.lit(t)).otherwise(expr)
        return expr

    verdicts = orders.select(
        *[verdict(tests).alias(f"r{i}") for i, (_, tests) in enumerate(AUDITED_REPORTS)]
    )
    combos = verdicts.groupBy(*verdicts.columns).agg(F.count("*").alias("n"))
    exploded = combos.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("report"), F.col(f"r{i}").alias("reason"), F.col("n").alias("n"))
                    for i, (name, _) in enumerate(AUDITED_REPORTS)
                ]
            )
        ).alias("x")
    ).select("x.*")
    counts = exploded.groupBy("report", "reason").agg(F.sum("n").alias("n"))
    spark = orders.sparkSession
    spine = literal_rows(
        spark, [(name, reason) for name, tests in AUDITED_REPORTS for reason in (*tests, "kept")], ["report", "reason"]
    )
    return spine.join(counts, ["report", "reason"], "left").select(
        "report", "reason", F.coalesce("n", F.lit(0)).cast("bigint").alias("rows")
    )


def city_variant_groups(orders: DataFrame) -> DataFrame:
    """(canonical, city, rows): raw city spellings that share a canonical
    form (NFC, outer white space removed) with at least one other spelling."""
    per_city = orders.where(F.col("city").isNotNull()).groupBy("city").agg(F.count("*").alias("rows"))
    canon = per_city.withColumn("canonical", strip_white_space(nfc(F.col("city"))))
    w = Window.partitionBy("canonical")
    return (
        canon.withColumn("variants", F.count("*").over(w))
        .where(F.col("variants") >= 2)
        .select("canonical", "city", "rows")
    )


def country_typo_candidates(orders: DataFrame) -> DataFrame:
    """(country, rows, suggestion, suggestion_rows): values one edit away
    from a value with more rows.

    Pairs at edit distance one are found by equi-joins on one-deletion keys
    rather than by comparing all pairs: a substitution at position i gives
    both strings the same deletion at i, and an insertion or deletion makes
    one string a deletion of the other.
    """
    # One row per distinct country: materialised once in the shared folder,
    # since every join below reads it.
    shared_dir(orders.sparkSession)
    counts = (
        orders.where(F.col("country").isNotNull()).groupBy("country").agg(F.count("*").alias("rows")).checkpoint()
    )
    dels = counts.select(
        F.col("country").alias("v"), F.explode(one_deletions("country")).alias("d")
    ).select("v", F.col("d.pos").alias("pos"), F.col("d.text").alias("text"))
    a = dels.alias("a")
    b = dels.alias("b")
    substitutions = a.join(b, (F.col("a.pos") == F.col("b.pos")) & (F.col("a.text") == F.col("b.text"))).select(
        F.col("a.v").alias("v"), F.col("b.v").alias("w")
    )
    # v is w with one code point deleted, or w is v with one deleted.
    shorter = dels.join(counts.select(F.col("country").alias("w")), F.col("text") == F.col("w")).select("v", "w")
    longer = shorter.select(F.col("w").alias("v"), F.col("v").alias("w"))
    pairs = substitutions.unionByName(shorter).unionByName(longer).where(F.col("v") != F.col("w")).distinct()
    pairs = pairs.where(F.levenshtein("v", "w") == 1)
    c_v = counts.select(F.col("country").alias("v"), F.col("rows").alias("v_rows"))
    c_w = counts.select(F.col("country").alias("w"), F.col("rows").alias("w_rows"))
    scored = pairs.join(c_v, "v").join(c_w, "w").where(F.col("w_rows") > F.col("v_rows"))
    best = Window.partitionBy("v").orderBy(F.col("w_rows").desc(), F.col("w").asc())
    return (
        scored.withColumn("_r", F.row_number().over(best))
        .where(F.col("_r") == 1)
        .select(
            F.col("v").alias("country"),
            F.col("v_rows").alias("rows"),
            F.col("w").alias("suggestion"),
            F.col("w_rows").alias("suggestion_rows"),
        )
    )


COLUMN_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT({c}) AS missing, "
    + (f"COUNT(*) FILTER (WHERE {c} = -1)" if c in SENTINEL_COLUMNS else "0")
    + f"::BIGINT AS sentinel, COUNT(DISTINCT {c}) AS distinct_values FROM order_records"
    for c in ORDER_COLUMNS
)

DIRTY_ROW_SHARE_SQL = (
    "SELECT COUNT(*) AS rows, COUNT(*) FILTER (WHERE customer_id = -1 OR product_id = -1 OR "
    + " OR ".join(f"{c} IS NULL" for c in CORRUPTIBLE_COLUMNS if c not in SENTINEL_COLUMNS)
    + ") AS dirty_rows, (COUNT(*) FILTER (WHERE customer_id = -1 OR product_id = -1 OR "
    + " OR ".join(f"{c} IS NULL" for c in CORRUPTIBLE_COLUMNS if c not in SENTINEL_COLUMNS)
    + "))::DOUBLE / COUNT(*) AS dirty_share FROM order_records"
)

REPORT_FILTER_AUDIT_SQL = """
WITH v AS (
  SELECT
    CASE WHEN product_category IS NULL THEN 'missing_category' WHEN country IS NULL THEN 'missing_country'
         WHEN country = 'enya' THEN 'denied_country' ELSE 'kept' END AS r_cat,
    CASE WHEN product_category IS NULL THEN 'missing_category' WHEN city IS NULL THEN 'missing_city'
         WHEN country IS NOT NULL AND country = 'enya' THEN 'denied_country' ELSE 'kept' END AS r_city,
    CASE WHEN datetime IS NULL OR datetime < TIMESTAMP '2021-01-01' OR datetime >= TIMESTAMP '2022-01-01' THEN 'outside_year'
         WHEN country IS NULL THEN 'missing_country' WHEN country = 'enya' THEN 'denied_country' ELSE 'kept' END AS r_tl
  FROM order_records
), spine(report, reason) AS (VALUES
  ('category_units', 'missing_category'), ('category_units', 'missing_country'), ('category_units', 'denied_country'), ('category_units', 'kept'),
  ('country_category_units', 'missing_category'), ('country_category_units', 'missing_country'), ('country_category_units', 'denied_country'), ('country_category_units', 'kept'),
  ('city_category_units', 'missing_category'), ('city_category_units', 'missing_city'), ('city_category_units', 'denied_country'), ('city_category_units', 'kept'),
  ('country_sales_timeline', 'outside_year'), ('country_sales_timeline', 'missing_country'), ('country_sales_timeline', 'denied_country'), ('country_sales_timeline', 'kept')
), c AS (
  SELECT 'category_units' AS report, r_cat AS reason, COUNT(*) AS n FROM v GROUP BY 2
  UNION ALL SELECT 'country_category_units', r_cat, COUNT(*) FROM v GROUP BY 2
  UNION ALL SELECT 'city_category_units', r_city, COUNT(*) FROM v GROUP BY 2
  UNION ALL SELECT 'country_sales_timeline', r_tl, COUNT(*) FROM v GROUP BY 2
)
SELECT spine.report, spine.reason, CAST(COALESCE(c.n, 0) AS BIGINT) AS rows
FROM spine LEFT JOIN c ON c.report = spine.report AND c.reason = spine.reason
"""
