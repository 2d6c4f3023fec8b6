"""Orders against their dimensions: lookups, repairs and consistency checks.

Dimension joins go through ``join_dimension``: broadcast when the
dimension's measured size allows, else a shuffle join on the key, where
adaptive execution splits the partition of a hot customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.functions.joins import join_dimension
from orderscope.functions.text import padded
from orderscope.operators.orders import distinct_orders
from orderscope.schema import CUSTOMER_FIELDS, ORDER_COLUMNS, SENTINEL_ID
from orderscope.sources.directory import entry_fields, parse_customer_directory


def directory_entry_issues(directory: DataFrame) -> DataFrame:
    """(customer_id, issue, entry) for entries with a wrong field count,
    an empty field or a field padded with white space."""
    parts = entry_fields(F.col("entry"))
    first3 = F.slice(parts, 1, 3)
    issues = F.array(
        F.when(F.size(parts) != 3, F.lit("field_count")),
        F.when(F.exists(first3, lambda f: f == F.lit("")), F.lit("empty_field")),
        F.when(F.exists(first3, lambda f: padded(f)), F.lit("padded_field")),
    )
    return directory.select(
        "customer_id", F.explode(F.array_compact(issues)).alias("issue"), "entry"
    )


def attach_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add customer_name, city, country by customer_id (left join)."""
    return join_dimension(orders, customers.select("customer_id", *CUSTOMER_FIELDS), "customer_id")


def attach_product(draws: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add product id, name and price by category and position (left join);
    of several products at one position, the one with the smallest id."""
    product = F.struct("product_id", "product_name", "product_price")
    places = catalog.groupBy("product_category", "slot").agg(F.min_by(product, "product_id").alias("_product"))
    return join_dimension(draws, places, ["product_category", "slot"]).select(*draws.columns, "_product.*")


def repair_orders_from_dimensions(orders: DataFrame, directory: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fill missing customer, product and transaction fields from the
    directory, the catalog and the order id; present values are kept."""
    customers = parse_customer_directory(directory).select(
        "customer_id", *[F.col(c).alias(f"_d_{c}") for c in CUSTOMER_FIELDS]
    )
    out = join_dimension(orders, customers, "customer_id")
    for c in CUSTOMER_FIELDS:
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"_d_{c}")))

    unique_names = (
        catalog.groupBy("product_name")
        .agg(F.count("*").alias("_n"), F.min("product_id").alias("_name_id"))
        .where(F.col("_n") == 1)
        .select("product_name", "_name_id")
    )
    out = join_dimension(out, unique_names, "product_name")
    out = out.withColumn(
        "product_id",
        F.when(
            (F.col("product_id") == F.lit(SENTINEL_ID)) & F.col("_name_id").isNotNull(), F.col("_name_id")
        ).otherwise(F.col("product_id")),
    )
    products = catalog.select(
        "product_id",
        F.col("product_name").alias("_c_name"),
        F.col("product_category").alias("_c_category"),
    )
    out = join_dimension(out, products, "product_id")
    out = out.withColumn("product_name", F.coalesce("product_name", "_c_name"))
    out = out.withColumn("product_category", F.coalesce("product_category", "_c_category"))
    out = out.withColumn("txn_id", F.coalesce("txn_id", "order_id"))
    return out.select(*ORDER_COLUMNS)


def orphan_order_references(orders: DataFrame, directory: DataFrame, catalog: DataFrame) -> DataFrame:
    """(order_id, customer_id, product_id, orphan) for distinct orders whose
    customer or product id is unknown; -1 is never a known id."""
    rows = distinct_orders(orders, "customer_id", "product_id")
    known_c = directory.select("customer_id", F.lit(True).alias("_kc"))
    known_p = catalog.select("product_id", F.lit(True).alias("_kp"))
    j = join_dimension(join_dimension(rows, known_c, "customer_id"), known_p, "product_id")
    oc = F.col("_kc").isNull()
    op = F.col("_kp").isNull()
    orphan = F.when(oc & op, "both").when(oc, "customer").when(op, "product")
    return j.where(oc | op).select("order_id", "customer_id", "product_id", orphan.alias("orphan"))


def order_directory_mismatches(orders: DataFrame, directory: DataFrame) -> DataFrame:
    """(order_id, column_name, order_value, directory_value) where a stored
    customer field disagrees with the customer's directory entry."""
    rows = distinct_orders(orders, "customer_id", *CUSTOMER_FIELDS)
    customers = parse_customer_directory(directory).select(
        "customer_id", *[F.col(c).alias(f"_d_{c}") for c in CUSTOMER_FIELDS]
    )
    j = join_dimension(rows, customers, "customer_id", how="inner")
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).alias("order_value"),
                F.col(f"_d_{c}").alias("directory_value"),
            )
            for c in CUSTOMER_FIELDS
        ]
    )
    x = j.select("order_id", F.explode(cells).alias("x")).select("order_id", "x.*")
    mismatch = F.col("order_value").isNotNull() & (
        F.col("directory_value").isNull() | (F.col("order_value") != F.col("directory_value"))
    )
    return x.where(mismatch)


_WS = r"[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

DIRECTORY_ENTRY_ISSUES_SQL = f"""
WITH p AS (SELECT customer_id, entry, string_split(entry, ',') AS f FROM customer_directory)
SELECT customer_id, 'field_count' AS issue, entry FROM p WHERE len(f) <> 3
UNION ALL
SELECT customer_id, 'empty_field', entry FROM p WHERE list_contains(f[1:3], '')
UNION ALL
SELECT customer_id, 'padded_field', entry FROM p
WHERE len(list_filter(f[1:3], lambda x: regexp_matches(x, '^{_WS}|{_WS}$'))) > 0
"""

ORPHAN_ORDER_REFERENCES_SQL = """
WITH d AS (SELECT DISTINCT order_id, customer_id, product_id FROM order_records),
f AS (
  SELECT d.*, customer_id NOT IN (SELECT customer_id FROM customer_directory) AS oc,
         product_id NOT IN (SELECT product_id FROM product_catalog) AS op
  FROM d
)
SELECT order_id, customer_id, product_id,
       CASE WHEN oc AND op THEN 'both' WHEN oc THEN 'customer' ELSE 'product' END AS orphan
FROM f WHERE oc OR op
"""

ORDER_DIRECTORY_MISMATCHES_SQL = """
WITH d AS (SELECT DISTINCT order_id, customer_id, customer_name, city, country FROM order_records),
p AS (
  SELECT customer_id, string_split(entry, ',')[1] AS n,
         CASE WHEN len(string_split(entry, ',')) >= 2 THEN string_split(entry, ',')[2] END AS ci,
         CASE WHEN len(string_split(entry, ',')) >= 3 THEN string_split(entry, ',')[3] END AS co
  FROM customer_directory
), j AS (SELECT d.*, p.n, p.ci, p.co FROM d JOIN p USING (customer_id))
SELECT order_id, 'customer_name' AS column_name, customer_name AS order_value, n AS directory_value FROM j
WHERE customer_name IS NOT NULL AND (n IS NULL OR customer_name <> n)
UNION ALL
SELECT order_id, 'city', city, ci FROM j WHERE city IS NOT NULL AND (ci IS NULL OR city <> ci)
UNION ALL
SELECT order_id, 'country', country, co FROM j WHERE country IS NOT NULL AND (co IS NULL OR country <> co)
"""

REPAIR_ORDERS_FROM_DIMENSIONS_SQL = """
WITH p AS (
  SELECT customer_id, string_split(entry, ',')[1] AS n,
         CASE WHEN len(string_split(entry, ',')) >= 2 THEN string_split(entry, ',')[2] END AS ci,
         CASE WHEN len(string_split(entry, ',')) >= 3 THEN string_split(entry, ',')[3] END AS co
  FROM customer_directory
), u AS (
  SELECT product_name, MIN(product_id) AS pid FROM product_catalog GROUP BY 1 HAVING COUNT(*) = 1
), s1 AS (
  SELECT o.*, p.n, p.ci, p.co,
         CASE WHEN o.product_id = -1 AND u.pid IS NOT NULL THEN u.pid ELSE o.product_id END AS pid2
  FROM order_records o LEFT JOIN p USING (customer_id) LEFT JOIN u ON u.product_name = o.product_name
)
SELECT s1.order_id, s1.customer_id, COALESCE(s1.customer_name, s1.n) AS customer_name, s1.pid2 AS product_id,
       COALESCE(s1.product_name, c.product_name) AS product_name,
       COALESCE(s1.product_category, c.product_category) AS product_category,
       s1.payment_type, s1.qty, s1.product_price, s1.datetime, COALESCE(s1.country, s1.co) AS country,
       COALESCE(s1.city, s1.ci) AS city, s1.website, COALESCE(s1.txn_id, s1.order_id) AS txn_id,
       s1.txn_success, s1.failure_reason
FROM s1 LEFT JOIN product_catalog c ON c.product_id = s1.pid2
"""

ATTACH_CUSTOMER_SQL = """
WITH p AS (
  SELECT customer_id, string_split(entry, ',')[1] AS customer_name,
         CASE WHEN len(string_split(entry, ',')) >= 2 THEN string_split(entry, ',')[2] END AS city,
         CASE WHEN len(string_split(entry, ',')) >= 3 THEN string_split(entry, ',')[3] END AS country
  FROM customer_directory
)
SELECT o.customer_id, o.order_id, p.customer_name, p.city, p.country
FROM order_records o LEFT JOIN p ON p.customer_id = o.customer_id
"""
