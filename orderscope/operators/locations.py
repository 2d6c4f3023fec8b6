"""Where customers lived and when, rebuilt from their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderscope.functions.predicates import present
from orderscope.functions.text import nfc, strip_white_space
from orderscope.operators.orders import distinct_orders
from orderscope.schema import SENTINEL_ID


def customer_location_history(orders: DataFrame) -> DataFrame:
    """(customer_id, version, city, country, valid_from, valid_to, orders): one row for each stay
    of a customer at a location, in order of time; valid_to is null for the present one.

    Orders are first merged into runs of one location within each month, then the runs of a
    customer into versions.  So a customer with very many orders is split over its months, and
    text is brought to Unicode NFC once for each run."""
    rows = distinct_orders(orders, "customer_id", "datetime", "city", "country")
    rows = rows.where((F.col("customer_id") != SENTINEL_ID) & present("datetime", "city", "country"))
    month = ["customer_id", (F.year("datetime") * 12 + F.month("datetime")).alias("month")]
    rows = rows.select("*", month[1])
    in_month = Window.partitionBy("customer_id", "month").orderBy("datetime", "order_id")
    place = F.struct("city", "country")
    moved = F.when(place != F.lag(place).over(in_month), 1).otherwise(0)
    runs = rows.withColumn("moved", moved).withColumn("run", F.sum("moved").over(in_month))
    runs = runs.groupBy("customer_id", "month", "run", "city", "country").agg(F.min("datetime").alias("start"), F.count("*").alias("n"))
    runs = runs.withColumns({c: strip_white_space(nfc(c)) for c in ("city", "country")})

    in_life = Window.partitionBy("customer_id").orderBy("month", "run")
    begins = F.when(F.coalesce(place == F.lag(place).over(in_life), F.lit(False)), 0).otherwise(1)
    stays = runs.withColumn("begins", begins).withColumn("version", F.sum("begins").over(in_life).cast("int"))
    stays = stays.groupBy("customer_id", "version", "city", "country").agg(F.min("start").alias("valid_from"), F.sum("n").alias("orders"))
    until = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("version"))
    return stays.select("customer_id", "version", "city", "country", "valid_from", until.alias("valid_to"), "orders")


_WS = r"[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

CUSTOMER_LOCATION_HISTORY_SQL = f"""
WITH d AS (
  SELECT DISTINCT order_id, customer_id, datetime,
         regexp_replace(nfc_normalize(city), '^{_WS}+|{_WS}+$', '', 'g') AS city,
         regexp_replace(nfc_normalize(country), '^{_WS}+|{_WS}+$', '', 'g') AS country
  FROM order_records
  WHERE customer_id <> -1 AND datetime IS NOT NULL AND city IS NOT NULL AND country IS NOT NULL
), m AS (
  SELECT *, COALESCE(LAG(city) OVER w = city AND LAG(country) OVER w = country, FALSE) AS stays
  FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY datetime, order_id)
), v AS (
  SELECT *, SUM(CASE WHEN stays THEN 0 ELSE 1 END) OVER (
    PARTITION BY customer_id ORDER BY datetime, order_id ROWS UNBOUNDED PRECEDING)::INT AS version
  FROM m
), g AS (
  SELECT customer_id, version, city, country, MIN(datetime) AS valid_from, COUNT(*) AS orders FROM v GROUP BY ALL
)
SELECT customer_id, version, city, country, valid_from,
       LEAD(valid_from) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to, orders
FROM g
"""
