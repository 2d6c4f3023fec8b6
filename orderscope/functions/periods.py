"""Calendar labels and zero-fill spines.

Labels are built from ``year``/``month`` of the wall-clock value, which do
not depend on the session time zone (``date_format`` on a timestamp would).
Spines are generated with ``sequence``/``explode`` from arguments, so a
period or product without orders still gets a row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def month_label(ts: str | Column) -> Column:
    """'yyyy-MM' of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.format_string("%04d-%02d", F.year(c), F.month(c))


def month_label_of(year: int | Column, month: Column) -> Column:
    y = F.lit(year) if isinstance(year, int) else year
    return F.format_string("%04d-%02d", y, month)


def year_label(year: Column) -> Column:
    return F.format_string("%04d", year)


def _digits(c: Column, n: int) -> Column:
    return F.lpad(c.cast("string"), n, "0")


def iso_timestamp(ts: str | Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` of a wall-clock UTC timestamp, built from
    its fields so that the session time zone never shifts it."""
    c = F.col(ts) if isinstance(ts, str) else ts
    seconds = F.date_part(F.lit("SECOND"), c)
    whole = F.floor(seconds).cast("int")
    millis = F.floor((seconds - whole) * 1000).cast("int")
    text = F.concat(
        _digits(F.year(c), 4), F.lit("-"), _digits(F.month(c), 2), F.lit("-"), _digits(F.dayofmonth(c), 2),
        F.lit("T"), _digits(F.hour(c), 2), F.lit(":"), _digits(F.minute(c), 2), F.lit(":"), _digits(whole, 2),
        F.lit("."), _digits(millis, 3), F.lit("Z"),
    )
    return F.when(c.isNotNull(), text)


def hour_start(ts: str | Column) -> Column:
    """The wall-clock timestamp truncated to its hour, as TIMESTAMP_NTZ
    (``date_trunc`` would go through the session time zone)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def name_spine(spark: SparkSession, names: Iterable[str], column: str = "product_name") -> DataFrame:
    """A one-column table of the given names (an argument list, not data),
    built from a literal array so it stays inside the plan."""
    values = [F.lit(n) for n in names]
    arr = F.array(*values) if values else F.array().cast("array<string>")
    return spark.range(1).select(F.explode(arr).alias(column))


def literal_rows(spark: SparkSession, rows: Iterable[tuple], names: Iterable[str]) -> DataFrame:
    """A small table of literal rows (argument lists such as report and
    reason names), built from a literal array of structs."""
    names = list(names)
    structs = [F.struct(*[F.lit(v).alias(n) for v, n in zip(r, names)]) for r in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def with_months(df: DataFrame, column: str = "month") -> DataFrame:
    """Every row of ``df`` repeated for months 1..12."""
    return df.withColumn(column, F.explode(F.sequence(F.lit(1), F.lit(12))))


def with_values(df: DataFrame, values: Iterable[int], column: str) -> DataFrame:
    """Every row of ``df`` repeated once per listed integer value."""
    arr = F.array(*[F.lit(int(v)) for v in values])
    return df.withColumn(column, F.explode(arr))
