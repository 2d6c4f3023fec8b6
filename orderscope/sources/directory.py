"""Raw customer directory: ``name,city,country`` text per customer id.

Entries are split at every comma, without quoting: a missing field is
NULL, an empty field is the empty string, and text is kept exactly as
written (no trimming or normalisation).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def entry_fields(entry: Column) -> Column:
    """All comma-separated fields of an entry, empty ones included."""
    return F.split(entry, ",", -1)


def delimited_text_scan(lines: DataFrame, text_column: str, columns: Sequence[str]) -> DataFrame:
    """Split a text column at every comma into the named fields; surplus
    fields are ignored and missing ones are NULL."""
    parts = entry_fields(F.col(text_column))
    others = [c for c in lines.columns if c != text_column]
    return lines.select(
        *others, *[F.try_element_at(parts, F.lit(i + 1)).alias(name) for i, name in enumerate(columns)]
    )


def parse_customer_directory(directory: DataFrame) -> DataFrame:
    """(customer_id, customer_name, city, country) from raw entries."""
    return delimited_text_scan(
        directory.select("customer_id", "entry"), "entry", ["customer_name", "city", "country"]
    )


PARSE_CUSTOMER_DIRECTORY_SQL = """
SELECT customer_id, string_split(entry, ',')[1] AS customer_name,
       CASE WHEN len(string_split(entry, ',')) >= 2 THEN string_split(entry, ',')[2] END AS city,
       CASE WHEN len(string_split(entry, ',')) >= 3 THEN string_split(entry, ',')[3] END AS country
FROM customer_directory
"""
