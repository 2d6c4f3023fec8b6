"""Order CSV text: the headerless 16-column form of the order table.

Fields are joined by commas in the fixed column order.  NULL is written as
the token ``null``; integers in plain decimal; prices in the shortest
decimal that reads back to the same double, with at least one fractional
digit; times as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` of the stored UTC wall-clock
value.  A text field holding a comma, double quote, carriage return or line
feed is enclosed in double quotes with inner quotes doubled; so is a text
whose value is the word ``null``, which would otherwise read back as
missing.  ``orderscope.sources.feed`` parses this form back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.functions.periods import iso_timestamp
from orderscope.schema import ORDER_COLUMNS, ORDER_TYPES
from orderscope.sources.feed import NULL_TOKEN, load_order_feed, parse_feed_lines


# Each file is read by one task, as records may span lines.
RECORDS_PER_FILE = 250_000


def _price_text(c: Column) -> Column:
    shortest = c.cast("string")
    # Very large or small magnitudes print in E notation; spell them out.
    plain = F.regexp_replace(
        F.regexp_replace(c.cast("decimal(38,18)").cast("string"), "0+$", ""), r"\.$", ".0"
    )
    return F.when(shortest.contains("E"), plain).otherwise(shortest)


def _csv_field(c: Column) -> Column:
    needs_quotes = (
        c.contains(",") | c.contains('"') | c.contains("\r") | c.contains("\n") | (c == F.lit(NULL_TOKEN))
    )
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(c), F.lit(NULL_TOKEN))


def _plain_text(name: str) -> Column:
    c = F.col(name)
    kind = ORDER_TYPES[name].typeName()
    if kind == "double":
        return _price_text(c)
    if kind == "timestamp_ntz":
        return iso_timestamp(c)
    return c.cast("string")


def order_csv_lines(orders: DataFrame) -> DataFrame:
    """One ``line`` per order row in the headerless CSV form."""
    # One rule for all fields of an array: spelled out for each column, the generated
    # code would be too long for the JVM to compile.
    fields = F.transform(F.array(*map(_plain_text, ORDER_COLUMNS)), _csv_field)
    return orders.select(F.concat_ws(",", fields).alias("line"))


def write_order_csv(orders: DataFrame, path: str) -> None:
    """Write the order rows as a headerless CSV folder of files of bounded length, replacing
    earlier output."""
    order_csv_lines(orders).write.mode("overwrite").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files as text, in the form of feed lines.  A quoted field may hold
    line breaks, so a record may take several lines; each file is read by one task, record
    by record, and blank lines are skipped.

    Read as a table of one column, every longer record counts as malformed, and Spark's
    reader hands over the text of malformed records as it was written."""
    reader = spark.read.schema("only string, record string").options(
        columnNameOfCorruptRecord="record", multiLine=True, lineSep="\n", quote='"', escape='"', mode="PERMISSIVE"
    )
    return reader.csv(path).select(
        F.input_file_name().alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"),
        F.coalesce("record", "only").alias("line"),
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
    )


def read_order_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed order rows of a headerless CSV folder, exactly as ``write_order_csv`` was given
    them.  Records that break the feed's rules are left out."""
    return load_order_feed(csv_records(spark, path)).select(*ORDER_COLUMNS)


def csv_scan(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """A row for every record of headerless order CSV files, columns named by position.

    By default with the declared schema; values that do not fit it read as NULL.  With
    ``infer=True`` Spark infers the types from the text, as a quick look at unknown files;
    it cannot tell an empty text, or the quoted word ``null``, from a missing value."""
    if not infer:
        return parse_feed_lines(csv_records(spark, path)).select(*ORDER_COLUMNS)
    reader = spark.read.options(header=False, nullValue=NULL_TOKEN, quote='"', escape='"', multiLine=True, lineSep="\n", inferSchema=True)
    return reader.csv(path).toDF(*ORDER_COLUMNS)
