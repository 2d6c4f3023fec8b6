"""Landed order feed: parse raw CSV lines into typed order rows.

Lines are headerless, comma-separated, in the 16-column order.  A field may
be enclosed in double quotes, which lets it hold commas, with inner quotes
doubled; the unquoted token ``null`` is a missing value.  Parsing runs in
the JVM with built-in expressions (regular expressions, ``try_cast``,
``try_make_timestamp_ntz``), so it stays inside whole-stage code generation
and needs no Python workers.

Validation gives each invalid line one reason, the first that applies:

* ``empty`` - nothing left after dropping one leading byte-order mark and
  one trailing carriage return;
* ``header`` - the 16 column names;
* ``field_count`` - not exactly 16 fields, or a quote left unclosed;
* ``bad_value`` - the first field, in column order, that does not convert
  to its column's type (``column_name`` names it);
* ``missing_required`` - order_id, qty or product_price is ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderscope.schema import ORDER_COLUMNS, ORDER_TYPES, REQUIRED_COLUMNS

# One CSV field: a quoted field (inner quotes doubled) or an unquoted one
# that does not start with a quote.  Possessive quantifiers keep matching
# linear on long junk lines.
_QUOTED = r'"(?:[^"]++|"")*+"'
_UNQUOTED = r'(?!")[^,]*+'
_FIELD = f"(?:{_QUOTED}|{_UNQUOTED})"
# \z, because $ would also match before a last line break.
WELL_FORMED = rf"^{_FIELD}(?:,{_FIELD})*+\z"
FIELD_AFTER_COMMA = f",({_QUOTED}|{_UNQUOTED})"

INTEGER = r"^[+-]?[0-9]+\z"
DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
ISO_MILLIS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"

NULL_TOKEN = "null"

_LONG_COLUMNS = {c for c, t in ORDER_TYPES.items() if t.typeName() == "long"}


def strip_line(line: Column) -> Column:
    """Drop one leading U+FEFF and one trailing carriage return."""
    no_bom = F.when(line.startswith("\ufeff"), F.substring(line, 2, 1 << 30)).otherwise(line)
    return F.when(no_bom.endswith("\r"), F.substring(no_bom, F.lit(1), F.char_length(no_bom) - 1)).otherwise(no_bom)


def _unquote(f: Column) -> Column:
    inner = F.substring(f, F.lit(2), F.char_length(f) - 2)
    return F.when(f.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)


def _convert(name: str, text: Column) -> Column:
    """Typed value of a field's text, NULL when it does not convert."""
    t = ORDER_TYPES[name]
    kind = t.typeName()
    if kind in ("long", "integer"):
        return F.when(text.rlike(INTEGER), text.try_cast(t))
    if kind == "double":
        return F.when(text.rlike(DECIMAL), text.try_cast("double"))
    if kind == "timestamp_ntz":
        return F.when(text.rlike(ISO_MILLIS), F.substring(text, 1, 23).try_cast(t))
    return text


def _fields(s: Column) -> Column:
    """The fields of a well-formed line, unquoted; NULL for the unquoted token ``null``."""
    quoted = F.regexp_extract_all(F.concat(F.lit(","), s), F.lit(FIELD_AFTER_COMMA), 1)
    # Most lines hold no quotes, and then every comma separates fields.
    raw = F.when(s.contains('"'), quoted).otherwise(F.split(s, ",", -1))
    return F.transform(raw, lambda f: F.when(f != F.lit(NULL_TOKEN), _unquote(f)))


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Every landed line with its typed order columns (NULL where invalid),
    lineage (file_name, line_no, received_at), ``reason`` and
    ``column_name``; ``reason`` is NULL for valid lines."""
    lineage = ["file_name", "line_no", "received_at"]
    s = lines.select(*lineage, strip_line(F.col("line")).alias("_s"))
    # Tokenise and convert once per line.  Both come out of one-row generators,
    # which predicates (such as a filter on the verdict) cannot be pushed through,
    # so neither is copied into every expression that reads a field.  Small steps
    # also keep the generated code short enough for the JVM to compile.
    tokens = F.struct(
        F.col("_s").alias("_s"),
        (~F.col("_s").contains('"') | F.col("_s").rlike(WELL_FORMED)).alias("_ok"),
        _fields(F.col("_s")).alias("_t"),
    )
    s = s.select(*lineage, F.inline(F.array(tokens)))
    text = {name: F.get("_t", F.lit(i)) for i, name in enumerate(ORDER_COLUMNS)}
    values = F.struct(*[_convert(name, text[name]).alias(name) for name in ORDER_COLUMNS])
    s = s.select(*lineage, "_s", "_ok", "_t", F.inline(F.array(values)))

    def verdict(reason: str, column: str | None = None) -> Column:
        return F.struct(F.lit(reason).alias("r"), F.lit(column).cast("string").alias("c"))

    is_header = F.col("_ok") & (F.col("_t") == F.array(*map(F.lit, ORDER_COLUMNS)))
    found = (
        F.when(F.col("_s") == "", verdict("empty"))
        .when(is_header, verdict("header"))
        .when(~F.col("_ok") | (F.size("_t") != len(ORDER_COLUMNS)), verdict("field_count"))
        .when(F.col("_t").isNull(), verdict("bad_value", ORDER_COLUMNS[0]))
    )
    for name in ORDER_COLUMNS:
        if ORDER_TYPES[name].typeName() != "string":
            found = found.when(text[name].isNotNull() & F.col(name).isNull(), verdict("bad_value", name))
        if name in REQUIRED_COLUMNS:
            found = found.when(text[name].isNull(), verdict("missing_required", name))
    return s.select(*ORDER_COLUMNS, *lineage, found.alias("_v")).select(
        *ORDER_COLUMNS, *lineage, F.col("_v.r").alias("reason"), F.col("_v.c").alias("column_name")
    )


def spread_lines(lines: DataFrame) -> DataFrame:
    """Raw lines spread over at least the cluster's parallelism before
    parsing.  Parsing is CPU-bound, and a landed file stored as one large
    row group would otherwise be parsed by a single task; input that is
    already split at least that wide is returned unchanged (no shuffle).
    Batch DataFrames only."""
    target = lines.sparkSession.sparkContext.defaultParallelism
    if lines.isStreaming or lines.rdd.getNumPartitions() >= target:
        return lines
    return lines.repartition(target)


def valid_feed_rows(parsed: DataFrame) -> DataFrame:
    """Rows of valid lines: the 16 order columns and the line's lineage."""
    return parsed.where(F.col("reason").isNull()).select(
        *ORDER_COLUMNS, "file_name", "line_no", "received_at"
    )


def rejected_feed_lines(parsed: DataFrame) -> DataFrame:
    """The quarantine: (file_name, line_no, reason, column_name)."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "column_name")


def load_order_feed(lines: DataFrame) -> DataFrame:
    """Typed order rows of the valid landed lines, with lineage."""
    return valid_feed_rows(parse_feed_lines(lines))


def feed_line_rejects(lines: DataFrame) -> DataFrame:
    return rejected_feed_lines(parse_feed_lines(lines))
