"""Streaming jobs over landed order files.

The source is a folder (or file) of Parquet feed lines (file_name, line_no,
line, received_at) read with ``readStream``; new files are picked up in
the order they land.  Every line is parsed and validated by the same
JVM-side rules as the batch load.

Sinks are exactly-once by construction: each micro-batch writes its output
to ``<out>/<table>/epoch=<batch id>`` with overwrite, so a batch replayed
after a failure replaces its own earlier attempt, and the streaming
checkpoint records which files each batch consumed.  Readers take the
newest committed epoch (or all epochs for appended tables).

Files may land out of arrival order, and a landed file may be spread over
several Parquet files.  Results that depend on arrival order are therefore
decided over everything landed so far: micro-batches append what they read,
reduced to what the decision needs, so the outcome does not depend on how
files are grouped into micro-batches.

Lateness follows the feed's arrival order: before a landed file, the watermark
is the latest order time of all files that arrived earlier minus the allowance;
rows of one file do not move the watermark for each other.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from orderscope.functions.joins import join_dimension
from orderscope.functions.periods import hour_start
from orderscope.functions.predicates import ntz_literal
from orderscope.operators.customers import sum_by_session
from orderscope.operators.feed_ops import file_watermarks
from orderscope.operators.reports import country_report_rows
from orderscope.plans import storage
from orderscope.schema import ORDER_COLUMNS, ORDER_SCHEMA
from orderscope.sources.feed import parse_feed_lines, valid_feed_rows
from orderscope.sources.landing import landed_files_stream

FEED_LINE_SCHEMA = "file_name string, line_no bigint, line string, received_at timestamp_ntz"

# Landed files per micro-batch unless a job asks otherwise: bounds the
# per-batch work when a backlog of files is waiting.
DEFAULT_FILES_PER_TRIGGER = 1000


def landing_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Feed lines of a landing folder (or glob) as a stream: Parquet feed
    lines, or raw CSV files (every visible file of the folder) when the
    location is given as ``csv:<folder>``.
    A single Parquet file is streamed from its folder with a file-name
    filter."""
    if landing.startswith("csv:"):
        return landed_files_stream(
            spark, landing[4:], pattern="*", files_per_trigger=files_per_trigger or DEFAULT_FILES_PER_TRIGGER
        )
    reader = spark.readStream.schema(FEED_LINE_SCHEMA).option(
        "maxFilesPerTrigger", files_per_trigger or DEFAULT_FILES_PER_TRIGGER
    )
    if storage.is_file(spark, landing):
        folder, name = landing.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(landing)


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _epochs(spark: SparkSession, path: str) -> list[int]:
    out = []
    for name in storage.list_names(spark, path):
        if name.startswith("epoch=") and storage.is_complete(spark, f"{path}/{name}"):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _latest(spark: SparkSession, path: str) -> str | None:
    eps = _epochs(spark, path)
    return f"{path}/epoch={eps[-1]}" if eps else None


def _all_epochs(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The rows of all committed epochs, or of those before one."""
    eps = [e for e in _epochs(spark, path) if before is None or e < before]
    return spark.read.parquet(*[f"{path}/epoch={e}" for e in eps]) if eps else None


# --- running category totals ---------------------------------------------------


def run_category_totals(
    spark: SparkSession, landing: str, out: str, denylist: Iterable[str], files_per_trigger: int | None = None
) -> None:
    """Running units per category (the top-selling-categories filters) over
    the valid lines of the stream.  A complete-mode streaming aggregation:
    the totals live in the checkpointed state store, and each micro-batch
    publishes the updated totals as a new epoch."""
    lines = landing_stream(spark, landing, files_per_trigger)
    kept = country_report_rows(valid_feed_rows(parse_feed_lines(lines)), list(denylist))
    totals = kept.groupBy("product_category").agg(F.sum("qty").cast("bigint").alias("quantity"))

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/totals/epoch={epoch}")

    _run(totals.writeStream.outputMode("complete").foreachBatch(publish), f"{out}/_checkpoint")


def read_category_totals(spark: SparkSession, out: str) -> DataFrame:
    path = _latest(spark, f"{out}/totals")
    if path is None:
        return spark.createDataFrame([], "product_category string, quantity bigint")
    return spark.read.parquet(path)


# --- first version of each order -----------------------------------------------

_FIRST_COLUMNS = (*ORDER_COLUMNS, "received_at")
FIRST_VERSION_SCHEMA = StructType([*ORDER_SCHEMA.fields, StructField("received_at", TimestampNTZType(), True)])


def _first_lines(rows: DataFrame) -> DataFrame:
    """Of each order id, the row that arrived first."""
    key = F.struct("received_at", "file_name", "line_no")
    return rows.groupBy("order_id").agg(F.min_by(F.struct(*rows.columns), key).alias("r")).select("r.*")


def run_first_versions(spark: SparkSession, landing: str, out: str, files_per_trigger: int | None = None) -> None:
    """Keep the first-arriving valid line of each order id.

    Each micro-batch appends its own first line of every id; readers take the
    first of those.  Nothing is held in memory between batches, and a file that
    lands late still replaces what arrived after it."""
    lines = landing_stream(spark, landing, files_per_trigger)
    valid = valid_feed_rows(parse_feed_lines(lines)).select(*_FIRST_COLUMNS, "file_name", "line_no")

    def emit(batch: DataFrame, epoch: int) -> None:
        _first_lines(batch).write.mode("overwrite").parquet(f"{out}/rows/epoch={epoch}")

    _run(valid.writeStream.foreachBatch(emit), f"{out}/_checkpoint")


def read_first_versions(spark: SparkSession, out: str) -> DataFrame:
    """One row per order id: the first valid line that arrived for it."""
    rows = _all_epochs(spark, f"{out}/rows")
    if rows is None:
        return spark.createDataFrame([], FIRST_VERSION_SCHEMA)
    return _first_lines(rows).select(*_FIRST_COLUMNS)


# --- hourly windows with a lateness allowance ----------------------------------


def _hourly_totals(spark: SparkSession, out: str, allowance_hours: int, within=None) -> DataFrame:
    """Totals per hour and keys of the appended rows that are not late;
    ``within`` selects rows by their order time."""
    rows = _all_epochs(spark, f"{out}/rows")
    keys, measures = (rows.schema[c].dataType.names for c in ("keys", "measures"))
    if within is not None:
        rows = rows.where(within)
    files = file_watermarks(_all_epochs(spark, f"{out}/files"), allowance_hours)
    kept = join_dimension(rows.where("measures is not null"), files, "file_name", how="inner").where(
        F.col("watermark").isNull() | (F.col("datetime") >= F.col("watermark"))
    )
    return kept.groupBy(hour_start(F.col("datetime")).alias("window_start"), *(F.col(f"keys.{k}").alias(k) for k in keys)).agg(
        *[F.sum(f"measures.{m}").cast("bigint").alias(m) for m in measures]
    )


def run_hourly_totals(
    spark: SparkSession,
    landing: str,
    out: str,
    keys: list[str],
    row_filter,
    measures: dict,
    allowance_hours: int = 24,
    files_per_trigger: int | None = None,
    on_close=None,
) -> None:
    """Totals per (window_start hour, keys) of non-late valid rows that pass
    ``row_filter``; ``measures`` maps output names to per-row values that
    are summed.  Each micro-batch appends its rows' times, keys and values and
    the latest order time of each file; the totals are published when all
    landed files are read.  ``on_close``, if given, is called with (totals,
    epoch) for the windows that a batch closed."""
    lines = landing_stream(spark, landing, files_per_trigger)
    valid = valid_feed_rows(parse_feed_lines(lines)).where(F.col("datetime").isNotNull())
    values = F.struct(*(v.alias(name) for name, v in measures.items()))
    slim = valid.select("file_name", "received_at", "datetime", F.struct(*keys).alias("keys"), F.when(row_filter, values).alias("measures"))

    def emit(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/rows/epoch={epoch}")
        written = spark.read.schema(batch.schema).parquet(f"{out}/rows/epoch={epoch}")
        latest = written.groupBy("file_name").agg(F.min("received_at").alias("received_at"), F.max("datetime").alias("latest"))
        latest.write.mode("overwrite").parquet(f"{out}/files/epoch={epoch}")
        if on_close is not None:
            hours = timedelta(hours=allowance_hours)
            seen = [_all_epochs(spark, f"{out}/files", before=e) for e in (epoch, epoch + 1)]
            times = [None if s is None else s.agg(F.max("latest")).first()[0] for s in seen]
            before, after = (None if t is None else t - hours for t in times)
            end = hour_start(F.col("datetime")) + F.expr("INTERVAL 1 HOUR")
            closed = F.lit(False) if after is None else (F.col("datetime") < ntz_literal(after)) & (end <= ntz_literal(after))
            if before is not None:
                # The first condition alone can be pushed into the scan.
                closed = closed & (F.col("datetime") >= ntz_literal(before - timedelta(hours=1))) & (end > ntz_literal(before))
            on_close(_hourly_totals(spark, out, allowance_hours, closed), epoch)

    _run(slim.writeStream.foreachBatch(emit), f"{out}/_checkpoint")
    epochs = _epochs(spark, f"{out}/files")
    if epochs and not storage.is_complete(spark, target := f"{out}/totals/epoch={epochs[-1]}"):
        _hourly_totals(spark, out, allowance_hours).write.mode("overwrite").parquet(target)


def read_hourly_totals(spark: SparkSession, out: str) -> DataFrame | None:
    path = _latest(spark, f"{out}/totals")
    return spark.read.parquet(path) if path else None


def run_hourly_category_units(spark: SparkSession, landing: str, out: str, allowance_hours: int = 24, files_per_trigger: int | None = None) -> None:
    run_hourly_totals(
        spark, landing, out, ["product_category"], F.col("product_category").isNotNull(),
        {"units": F.col("qty"), "orders": F.lit(1)}, allowance_hours, files_per_trigger,
    )


def read_hourly_category_units(spark: SparkSession, out: str) -> DataFrame:
    t = read_hourly_totals(spark, out)
    if t is None:
        return spark.createDataFrame([], "window_start timestamp_ntz, product_category string, units bigint, orders bigint")
    return t.select("window_start", "product_category", "units", "orders")


def run_hourly_failures(
    spark: SparkSession,
    landing: str,
    out: str,
    allowance_hours: int = 24,
    files_per_trigger: int | None = None,
    min_attempts: int = 10,
    threshold: float = 0.5,
) -> None:
    """Hourly attempts and failures per storefront; each micro-batch also
    appends to ``alerts`` the spiking storefront-hours whose window it
    closed (window end at or before the new watermark, after the old one)."""

    def alert(totals: DataFrame, epoch: int) -> None:
        failure_spikes(totals, min_attempts, threshold).write.mode("overwrite").parquet(f"{out}/alerts/epoch={epoch}")

    run_hourly_totals(
        spark, landing, out, ["website"],
        F.col("website").isNotNull() & F.col("txn_success").isin("Y", "N"),
        {"attempts": F.lit(1), "failures": F.when(F.col("txn_success") == "N", 1).otherwise(0)},
        allowance_hours, files_per_trigger, on_close=alert,
    )


def read_failure_alerts(spark: SparkSession, out: str) -> DataFrame:
    """Alerts emitted so far, one row per spiking storefront-hour, with the
    epoch (micro-batch) that closed its window."""
    path = f"{out}/alerts"
    eps = _epochs(spark, path)
    if not eps:
        return spark.createDataFrame(
            [], "website string, window_start timestamp_ntz, attempts bigint, failures bigint, failure_rate double, epoch int"
        )
    return spark.read.parquet(*[f"{path}/epoch={e}" for e in eps]).withColumn(
        "epoch", F.regexp_extract(F.input_file_name(), r"epoch=(\d+)", 1).cast("int")
    )


def failure_spikes(totals: DataFrame, min_attempts: int = 10, threshold: float = 0.5) -> DataFrame:
    """Storefront-hours whose failure rate reaches the threshold."""
    rated = totals.withColumn("failure_rate", F.col("failures") / F.col("attempts"))
    return rated.where((F.col("attempts") >= min_attempts) & (F.col("failure_rate") >= threshold)).select(
        "website", "window_start", "attempts", "failures", "failure_rate"
    )


def read_failure_spikes(spark: SparkSession, out: str, min_attempts: int = 10, threshold: float = 0.5) -> DataFrame:
    t = read_hourly_totals(spark, out)
    if t is None:
        return spark.createDataFrame([], "website string, window_start timestamp_ntz, attempts bigint, failures bigint, failure_rate double")
    return failure_spikes(t, min_attempts, threshold)


# --- customers' shopping sessions ------------------------------------------------

_SESSION_COLUMNS = ("order_id", "customer_id", "datetime", "qty", "product_price", "txn_success", "received_at", "file_name", "line_no")


def _on_time_orders(rows: DataFrame, files: DataFrame, allowance_hours: int) -> DataFrame:
    """The first line of each order, unless it came late or has no time."""
    marks = file_watermarks(files, allowance_hours)
    return join_dimension(_first_lines(rows), marks, "file_name", how="inner").where(
        F.col("datetime").isNotNull() & (F.col("watermark").isNull() | (F.col("datetime") >= F.col("watermark")))
    ).select(*_SESSION_COLUMNS)


def _payment_sessions(orders: DataFrame, gap_minutes: int) -> DataFrame:
    paid, failed = (F.col("txn_success").eqNullSafe(flag) for flag in ("Y", "N"))
    value = F.coalesce(F.col("qty") * F.col("product_price"), F.lit(0.0))
    measures = {
        "paid_orders": paid.cast("bigint"),
        "failed_orders": failed.cast("bigint"),
        "failed_value": F.when(failed, value).otherwise(0.0),
    }
    return sum_by_session(orders, measures, gap_minutes)


def run_customer_sessions(
    spark: SparkSession, landing: str, out: str, gap_minutes: int = 30, allowance_hours: int = 24, files_per_trigger: int | None = None
) -> None:
    """Each customer's sessions, with the payments that failed in them.

    Every micro-batch publishes the sessions it knows to be open and those that it
    closed: no order that is still on time can prolong these.  Only orders of open
    sessions are carried on to the next batch, in files, so a restart goes on with
    them.  When all landed files are read, the sessions of all orders are published;
    these no longer depend on the order in which files landed."""
    lines = landing_stream(spark, landing, files_per_trigger)
    valid = valid_feed_rows(parse_feed_lines(lines)).select(*_SESSION_COLUMNS)
    gap = timedelta(minutes=gap_minutes)

    def emit(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/rows/epoch={epoch}")
        rows = spark.read.schema(batch.schema).parquet(f"{out}/rows/epoch={epoch}")
        timed = rows.where(F.col("datetime").isNotNull()).groupBy("file_name")
        timed.agg(F.min("received_at").alias("received_at"), F.max("datetime").alias("latest")).write.mode("overwrite").parquet(
            f"{out}/files/epoch={epoch}"
        )
        files = _all_epochs(spark, f"{out}/files", before=epoch + 1)
        recent = _on_time_orders(rows, files, allowance_hours)
        known = _all_epochs(spark, f"{out}/rows", before=epoch)
        if known is not None:
            recent = recent.join(known.select("order_id"), "order_id", "left_anti").select(*_SESSION_COLUMNS)
            before = spark.read.parquet(f"{out}/recent/epoch={epoch - 1}").alias("o")
            still = spark.read.parquet(f"{out}/live/epoch={epoch - 1}").where("not closed").alias("s")
            within = F.expr("o.customer_id = s.customer_id and o.datetime between s.session_start and s.session_end")
            recent = recent.unionByName(before.join(still, within, "left_semi"))
        recent.write.mode("overwrite").parquet(f"{out}/recent/epoch={epoch}")
        latest = files.agg(F.max("latest")).first()[0]
        closed = F.lit(False) if latest is None else F.col("session_end") < ntz_literal(latest - timedelta(hours=allowance_hours) - gap)
        sessions = _payment_sessions(spark.read.schema(recent.schema).parquet(f"{out}/recent/epoch={epoch}"), gap_minutes)
        sessions.withColumn("closed", closed).write.mode("overwrite").parquet(f"{out}/live/epoch={epoch}")

    _run(valid.writeStream.foreachBatch(emit), f"{out}/_checkpoint")
    epochs = _epochs(spark, f"{out}/live")
    if epochs and not storage.is_complete(spark, target := f"{out}/sessions/epoch={epochs[-1]}"):
        orders = _on_time_orders(_all_epochs(spark, f"{out}/rows"), _all_epochs(spark, f"{out}/files"), allowance_hours)
        _payment_sessions(orders, gap_minutes).write.mode("overwrite").parquet(target)


_SESSIONS = (
    "customer_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, orders bigint, "
    "paid_orders bigint, failed_orders bigint, failed_value double"
)


def read_customer_sessions(spark: SparkSession, out: str) -> DataFrame:
    """All sessions of the landed orders, those still open included."""
    path = _latest(spark, f"{out}/sessions")
    return spark.read.schema(_SESSIONS).parquet(path) if path else spark.createDataFrame([], _SESSIONS)


def read_live_sessions(spark: SparkSession, out: str) -> DataFrame:
    """The sessions that were open after the last micro-batch: customers who may still be reached."""
    path = _latest(spark, f"{out}/live")
    return spark.read.parquet(path).where("not closed").drop("closed") if path else spark.createDataFrame([], _SESSIONS)


def read_closed_sessions(spark: SparkSession, out: str) -> DataFrame:
    """The sessions that micro-batches closed so far."""
    sessions = _all_epochs(spark, f"{out}/live")
    return spark.createDataFrame([], _SESSIONS) if sessions is None else sessions.where("closed").drop("closed")
