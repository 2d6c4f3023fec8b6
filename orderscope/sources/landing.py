"""Raw order files in a landing folder, as feed lines.

Each landed file becomes its lines with 1-based line numbers, the file's
path as ``file_name`` and its modification time (as UTC wall-clock) as
``received_at`` - the same shape as the feed lines table, so
``sources.feed`` parses either.  Files are read whole (one task per file),
which keeps line numbers exact; landing files are bounded in size by the
process that writes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_EPOCH = "1970-01-01 00:00:00"


def lines_of_files(raw: DataFrame) -> DataFrame:
    """Feed lines of whole-file text rows (``value``) read from files; works
    on batch and streaming DataFrames alike."""
    files = raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.timestamp_add(
            "MICROSECOND", F.unix_micros(F.col("_metadata.file_modification_time")), F.lit(_EPOCH).cast("timestamp_ntz")
        ).alias("received_at"),
        F.split(F.col("value"), "\n", -1).alias("_lines"),
    )
    pieces = files.select("file_name", "received_at", F.size("_lines").alias("_n"), F.posexplode("_lines").alias("_i", "line"))
    last_empty = (F.col("_i") == F.col("_n") - 1) & (F.col("line") == "")
    return pieces.where(~last_empty).select(
        "file_name", (F.col("_i") + 1).cast("bigint").alias("line_no"), "line", "received_at"
    )


def read_landed_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """(file_name, line_no, line, received_at) for every line of every file
    matching ``pattern`` under ``folder``.  Lines are split at line feeds;
    a carriage return before it stays in the line (the parser drops one);
    the empty piece after a final line feed is not a line."""
    return lines_of_files(spark.read.option("pathGlobFilter", pattern).text(folder, wholetext=True))


def landed_files_stream(spark: SparkSession, folder: str, pattern: str = "*.csv", files_per_trigger: int = 1000) -> DataFrame:
    """The same lines as a stream: new files are picked up as they land."""
    raw = (
        spark.readStream.option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", files_per_trigger)
        .text(folder, wholetext=True)
    )
    return lines_of_files(raw)
