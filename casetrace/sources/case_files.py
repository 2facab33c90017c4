"""Case-file sources.

Case files reach the jobs as one row per text line: ``(file_name, line_no,
line)``. They come either as a Parquet table in that shape or as raw
``;``-delimited text files, which :func:`read_delimited_files` turns into the
same shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetrace.schema import CASE_LINES_SCHEMA
from casetrace.session import fresh_folder

# Splits whose line offsets are sent to every task: a path and two numbers each, so about 200 MB at most.
MOST_SPLITS_SENT = 1_000_000


def read_case_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of case lines (file_name, line_no, line)."""
    return spark.read.schema(CASE_LINES_SCHEMA).parquet(path)


def read_delimited_files(spark: SparkSession, path: str, copy: str | None = None) -> DataFrame:
    """Read raw case files as case lines, numbering lines from 1 within each file.

    Large files are read in several splits. A line's number is its place in its
    split plus the lines in the file's earlier splits, so it does not depend on
    how the files are divided. Only a line feed ends a line; a carriage return
    stays on it, for the loader to remove. A byte-order mark that opens a file
    is dropped.

    The lines are first written to ``copy``, a new folder (by default under the
    shared folder), since splits may fall differently when files are read again.
    The result reads them from there. No line is shuffled: only one row for each
    split travels.
    """
    copy = copy or fresh_folder(spark, "lines")
    split = ["path", "start"]
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"),
        # the name comes percent-encoded, but with its plus signs as they are
        F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))).alias("file_name"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("id"),
        F.col("value").alias("line"),
    )
    raw.write.option("compression", "zstd").parquet(f"{copy}/lines")
    lines = spark.read.schema(raw.schema).parquet(f"{copy}/lines")
    # The ids of a split's lines follow each other.
    sizes = lines.groupBy(*split).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("lines").over(earlier), F.lit(0))
    shifts = sizes.select(*split, (before + 1 - F.col("first")).alias("shift"))
    shifts.write.parquet(f"{copy}/splits")
    shifts = spark.read.schema(shifts.schema).parquet(f"{copy}/splits")
    if shifts.count() <= MOST_SPLITS_SENT:
        shifts = F.broadcast(shifts)
    return lines.join(shifts, split).select("file_name", (F.col("id") + F.col("shift")).alias("line_no"), "line")


def file_name_date(file_name: str = "file_name") -> Column:
    """The 8-digit date in a case file name (``casos_YYYYMMDD_...``)."""
    return F.regexp_extract(F.col(file_name), r"casos_([0-9]{8})", 1)
