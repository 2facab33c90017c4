"""Bulk loading of case files: splitting, rejecting, discarding and staging.

The loader reads raw ``;``-delimited lines. Records with an unconvertible
integer field or an over-long field are rejected (file headers among them),
records with every field empty are discarded, and any file with more than 50
rejects loads nothing. The remaining records are the staging table the model
is built from.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrace.functions import is_case_date
from casetrace.operators.records import (
    accepted_records,
    classify_records,
    date_fields_long,
    discarded_lines,
    file_load_summary,
    rejected_lines,
    repeated_lines,
    split_fields,
    stage_case_lines,
    staged_rows,
)
from casetrace.schema import (
    DATE_FIELDS,
    FIELD_NAMES,
    INTEGER_FIELDS,
    MAX_REJECTS_PER_FILE,
    STAGING_FIELDS,
)
from casetrace.session import fresh_folder
from casetrace.sources.case_files import read_case_lines, read_delimited_files
from casetrace.sources.storage import path_exists, remove_created


def case_lines_at(spark: SparkSession, folder: str) -> DataFrame:
    return read_case_lines(spark, f"{folder.rstrip('/')}/case_lines.parquet")


def split_case_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line split into its 23 positional fields, with the piece count."""
    return split_fields(case_lines_at(spark, folder))


def staged_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records the bulk load stages, as a lazy plan (nothing is written)."""
    return stage_case_lines(case_lines_at(spark, folder))


def rejected_case_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines with the first offending column and the reason."""
    return rejected_lines(classify_records(case_lines_at(spark, folder)))


def discarded_case_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines set aside because all 23 fields are empty."""
    return discarded_lines(classify_records(case_lines_at(spark, folder)))


def case_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: lines read, loaded, rejected, discarded and whether it broke the budget."""
    return file_load_summary(classify_records(case_lines_at(spark, folder)))


def reject_reasons_by_column(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records counted per offending column and reason."""
    return (
        rejected_case_lines(spark, folder)
        .groupBy("column_name", "reason")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def count_staged_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the number of staged records."""
    return staged_records(spark, folder).agg(F.count(F.lit(1)).alias("staged"))


def repeated_case_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded record texts that occur more than once, within or across files."""
    return repeated_lines(accepted_records(classify_records(case_lines_at(spark, folder))))


def invalid_case_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Staged date values the model build cannot parse; empty means the build can run."""
    values = date_fields_long(staged_records(spark, folder))
    return values.filter(~is_case_date(F.col("value")))


@dataclass(frozen=True)
class LoadResult:
    """Where a bulk load wrote its outputs."""

    staging: str
    rejected: str
    discarded: str
    summary: str


def write_staging(case_lines: DataFrame, target: str, max_rejects: int = MAX_REJECTS_PER_FILE) -> LoadResult:
    """Bulk-load case lines into ``target``: staging, reject and discard sinks, summary.

    Fails before writing anything if an output already exists, and removes what
    it wrote if it fails later, so a failed load can be repeated. The per-file
    summary is written first; the staging write then joins against
    that small written table instead of re-deriving the budget, and the two
    side sinks share one scan, partitioned by outcome.
    """
    spark = case_lines.sparkSession
    target = target.rstrip("/")
    result = LoadResult(
        staging=f"{target}/staging.parquet",
        rejected=f"{target}/set_aside.parquet/outcome=rejected",
        discarded=f"{target}/set_aside.parquet/outcome=discarded",
        summary=f"{target}/load_summary.parquet",
    )
    if path_exists(spark, result.staging):
        raise FileExistsError(f"staging table already exists: {result.staging}")
    work = f"{target}/classified-{uuid.uuid4().hex[:12]}"
    sinks = (result.summary, result.staging, f"{target}/set_aside.parquet")
    if present := [path for path in sinks if path_exists(spark, path)]:
        raise FileExistsError(f"outputs of an earlier load are in the way: {present}")
    try:
        # Classified once, on shared storage, for the three outputs below. Only lines set aside are needed as text.
        aside = F.col("reject_reason").isNotNull() | F.col("discarded")
        records = classify_records(case_lines).withColumn("line", F.when(aside, F.col("line")))
        records.write.option("compression", "zstd").parquet(work)
        classified = spark.read.parquet(work)
        file_load_summary(classified, max_rejects).write.parquet(result.summary)
        within = spark.read.parquet(result.summary).filter(~F.col("over_budget")).select("file_name")
        good = classified.filter(~aside)
        set_aside = classified.filter(aside).select(
            "file_name",
            "line_no",
            "line",
            F.col("reject_column").alias("column_name"),
            F.col("reject_reason").alias("reason"),
            F.when(F.col("discarded"), F.lit("discarded")).otherwise(F.lit("rejected")).alias("outcome"),
        )
        set_aside.write.partitionBy("outcome").parquet(f"{target}/set_aside.parquet")
        staged = staged_rows(good.join(within, "file_name", "left_semi"))
        staged.write.option("compression", "zstd").parquet(result.staging)
    except BaseException:
        for path in sinks:
            remove_created(spark, path)
        raise
    finally:
        remove_created(spark, work)
    return result


def load_text_case_files(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-load the text files in ``folder`` into a fresh staging folder and return the staged rows."""
    copy = fresh_folder(spark, "lines")
    try:
        result = write_staging(read_delimited_files(spark, folder, copy), fresh_folder(spark, "load"))
    finally:
        remove_created(spark, copy)
    return spark.read.parquet(result.staging)


def load_case_files(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-load the case files into a fresh staging folder and return the staged rows."""
    result = write_staging(case_lines_at(spark, folder), fresh_folder(spark, "load"))
    return spark.read.parquet(result.staging)


# ---------------------------------------------------------------------------
# The same loader rules in DuckDB SQL over the table case_lines.


def _duck_integer_ok(col: str) -> str:
    return (
        f"({col} IS NULL OR (regexp_full_match({col}, '-?[0-9]+(\\.[0-9]+)?') "
        f"AND TRY_CAST(TRY_CAST({col} AS DECIMAL(38,0)) AS BIGINT) IS NOT NULL))"
    )


def _duck_failure(name: str, limit: int) -> str:
    too_long = f"WHEN length({name}) > {limit} THEN 'too_long'"
    if name in INTEGER_FIELDS:
        return f"CASE WHEN NOT {_duck_integer_ok(name)} THEN 'not_integer' {too_long} END"
    return f"CASE {too_long} END"


_FIELDS_SQL = ",\n       ".join(
    f"nullif(p[{i + 1}], '') AS {name}" for i, name in enumerate(FIELD_NAMES)
)
_FAIL_SQL = ",\n       ".join(f"{_duck_failure(n, lim)} AS fail_{n}" for n, lim in STAGING_FIELDS)
_COLUMN_SQL = " ".join(f"WHEN fail_{n} IS NOT NULL THEN '{n}'" for n in FIELD_NAMES)
_REASON_SQL = ", ".join(f"fail_{n}" for n in FIELD_NAMES)
_ALL_NULL_SQL = " AND ".join(f"{n} IS NULL" for n in FIELD_NAMES)

CLASSIFIED_RECORDS_SQL = f"""
SELECT *, reject_reason IS NULL AND ({_ALL_NULL_SQL}) AS discarded
FROM (
  SELECT *, CASE {_COLUMN_SQL} END AS reject_column, coalesce({_REASON_SQL}) AS reject_reason
  FROM (
    SELECT *, {_FAIL_SQL}
    FROM (
      SELECT file_name, line_no, line, len(p) AS field_count, {_FIELDS_SQL}
      FROM (
        SELECT file_name, line_no, line,
               string_split(regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{{FEFF}}', ''), ';') AS p
        FROM case_lines
      )
    )
  )
)
"""

SPLIT_CASE_FIELDS_SQL = f"""
SELECT file_name, line_no, CAST(field_count AS BIGINT) AS field_count,
       [{", ".join(FIELD_NAMES)}] AS fields
FROM ({CLASSIFIED_RECORDS_SQL})
"""

REJECTED_CASE_LINES_SQL = f"""
SELECT file_name, line_no, line, reject_column AS column_name, reject_reason AS reason
FROM ({CLASSIFIED_RECORDS_SQL}) WHERE reject_reason IS NOT NULL
"""

DISCARDED_CASE_LINES_SQL = f"""
SELECT file_name, line_no, line FROM ({CLASSIFIED_RECORDS_SQL}) WHERE discarded
"""

CASE_LOAD_SUMMARY_SQL = f"""
SELECT file_name, lines_read,
       CASE WHEN rejected > {MAX_REJECTS_PER_FILE} THEN 0 ELSE lines_read - rejected - discarded END AS loaded,
       rejected, discarded, rejected > {MAX_REJECTS_PER_FILE} AS over_budget
FROM (
  SELECT file_name, count(*) AS lines_read,
         count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected,
         count(*) FILTER (WHERE discarded) AS discarded
  FROM ({CLASSIFIED_RECORDS_SQL}) GROUP BY file_name
)
"""

REJECT_REASONS_BY_COLUMN_SQL = f"""
SELECT column_name, reason, count(*) AS records FROM ({REJECTED_CASE_LINES_SQL})
GROUP BY column_name, reason
"""

_ACCEPTED_SQL = f"""
SELECT * FROM ({CLASSIFIED_RECORDS_SQL}) c
WHERE reject_reason IS NULL AND NOT discarded
  AND file_name IN (
    SELECT file_name FROM ({CLASSIFIED_RECORDS_SQL})
    GROUP BY file_name
    HAVING count(*) FILTER (WHERE reject_reason IS NOT NULL) <= {MAX_REJECTS_PER_FILE}
  )
"""

_STAGED_COLUMNS_SQL = ", ".join(
    f"TRY_CAST(TRY_CAST({n} AS DECIMAL(38,0)) AS BIGINT) AS {n}" if n in INTEGER_FIELDS else n
    for n in FIELD_NAMES
)

STAGED_RECORDS_SQL = f"""
SELECT file_name, line_no, {_STAGED_COLUMNS_SQL} FROM ({_ACCEPTED_SQL})
"""

COUNT_STAGED_RECORDS_SQL = f"SELECT count(*) AS staged FROM ({STAGED_RECORDS_SQL})"

REPEATED_CASE_LINES_SQL = f"""
SELECT line, count(*) AS copies, count(DISTINCT file_name) AS files, min(file_name) AS first_file
FROM (
  SELECT file_name, regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{{FEFF}}', '') AS line
  FROM ({_ACCEPTED_SQL})
)
GROUP BY line HAVING count(*) > 1
"""

_DATE_UNION_SQL = "\n  UNION ALL ".join(
    f"SELECT file_name, line_no, '{n}' AS column_name, {n} AS value FROM staged" for n in DATE_FIELDS
)

INVALID_CASE_DATES_SQL = f"""
WITH staged AS ({STAGED_RECORDS_SQL})
SELECT * FROM ({_DATE_UNION_SQL}) d
WHERE value IS NOT NULL AND NOT (
  regexp_full_match(value, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}( [0-9]{{1,2}}:[0-9]{{2}})?')
  AND try_strptime(value, ['%d/%m/%Y %H:%M', '%d/%m/%Y']) IS NOT NULL
)
"""

# DuckDB expression turning staged date text into a timestamp, as the model build does.
def duck_case_date(col: str) -> str:
    return f"CAST(try_strptime({col}, ['%d/%m/%Y %H:%M', '%d/%m/%Y']) AS TIMESTAMP)"
