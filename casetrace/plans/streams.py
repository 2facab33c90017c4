"""Streaming jobs over table files in a folder, each run until all input is processed.

``<folder>/<table>.parquet`` is read as a file stream (a single file or a
folder of files that keeps receiving new ones). Offsets are checkpointed in
a fresh folder under the session's checkpoint directory; rerunning a job with
the same ``checkpoint`` and ``sink`` continues where it stopped.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from casetrace.schema import CASE_LINES_SCHEMA, MODEL_SCHEMAS, MODEL_TABLES, STAGING_SCHEMA
from casetrace.session import fresh_folder
from casetrace.sources.model import read_table, table_path
from casetrace.streaming import counts as C
from casetrace.streaming import warnings as W
from casetrace.streaming.case_files import load_batch_writer, model_batch_writer
from casetrace.streaming.engine import file_stream, read_partials, run_to_completion


def _source(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def _run(spark: SparkSession, source: str, schema: StructType, outputs, sink: str | None, checkpoint: str | None):
    return _run_stream(file_stream(spark, source, schema), outputs, sink, checkpoint)


def _run_stream(stream: DataFrame, outputs, sink: str | None, checkpoint: str | None) -> str:
    work = fresh_folder(stream.sparkSession, "stream")
    sink = sink or f"{work}/sink"
    run_to_completion(stream, outputs, sink, checkpoint or f"{work}/checkpoint")
    return sink


def stream_contact_type_counts(
    spark: SparkSession, folder: str, sink: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Contact rows and distinct victims per contact type, maintained as contacts stream in."""
    sink = _run(spark, _source(folder, "contacts"), MODEL_SCHEMAS["contacts"], C.contact_type_partials, sink, checkpoint)
    return C.contact_type_result(read_partials(spark, sink, "by_type", C.CONTACT_TYPE_PARTIAL))


def stream_daily_contacts(
    spark: SparkSession, folder: str, sink: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Contacts and distinct victims per day of contact start, late rows included."""
    sink = _run(spark, _source(folder, "contacts"), MODEL_SCHEMAS["contacts"], C.daily_contact_partials, sink, checkpoint)
    return C.daily_contact_result(read_partials(spark, sink, "by_day", C.DAILY_CONTACT_PARTIAL))


def stream_admissions_per_hospital(
    spark: SparkSession, folder: str, sink: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Admissions and distinct victims per hospital as admissions stream in."""
    outputs = C.hospital_admission_partials(read_table(spark, folder, "hospitals"))
    sink = _run(spark, _source(folder, "admissions"), MODEL_SCHEMAS["admissions"], outputs, sink, checkpoint)
    return C.hospital_admission_result(read_partials(spark, sink, "by_hospital", C.HOSPITAL_ADMISSION_PARTIAL))


def stream_deaths_by_hospital(
    spark: SparkSession, folder: str, sink: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """The deaths-per-hospital report, kept current as admissions stream in."""
    outputs = C.hospital_death_partials(read_table(spark, folder, "victims"), read_table(spark, folder, "hospitals"))
    sink = _run(spark, _source(folder, "admissions"), MODEL_SCHEMAS["admissions"], outputs, sink, checkpoint)
    return C.hospital_death_result(read_partials(spark, sink, "deaths", C.HOSPITAL_DEATH_PARTIAL))


def stream_case_load_summary(
    spark: SparkSession, folder: str, sink: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """The per-file load reconciliation, kept current as case lines stream in."""
    sink = _run(spark, _source(folder, "case_lines"), CASE_LINES_SCHEMA, C.load_summary_partials, sink, checkpoint)
    return C.load_summary_result(read_partials(spark, sink, "per_file", C.LOAD_SUMMARY_PARTIAL))


def _run_writer(stream: DataFrame, writer, sink: str | None, checkpoint: str | None) -> str:
    work = fresh_folder(stream.sparkSession, "stream")
    sink = sink or f"{work}/sink"
    checkpoint = checkpoint or f"{work}/checkpoint"
    query = (
        stream.writeStream.foreachBatch(writer(sink))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    return sink


def _case_lines(spark: SparkSession, folder: str) -> DataFrame:
    return file_stream(spark, _source(folder, "case_lines"), CASE_LINES_SCHEMA)


def _read_parts(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    with_batch = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
    return read_partials(spark, path, "", with_batch).drop("batch_id")


def stream_case_files(
    spark: SparkSession, folder: str, sink: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Load case files continuously; returns the staging rows accumulated so far."""
    sink = _run_writer(_case_lines(spark, folder), load_batch_writer, sink, checkpoint)
    return _read_parts(spark, f"{sink}/staging", STAGING_SCHEMA)


def stream_model_tables(spark: SparkSession, sink: str) -> dict[str, DataFrame]:
    """The nine model tables a streaming model build keeps under ``sink``."""
    return {
        name: _read_parts(spark, table_path(f"{sink}/model", name), MODEL_SCHEMAS[name])
        for name in MODEL_TABLES
    }


def stream_case_model(
    spark: SparkSession, folder: str, sink: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Keep the nine model tables current as case files stream in; returns their row counts."""
    sink = _run_writer(_case_lines(spark, folder), model_batch_writer, sink, checkpoint)
    tables = stream_model_tables(spark, sink)
    rows = [(name, tables[name].count()) for name in MODEL_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def stream_associates_to_notify(
    spark: SparkSession,
    folder: str,
    sink: str | None = None,
    checkpoint: str | None = None,
    days_before: int = 2,
    days_after: int = 14,
) -> DataFrame:
    """Associates who met a victim around the time the victim fell ill, each warned once of each victim."""
    victims, contacts = (file_stream(spark, _source(folder, t), MODEL_SCHEMAS[t]) for t in ("victims", "contacts"))
    meetings = W.meetings_to_warn_of(victims, contacts, days_before, days_after)
    sink = _run_stream(meetings, W.named_warnings(read_table(spark, folder, "associates")), sink, checkpoint)
    return read_partials(spark, sink, "warnings", W.WARNING).drop("batch_id")


def stream_gathering_alarms(
    spark: SparkSession, folder: str, sink: str | None = None, checkpoint: str | None = None, at_least: int = 10
) -> DataFrame:
    """Periods in which ``at_least`` victims were at one location at the same time, as visits stream in."""
    columns = ["location_id", "victim_id", "arrived_at", "departed_at"]
    visits, crowds = (
        file_stream(spark, _source(folder, t), MODEL_SCHEMAS["visits"]).select(columns) for t in ("visits", "crowd_visits")
    )
    writer = partial(W.gathering_writer, at_least=at_least)
    return W.gatherings_so_far(spark, _run_writer(visits.union(crowds), writer, sink, checkpoint))


# --- the same results as SQL (DuckDB), over all rows at once ----------------------------------

STREAM_ASSOCIATES_TO_NOTIFY_SQL = """
SELECT DISTINCT c.victim_id, c.associate_id, a.first_name, a.last_name
FROM contacts c JOIN victims v ON v.victim_id = c.victim_id
  AND c.started_at BETWEEN v.first_suspected_at - INTERVAL 2 DAY AND v.first_suspected_at + INTERVAL 14 DAY
LEFT JOIN associates a ON a.associate_id = c.associate_id
WHERE c.associate_id IS NOT NULL
"""

STREAM_GATHERING_ALARMS_SQL = """
WITH stays AS (
  SELECT DISTINCT location_id, victim_id, arrived_at, departed_at
  FROM (SELECT location_id, victim_id, arrived_at, departed_at FROM visits
        UNION ALL SELECT location_id, victim_id, arrived_at, departed_at FROM crowd_visits)
  WHERE location_id IS NOT NULL AND victim_id IS NOT NULL AND departed_at >= arrived_at
), moments AS (
  SELECT location_id, moment, lead(moment) OVER (PARTITION BY location_id ORDER BY moment) AS next_moment
  FROM (SELECT location_id, arrived_at AS moment FROM stays UNION SELECT location_id, departed_at FROM stays)
), crowds AS (
  SELECT location_id, moment, count(DISTINCT victim_id) AS present,
         count(DISTINCT victim_id) FILTER (WHERE departed_at >= next_moment) AS stayed
  FROM moments JOIN stays USING (location_id) WHERE moment BETWEEN arrived_at AND departed_at GROUP BY ALL
), marked AS (
  SELECT *, coalesce(lag(stayed) OVER (PARTITION BY location_id ORDER BY moment), 0) < 10 AS begins
  FROM (SELECT m.location_id, m.moment, coalesce(present, 0) AS present, coalesce(stayed, 0) AS stayed
        FROM moments m LEFT JOIN crowds USING (location_id, moment))
), numbered AS (
  SELECT *, count(*) FILTER (WHERE begins AND present >= 10) OVER (PARTITION BY location_id ORDER BY moment) AS gathering
  FROM marked
)
SELECT location_id, min(moment) AS started_at, max(moment) AS ended_at, max(present) AS peak_victims
FROM numbered WHERE present >= 10 GROUP BY location_id, gathering
"""
