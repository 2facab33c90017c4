"""Model audits: row counts, key checks, reference checks and snapshot clean-up."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrace.operators import audits as A
from casetrace.schema import FOREIGN_KEYS, MODEL_TABLES, key_of
from casetrace.session import fresh_folder
from casetrace.sources.model import Model, read_model, table_path, write_table


def count_model_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Named entity rows and all link rows per model table."""
    return A.count_model_rows(read_model(spark, folder))


def duplicate_model_keys(spark: SparkSession, folder: str) -> DataFrame:
    """NULL keys and keys held by more than one row, per model table."""
    return A.duplicate_model_keys(read_model(spark, folder))


def orphan_model_links(spark: SparkSession, folder: str) -> DataFrame:
    """Link references whose key is missing from the parent table."""
    return A.orphan_model_links(read_model(spark, folder))


def validate_case_model(spark: SparkSession, folder: str) -> DataFrame:
    """Write one violation count per key and reference check (17 rows) and return the report."""
    return enforce_valid_model(read_model(spark, folder), fresh_folder(spark, "validation"), fail=False)


def enforce_valid_model(model: Model, report_path: str, fail: bool = True) -> DataFrame:
    """Write the validation report to ``report_path``; with ``fail``, any check above zero then fails."""
    report = A.validate_case_model(model)
    report.write.mode("errorifexists").parquet(report_path)
    written = report.sparkSession.read.parquet(report_path)
    failing = written.filter(F.col("violations") > 0).orderBy("check_name").collect()
    if failing and fail:
        detail = ", ".join(f"{r.check_name}={r.violations}" for r in failing)
        raise A.ModelValidationError(f"model checks failed: {detail} (report at {report_path})")
    return written


def write_clean_snapshot(model: Model, target: str) -> DataFrame:
    """Deduplicate every table and quarantine rows with NULL keys or missing references.

    Writes ``<target>/<table>.parquet`` (clean rows) and
    ``<target>/quarantine/<table>.parquet`` (rows with the failed check), then
    returns one summary row per table read back from the written data.
    """
    spark = model.victims.sparkSession
    summaries = []
    for name, flagged in A.flag_snapshot_rows(model).items():
        frozen = flagged.checkpoint(eager=True)
        columns = [c for c in frozen.columns if c != "failed_check"]
        write_table(frozen.filter(F.col("failed_check").isNull()).select(*columns), target, name)
        frozen.filter(F.col("failed_check").isNotNull()).write.mode("errorifexists").parquet(
            table_path(f"{target}/quarantine", name)
        )
        summaries.append(A.snapshot_summary(model.table(name), frozen, name))
    summary_path = f"{target}/_summary.parquet"
    reduce(lambda a, b: a.unionByName(b), summaries).write.mode("errorifexists").parquet(summary_path)
    return spark.read.parquet(summary_path)


def clean_model_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the exported model in ``folder`` into a fresh folder; returns the per-table summary."""
    return write_clean_snapshot(read_model(spark, folder), fresh_folder(spark, "clean"))


# ---------------------------------------------------------------------------
# The audits in DuckDB SQL over the model tables.

_ENTITY_NAMES = {
    "victims": "first_name",
    "associates": "first_name",
    "hospitals": "hospital_name",
    "locations": "location_address",
    "treatments": "treatment_name",
}

COUNT_MODEL_ROWS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count({_ENTITY_NAMES.get(t, '*')}) AS row_count FROM {t}"
    for t in MODEL_TABLES
)

DUPLICATE_MODEL_KEYS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, {key_of(t)} AS key_value, count(*) AS copies FROM {t} "
    f"GROUP BY {key_of(t)} HAVING {key_of(t)} IS NULL OR count(*) > 1"
    for t in MODEL_TABLES
)

ORPHAN_MODEL_LINKS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS link_table, '{col}' AS column_name, {col} AS key_value, count(*) AS row_count "
    f"FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {key_of(p)} FROM {p} WHERE {key_of(p)} IS NOT NULL) "
    f"GROUP BY {col}"
    for c, col, p in FOREIGN_KEYS
)

VALIDATE_CASE_MODEL_SQL = "\nUNION ALL ".join(
    [
        f"SELECT 'pk:{t}' AS check_name, CAST(count(*) AS BIGINT) AS violations FROM {t} "
        f"WHERE {key_of(t)} IS NULL OR {key_of(t)} IN "
        f"(SELECT {key_of(t)} FROM {t} GROUP BY {key_of(t)} HAVING count(*) > 1)"
        for t in MODEL_TABLES
    ]
    + [
        f"SELECT 'fk:{c}.{col}' AS check_name, CAST(count(*) AS BIGINT) AS violations FROM {c} "
        f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {key_of(p)} FROM {p} WHERE {key_of(p)} IS NOT NULL)"
        for c, col, p in FOREIGN_KEYS
    ]
)


def _clean_sql(table: str) -> str:
    key = key_of(table)
    checks = [f"{key} IS NULL"]
    for c, col, p in FOREIGN_KEYS:
        if c == table:
            checks.append(
                f"({col} IS NOT NULL AND {col} NOT IN (SELECT {key_of(p)} FROM {p} WHERE {key_of(p)} IS NOT NULL))"
            )
    bad = " OR ".join(checks)
    return (
        f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_in, "
        f"(SELECT count(*) FROM {table}) - count(*) AS copies_removed, "
        f"count(*) FILTER (WHERE {bad}) AS quarantined, "
        f"count(*) FILTER (WHERE NOT ({bad})) AS rows_kept "
        f"FROM (SELECT DISTINCT * FROM {table})"
    )


CLEAN_MODEL_SNAPSHOT_SQL = "\nUNION ALL ".join(_clean_sql(t) for t in MODEL_TABLES)
