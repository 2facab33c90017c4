"""Model lifecycle: incremental appends, restarts after a stop, and report delivery."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrace.operators.incremental import merge_models, new_model_rows
from casetrace.plans import reports as report_jobs
from casetrace.plans.loading import case_lines_at, write_staging
from casetrace.plans import model_build
from casetrace.plans.model_build import model_row_counts, write_case_model
from casetrace.plans.quality import enforce_valid_model, write_clean_snapshot
from casetrace.schema import ENTITY_TABLES, FOREIGN_KEYS, LINK_TABLES, MODEL_SCHEMAS, MODEL_TABLES, key_of
from casetrace.session import fresh_folder
from casetrace.sources.case_files import file_name_date
from casetrace.sources.model import (
    Model,
    WrittenModel,
    model_parts,
    new_part,
    read_model,
    read_table,
    table_path,
    write_table,
)
from casetrace.sources.storage import COMPLETE_MARKER, mark_complete, path_exists, remove_created

# Reports that can be delivered by name; each takes (spark, model folder).
REPORTS = {
    "deaths_by_hospital": report_jobs.deaths_by_hospital,
    "effective_treatments": report_jobs.effective_treatments,
    "deceased_with_many_associates": report_jobs.deceased_with_many_associates,
    "victims_by_contact_type": report_jobs.victims_by_contact_type,
    "top_treatment_recipients": report_jobs.top_treatment_recipients,
    "deaths_by_location_and_treatment": report_jobs.deaths_by_location_and_treatment,
    "victims_with_n_applications": report_jobs.victims_with_n_applications,
    "isolated_inpatients": report_jobs.isolated_inpatients,
    "treatment_extremes": report_jobs.treatment_extremes,
    "suspicion_months": report_jobs.suspicion_months,
    "treatment_extremes_by_name": report_jobs.treatment_extremes_by_name,
    "hospital_share": report_jobs.hospital_share,
    "top_contact_type_by_hospital": report_jobs.top_contact_type_by_hospital,
}


def append_case_records(
    spark: SparkSession,
    new_staged: DataFrame,
    old_staged: DataFrame,
    model_folder: str,
    written: WrittenModel | None = None,
) -> DataFrame:
    """Merge newly staged records into the model at ``model_folder``.

    The new rows of all tables go to a folder of their own and become visible
    together, once the last is written. If a run stops before that, the model is
    unchanged and the append can simply be run again. If this run built the model,
    ``written`` is its record, so that the new rows can be dropped with it.
    Returns (table_name, existing, added) per table.
    """
    parts = model_parts(spark, model_folder)
    model = {name: read_table(spark, model_folder, name, parts) for name in MODEL_TABLES}
    part = new_part(parts[0], "append")
    try:
        added = new_model_rows(new_staged, old_staged, model)
        counts = []
        for name in MODEL_TABLES:
            added[name].write.mode("errorifexists").parquet(table_path(part, name))
            counts.append((name, model[name].count(), spark.read.parquet(table_path(part, name)).count()))
        if written:
            written.paths += [*(table_path(part, name) for name in MODEL_TABLES), part]
        mark_complete(spark, part)
    except BaseException:
        remove_created(spark, part)
        raise
    return spark.createDataFrame(counts, "table_name string, existing bigint, added bigint")


def append_case_files_to_model(spark: SparkSession, folder: str, cutoff: str = "20210101") -> DataFrame:
    """Build the model from files dated before ``cutoff``, then append the later files.

    Only the new files are loaded and validated for the append; existing keys
    never change.
    """
    lines = case_lines_at(spark, folder)
    dated = file_name_date("file_name")
    work = fresh_folder(spark, "model")
    old_load = write_staging(lines.filter(dated < F.lit(cutoff)), f"{work}/load_old")
    old_staged = spark.read.parquet(old_load.staging)
    write_case_model(old_staged, f"{work}/model")
    new_load = write_staging(lines.filter(~(dated < F.lit(cutoff))), f"{work}/load_new")
    new_staged = spark.read.parquet(new_load.staging)
    return append_case_records(spark, new_staged, old_staged, f"{work}/model")


def write_merged_model(held: Model, other: Model, target: str) -> DataFrame:
    """Merge two models into ``target``, which holds none yet; keys of ``held`` stay as they are.

    The merged model is checked like a new one before it is marked complete. If anything fails, what was
    written is removed. Returns table_name, snapshot_rows (those of ``held``), new_rows (those of
    ``other``), shared_rows and merged_rows, each counting different rows.
    """
    spark = held.victims.sparkSession
    present = [t for t in MODEL_TABLES if path_exists(spark, table_path(target, t))]
    if present:
        raise model_build.ModelExistsError(f"model tables already exist in {target}: {present}")
    written = WrittenModel(target)
    try:
        merged, counts = merge_models(held, other)
        for name in MODEL_TABLES:
            written.note(table_path(target, name))
            write_table(merged[name], target, name)
        enforce_valid_model(read_model(spark, target), written.note(f"{target}/_validation.parquet"))
        mark_complete(spark, target)
    except BaseException:
        for path in written.paths:
            remove_created(spark, path)
        raise
    return counts


def merge_case_models(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the cleaned model in ``folder`` with the one built from its case files, without duplicates."""
    work = fresh_folder(spark, "merge")
    write_clean_snapshot(read_model(spark, folder), f"{work}/snapshot")
    load = write_staging(case_lines_at(spark, folder), f"{work}/load")
    write_case_model(spark.read.parquet(load.staging), f"{work}/new")
    return write_merged_model(read_model(spark, f"{work}/snapshot"), read_model(spark, f"{work}/new"), f"{work}/model")


def rebuild_case_model(staged: DataFrame, target: str) -> DataFrame:
    """Bring ``target`` to a complete model after an interrupted build.

    If the target already holds a complete model, nothing changes. Otherwise the
    whole model is built in a folder inside the target, which readers use from
    the moment it is complete. Tables that the interrupted build left are no
    longer read. Returns (table_name, row_count).
    """
    spark = staged.sparkSession
    if not path_exists(spark, f"{model_parts(spark, target)[0]}/{COMPLETE_MARKER}"):
        write_case_model(staged, new_part(target, "build"))
    return model_row_counts(read_model(spark, target))


def drop_model(spark: SparkSession, written: WrittenModel) -> DataFrame:
    """Remove what this run wrote of a model, complete or partial; nothing else in its folder.

    Readers stop seeing the model first, then the link tables go, and then the entity tables that they
    refer to. If the removal stops midway, it can be repeated. Missing tables are no error. Afterwards
    the folder can take a new model. Returns (table_name, rows_removed) for all nine tables, with 0 for
    those that were missing.
    """
    rows = dict.fromkeys(MODEL_TABLES, 0)
    tables = {name: [p for p in written.paths if p.endswith(f"/{name}.parquet")] for name in LINK_TABLES + ENTITY_TABLES}
    others = [p for p in written.paths if not any(p in paths for paths in tables.values())]
    for path in (p for p in others if p.endswith(COMPLETE_MARKER)):
        remove_created(spark, path)
    for name, paths in tables.items():
        for path in filter(partial(path_exists, spark), paths):
            rows[name] += spark.read.schema(MODEL_SCHEMAS[name]).parquet(path).count()
            remove_created(spark, path)
    for path in others:
        remove_created(spark, path)
    written.paths.clear()
    return spark.createDataFrame(list(rows.items()), "table_name string, rows_removed bigint")


def drop_staging(spark: SparkSession, load) -> None:
    """Remove the staging table a load wrote in this run, leaving the model; fails if it is gone."""
    if not path_exists(spark, load.staging):
        raise FileNotFoundError(f"staging table not found: {load.staging}")
    remove_created(spark, load.staging)


def export_report(report: DataFrame, path: str) -> DataFrame:
    """Write report rows as JSON lines keeping NULL fields; return the rows read back."""
    report.write.mode("errorifexists").option("ignoreNullFields", "false").option(
        "encoding", "UTF-8"
    ).json(path)
    return report.sparkSession.read.schema(report.schema).json(path)


def export_report_json(spark: SparkSession, folder: str, report: str = "deaths_by_hospital") -> DataFrame:
    """Deliver one named report over the model in ``folder`` as JSON files."""
    return export_report(REPORTS[report](spark, folder), fresh_folder(spark, f"report-{report}"))


def case_files_to_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The whole flow: load case files, build the model, drop staging, export every report.

    Returns one row per report: its name, the rows delivered and where.
    """
    work = fresh_folder(spark, "flow")
    load = write_staging(case_lines_at(spark, folder), f"{work}/load")
    model_folder = f"{work}/model"
    write_case_model(spark.read.parquet(load.staging), model_folder)
    drop_staging(spark, load)
    delivered = []
    for name, job in REPORTS.items():
        path = f"{work}/reports/{name}"
        rows = export_report(job(spark, model_folder), path).count()
        delivered.append((name, rows, path))
    return spark.createDataFrame(delivered, "report string, rows bigint, path string")


# --- the merge as SQL (DuckDB): rows compared by their own attributes and those they refer to --


def _values_sql(prefix: str, table: str) -> str:
    links = [(column, parent) for child, column, parent in FOREIGN_KEYS if child == table]
    references = {column for column, _ in links}
    values = [f"t.{c}" for c in MODEL_SCHEMAS[table].fieldNames()[1:] if c not in references]
    joins, kept = "", f"t.{key_of(table)} IS NOT NULL"
    for column, parent in links:
        key = key_of(parent)
        values += [f"{parent}.{key} IS NULL", *(f"{parent}.{c}" for c in MODEL_SCHEMAS[parent].fieldNames()[1:])]
        joins += f" LEFT JOIN {prefix}{parent} {parent} ON {parent}.{key} = t.{column}"
        kept += f" AND (t.{column} IS NULL OR {parent}.{key} IS NOT NULL)"
    return f"SELECT DISTINCT {', '.join(values)} FROM {prefix}{table} t{joins} WHERE {kept}"


def _merge_sql(table: str) -> str:
    old, new = _values_sql("", table), _values_sql("new_", table)
    return (
        f"SELECT '{table}' AS table_name, (SELECT count(*) FROM ({old})) AS snapshot_rows, "
        f"(SELECT count(*) FROM ({new})) AS new_rows, (SELECT count(*) FROM ({old} INTERSECT {new})) AS shared_rows, "
        f"(SELECT count(*) FROM ({old} UNION {new})) AS merged_rows"
    )


MERGE_CASE_MODELS_SQL = (
    "WITH "
    + ", ".join(f"new_{t} AS MATERIALIZED ({getattr(model_build, f'BUILD_{t.upper()}_SQL')})" for t in MODEL_TABLES)
    + " UNION ALL ".join(_merge_sql(t) for t in MODEL_TABLES)
)
