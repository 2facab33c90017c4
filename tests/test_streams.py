"""Streams give the batch answer however rows are split into files, and survive restarts."""

from pyspark.sql import functions as F

from casetrace.plans import loading, profiles, reports, streams
from casetrace.schema import MODEL_TABLES
from casetrace.sources.model import read_table
from tests.helpers import data_dir, norm_rows


def _same(a, b):
    return norm_rows([tuple(r) for r in a.collect()]) == norm_rows([tuple(r) for r in b.collect()])


def _arrive(written, incoming, name):
    """Move the single Parquet file of a written folder into the watched folder."""
    (part,) = [p for p in written.iterdir() if p.suffix == ".parquet"]
    part.rename(incoming / f"{name}.parquet")


def _split_table(df, folder, parts):
    """Write ``df`` as ``parts`` separate files that arrive one by one."""
    with_part = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        with_part.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i}")


def test_contact_counts_survive_restart(spark, tmp_path):
    contacts = read_table(spark, data_dir("odd"), "contacts")
    staging = tmp_path / "arrivals"
    _split_table(contacts, str(tmp_path / "parts"), 4)
    incoming = staging / "contacts.parquet"
    incoming.mkdir(parents=True)
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    # First run sees two files; the restart with the same checkpoint sees all four.
    for i in range(2):
        _arrive(tmp_path / "parts" / f"part{i}", incoming, f"part{i}")
    streams.stream_contact_type_counts(spark, str(staging), sink, checkpoint).collect()
    for i in range(2, 4):
        _arrive(tmp_path / "parts" / f"part{i}", incoming, f"part{i}")
    got = streams.stream_contact_type_counts(spark, str(staging), sink, checkpoint)
    assert _same(got, profiles.contact_type_counts(spark, data_dir("odd")))
    again = streams.stream_contact_type_counts(spark, str(staging), sink, checkpoint)
    assert _same(again, got)


def test_stream_reports_equal_batch(spark):
    folder = data_dir("odd")
    assert _same(streams.stream_deaths_by_hospital(spark, folder), reports.deaths_by_hospital(spark, folder))
    daily = streams.stream_daily_contacts(spark, folder)
    contacts = read_table(spark, folder, "contacts").filter(F.col("started_at").isNotNull())
    expected = contacts.groupBy(F.to_date("started_at").alias("contact_day")).agg(
        F.count(F.lit(1)).alias("contacts"), F.count_distinct("victim_id").alias("victims")
    )
    assert _same(daily, expected)
    per_hospital = streams.stream_admissions_per_hospital(spark, folder)
    hospitals = read_table(spark, folder, "hospitals")
    expected = (
        read_table(spark, folder, "admissions")
        .join(hospitals, "hospital_id")
        .groupBy("hospital_id", "hospital_name", "hospital_address")
        .agg(F.count(F.lit(1)).alias("admissions"), F.count_distinct("victim_id").alias("victims"))
    )
    assert _same(per_hospital, expected)


def test_case_files_stream_file_by_file(spark, tmp_path):
    lines = loading.case_lines_at(spark, data_dir("sf0.001"))
    incoming = tmp_path / "in" / "case_lines.parquet"
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    for i, name in enumerate(names):
        lines.filter(F.col("file_name") == name).coalesce(1).write.parquet(str(tmp_path / "files" / f"f{i}"))
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    incoming.mkdir(parents=True)
    _arrive(tmp_path / "files" / "f0", incoming, "f0")
    streams.stream_case_files(spark, str(tmp_path / "in"), sink, checkpoint).count()
    for i in range(1, len(names)):
        _arrive(tmp_path / "files" / f"f{i}", incoming, f"f{i}")
    got = streams.stream_case_files(spark, str(tmp_path / "in"), sink, checkpoint)
    assert _same(got, loading.staged_records(spark, data_dir("sf0.001")))
    summary = streams.stream_case_load_summary(spark, str(tmp_path / "in"))
    assert _same(summary, loading.case_load_summary(spark, data_dir("sf0.001")))


def test_stream_model_matches_batch_counts(spark, tmp_path):
    from casetrace.plans.model_build import build_case_model

    folder = data_dir("sf0.001")
    got = {r.table_name: r.row_count for r in streams.stream_case_model(spark, folder).collect()}
    expected = {r.table_name: r.row_count for r in build_case_model(spark, folder).collect()}
    assert got == expected and set(got) == set(MODEL_TABLES)
