"""Model lifecycle: full build, refusal to overwrite, restart, incremental append, JSON delivery."""

import json

import pytest
from pyspark.sql import functions as F

from casetrace.operators import normalise as N
from casetrace.plans import lifecycle, streams
from casetrace.plans.lifecycle import append_case_records, export_report, rebuild_case_model
from casetrace.plans.loading import case_lines_at, write_staging
from casetrace.plans.model_build import ModelExistsError, write_case_model
from casetrace.plans.reports import deaths_by_hospital
from casetrace.schema import MODEL_TABLES
from casetrace.sources.case_files import file_name_date
from casetrace.sources.model import Model, WrittenModel, read_model, table_path
from casetrace.sources.storage import path_exists, remove_created
from tests.helpers import data_dir


def _values(model) -> dict:
    """Each table's rows by value: entity attributes, links by the attributes they reference."""
    v = model.victims.select("victim_id", F.struct("first_name", "last_name", "address", "first_suspected_at",
                                                   "confirmed_at", "died_at", "status").alias("victim"))
    others = {
        "contacts": ("associates", "associate_id", ["first_name", "last_name"]),
        "admissions": ("hospitals", "hospital_id", ["hospital_name", "hospital_address"]),
        "visits": ("locations", "location_id", ["location_address"]),
        "applications": ("treatments", "treatment_id", ["treatment_name", "general_effectiveness"]),
    }
    out = {}
    for name in MODEL_TABLES:
        table = model.table(name)
        if name in others:
            parent, key, attrs = others[name]
            ref = model.table(parent).select(key, F.struct(*attrs).alias("ref"))
            rest = [c for c in table.columns[1:] if c not in ("victim_id", key)]
            rows = table.join(v, "victim_id").join(ref, key).select("victim", "ref", *rest)
        else:
            rows = table.drop(table.columns[0])
        out[name] = sorted(map(repr, rows.collect()))
    return out


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("load"))
    load = write_staging(case_lines_at(spark, data_dir("sf0.001")), target)
    return spark.read.parquet(load.staging)


def test_build_refuses_existing_model_and_keys_are_clean(spark, staged, tmp_path):
    target = str(tmp_path / "model")
    counts = {r.table_name: r.row_count for r in write_case_model(staged, target).collect()}
    model = read_model(spark, target)
    for name in MODEL_TABLES:
        key = model.table(name).columns[0]
        assert model.table(name).count() == counts[name]
        assert model.table(name).select(key).distinct().count() == counts[name]
        assert model.table(name).agg(F.min(key)).first()[0] in (1, None)
    from casetrace.operators.audits import validate_case_model

    assert all(r.violations == 0 for r in validate_case_model(model).collect())
    with pytest.raises(ModelExistsError):
        write_case_model(staged, target)


def test_build_ignores_record_order_and_copies(spark, staged, tmp_path):
    doubled = staged.unionByName(staged).repartition(5)
    a = write_case_model(staged, str(tmp_path / "a"))
    b = write_case_model(doubled, str(tmp_path / "b"))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    for name in MODEL_TABLES:
        left = spark.read.parquet(table_path(str(tmp_path / "a"), name))
        right = spark.read.parquet(table_path(str(tmp_path / "b"), name))
        assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_failed_build_leaves_nothing(spark, staged, tmp_path):
    # A made-up record with a date no calendar has makes the build fail midway.
    bad = staged.limit(1).withColumn("contact_started_at", F.lit("31/02/2020 10:00"))
    target = str(tmp_path / "model")
    with pytest.raises(Exception):
        write_case_model(staged.unionByName(bad), target)
    assert not any(path_exists(spark, table_path(target, n)) for n in MODEL_TABLES)


def test_rebuild_after_stop_matches_clean_build(spark, staged, tmp_path):
    clean = str(tmp_path / "clean")
    expected = sorted(map(tuple, write_case_model(staged, clean).collect()))
    target = str(tmp_path / "stopped")
    N.build_victims(staged).write.parquet(table_path(target, "victims"))
    N.build_hospitals(staged).limit(3).write.parquet(table_path(target, "hospitals"))
    got = sorted(map(tuple, rebuild_case_model(staged, target).collect()))
    assert got == expected
    for name in MODEL_TABLES:
        left = spark.read.parquet(table_path(clean, name))
        right = read_model(spark, target).table(name)
        assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0
    again = sorted(map(tuple, rebuild_case_model(staged, target).collect()))
    assert again == expected


def test_append_matches_full_build_and_keeps_keys(spark, tmp_path):
    lines = case_lines_at(spark, data_dir("sf0.001"))
    old_lines = lines.filter(file_name_date() < "20210101")
    new_lines = lines.filter(file_name_date() >= "20210101")
    old = spark.read.parquet(write_staging(old_lines, str(tmp_path / "old")).staging)
    new = spark.read.parquet(write_staging(new_lines, str(tmp_path / "new")).staging)
    full = spark.read.parquet(write_staging(lines, str(tmp_path / "all")).staging)
    model_dir = str(tmp_path / "model")
    write_case_model(old, model_dir)
    before = {n: sorted(map(tuple, read_model(spark, model_dir).table(n).collect())) for n in MODEL_TABLES}
    maxima = {n: max((r[0] for r in before[n]), default=0) for n in MODEL_TABLES}
    append_case_records(spark, new, old, model_dir)
    after = read_model(spark, model_dir)
    write_case_model(full, str(tmp_path / "full"))
    assert _values(after) == _values(read_model(spark, str(tmp_path / "full")))
    for name in MODEL_TABLES:
        rows = after.table(name).collect()
        assert set(before[name]) <= set(map(tuple, rows))
        fresh = [r[0] for r in rows if tuple(r) not in set(before[name])]
        assert all(k > maxima[name] for k in fresh)
        assert len({r[0] for r in rows}) == len(rows)


@pytest.mark.parametrize("written", [1, 9])
def test_stopped_append_can_be_repeated(spark, staged, tmp_path, monkeypatch, written):
    """The append stops after some tables and leaves their files, as a killed run would."""
    old, new = staged.filter("line_no % 3 > 0"), staged.filter("line_no % 3 = 0")
    target = str(tmp_path / "model")
    write_case_model(old, target)
    before = _values(read_model(spark, target))
    left = iter(range(written))

    def path_or_stop(part, table):
        if next(left, None) is None:
            raise KeyboardInterrupt
        return table_path(part, table)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(lifecycle, "remove_created", lambda *_: None)
        patched.setattr(lifecycle, "mark_complete", stop)
        if written < 9:
            patched.setattr(lifecycle, "table_path", path_or_stop)
        with pytest.raises(KeyboardInterrupt):
            append_case_records(spark, new, old, target)
    assert _values(read_model(spark, target)) == before
    append_case_records(spark, new, old, target)
    write_case_model(staged, str(tmp_path / "full"))
    assert _values(read_model(spark, target)) == _values(read_model(spark, str(tmp_path / "full")))


def test_failed_load_can_be_repeated(spark, tmp_path):
    lines = spark.createDataFrame([("a.csv", 1, "Ana;Paz")], "file_name string, line_no long, line string")
    broken = lines.withColumn("line", F.raise_error(F.lit("made to fail")).cast("string"))
    with pytest.raises(Exception, match="made to fail"):
        write_staging(broken, str(tmp_path))
    assert spark.read.parquet(write_staging(lines, str(tmp_path)).staging).count() == 1


def test_export_keeps_nulls(spark, tmp_path):
    report = deaths_by_hospital(spark, data_dir("odd"))
    path = str(tmp_path / "json")
    back = export_report(report, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, report.collect()))
    lines = [json.loads(l) for l in spark.read.text(path).collect() for l in [l.value]]
    assert all(set(obj) == {"hospital_name", "hospital_address", "deaths"} for obj in lines)


def test_dropped_model_makes_room_and_spares_the_rest(spark, staged, tmp_path):
    old, new = staged.filter("line_no % 3 > 0"), staged.filter("line_no % 3 = 0")
    written, other = WrittenModel(str(tmp_path / "model")), str(tmp_path / "model" / "other")
    write_case_model(staged, other)
    (tmp_path / "model" / "notes.txt").write_text("not part of the model")
    write_case_model(old, written.folder, written=written)
    append_case_records(spark, new, old, written.folder, written=written)
    held = {name: table.count() for name, table in read_model(spark, written.folder).items()}
    rows, before = staged.count(), _values(read_model(spark, other))

    dropped = lifecycle.drop_model(spark, written)
    assert dict(map(tuple, dropped.collect())) == held
    assert {p.name for p in (tmp_path / "model").iterdir() if not p.name.startswith(".")} == {"other", "notes.txt"}
    assert not any(r.rows_removed for r in lifecycle.drop_model(spark, written).collect())
    assert staged.count() == rows and _values(read_model(spark, other)) == before
    again = write_case_model(staged, written.folder, written=written)
    assert {r.table_name: r.row_count for r in again.collect()} == {n: t.count() for n, t in read_model(spark, other).items()}


def test_partial_model_is_dropped_in_order(spark, staged, tmp_path, monkeypatch):
    """Some tables are gone already, and the removal stops once, as if the run lost its storage."""
    written = WrittenModel(str(tmp_path))
    write_case_model(staged, written.folder, written=written)
    remove_created(spark, table_path(written.folder, "visits"))
    remove_created(spark, table_path(written.folder, "victims"))
    removed = []

    def remove(session, path):
        if len(removed) == 4:
            removed.append("stop")
            raise OSError("storage is away")
        removed.append(path.rsplit("/", 1)[-1])
        remove_created(session, path)

    monkeypatch.setattr(lifecycle, "remove_created", remove)
    with pytest.raises(OSError):
        lifecycle.drop_model(spark, written)
    assert removed[1:] == ["contacts.parquet", "admissions.parquet", "applications.parquet", "stop"]
    left = {r.table_name: r.rows_removed for r in lifecycle.drop_model(spark, written).collect()}
    assert left["associates"] > 0 and left["victims"] == left["visits"] == left["contacts"] == 0
    assert not any(path_exists(spark, table_path(written.folder, n)) for n in MODEL_TABLES)


def test_whole_flow_drops_staging_and_delivers_reports(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lifecycle, "fresh_folder", lambda *_: str(tmp_path))
    rows = lifecycle.case_files_to_reports(spark, data_dir("sf0.001")).collect()
    assert {r.report for r in rows} == set(lifecycle.REPORTS)
    assert not path_exists(spark, str(tmp_path / "load" / "staging.parquet"))
    assert path_exists(spark, str(tmp_path / "load" / "load_summary.parquet"))
    for row in rows:
        report = lifecycle.REPORTS[row.report](spark, str(tmp_path / "model"))
        assert row.rows == report.count() == spark.read.text(row.path).count()


def test_streamed_model_equals_a_full_build_after_restarts(spark, staged, tmp_path):
    """One file per run; the second batch is run again, as if its run had died before noting that it was done."""
    lines = case_lines_at(spark, data_dir("sf0.001"))
    incoming, sink, checkpoint = tmp_path / "in" / "case_lines.parquet", str(tmp_path / "sink"), tmp_path / "checkpoint"
    for name in sorted(r.file_name for r in lines.select("file_name").distinct().collect()):
        lines.filter(F.col("file_name") == name).coalesce(1).write.mode("append").parquet(str(incoming))
        counts = streams.stream_case_model(spark, str(tmp_path / "in"), sink, str(checkpoint))
    (checkpoint / "commits" / "1").unlink()
    (checkpoint / "commits" / ".1.crc").unlink(missing_ok=True)
    again = streams.stream_case_model(spark, str(tmp_path / "in"), sink, str(checkpoint))
    assert sorted(again.collect()) == sorted(counts.collect())
    model = Model.from_tables(streams.stream_model_tables(spark, sink))
    write_case_model(staged, str(tmp_path / "full"))
    assert _values(model) == _values(read_model(spark, str(tmp_path / "full")))
    for name, table in model.items():
        assert table.select(table.columns[0]).distinct().count() == table.count(), name
