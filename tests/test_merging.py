"""Merging two models by value. All rows are made up."""

from casetrace.operators.incremental import _merged_links
from casetrace.plans.lifecycle import write_merged_model
from casetrace.schema import MODEL_SCHEMAS, MODEL_TABLES
from casetrace.sources.model import Model, read_model


def _model(spark, **rows):
    return Model.from_tables({t: spark.createDataFrame(rows.get(t, []), MODEL_SCHEMAS[t]) for t in MODEL_TABLES})


def _victim(key, name):
    return (key, name, None, None, None, None, None, "Suspendido")


def test_equal_rows_merge_and_links_follow(spark, tmp_path):
    # the earlier model has Ana twice; the later one knows her, and hospital 9, under other keys
    held = _model(
        spark,
        victims=[_victim(4, "Ana"), _victim(7, "Ana"), _victim(8, "Luis")],
        hospitals=[(9, "Norte", None)],
        admissions=[(5, 9, 7), (6, 9, 4), (2, None, 8)],
    )
    later = _model(
        spark,
        victims=[_victim(1, "Ana"), _victim(2, "Eva")],
        hospitals=[(1, "Norte", None), (2, "Norte", "Calle 1")],
        admissions=[(1, 1, 1), (2, 2, 1), (3, 1, 2)],
    )
    counts = {r[0]: tuple(r[1:]) for r in write_merged_model(held, later, str(tmp_path / "once")).collect()}
    assert (counts["victims"], counts["hospitals"], counts["admissions"]) == ((2, 2, 1, 3), (1, 2, 1, 2), (2, 3, 1, 4))
    once = read_model(spark, str(tmp_path / "once"))
    assert sorted((r.victim_id, r.first_name) for r in once.victims.collect()) == [(4, "Ana"), (8, "Luis"), (9, "Eva")]
    admissions = {r[0]: (r[1], r[2]) for r in once.admissions.collect()}
    assert admissions[5] == (9, 4) and admissions[2] == (None, 8)
    assert {admissions[key] for key in (7, 8)} == {(10, 4), (9, 9)}

    again = write_merged_model(once, later, str(tmp_path / "twice")).collect()
    assert all(r.merged_rows == r.snapshot_rows for r in again)
    twice = read_model(spark, str(tmp_path / "twice"))
    assert all(twice.table(t).exceptAll(once.table(t)).isEmpty() for t in ("victims", "hospitals", "admissions"))


def test_equal_links_meet_within_a_model_and_without_a_victim(spark, tmp_path):
    held = _model(spark, victims=[_victim(1, "Luis")], hospitals=[(1, "Norte", None)], admissions=[(3, 1, None), (4, 1, 1)])
    # the later model has Eva and the hospital twice, so all her four admissions are one
    later = _model(
        spark,
        victims=[_victim(5, "Eva"), _victim(6, "Eva")],
        hospitals=[(7, "Sur", None), (8, "Sur", None), (9, "Norte", None)],
        admissions=[(1, 7, 5), (2, 8, 5), (3, 7, 6), (4, 8, 6), (5, 9, None), (6, None, None)],
    )
    counts = {r[0]: tuple(r[1:]) for r in write_merged_model(held, later, str(tmp_path / "model")).collect()}
    assert (counts["victims"], counts["hospitals"], counts["admissions"]) == ((1, 1, 0, 2), (1, 2, 1, 2), (2, 3, 1, 4))
    rows = {tuple(r) for r in read_model(spark, str(tmp_path / "model")).admissions.collect()}
    assert {r[0] for r in rows} == {3, 4, 5, 6}
    assert {r[1:] for r in rows} == {(1, None), (1, 1), (2, 2), (None, None)}


def test_links_are_moved_once_to_merge_them(spark, tmp_path):
    """They go by victim; the few changed keys are sent to them."""
    model = _model(spark, admissions=[(1, 1, 1), (2, 1, 1), (3, 1, 2)])
    keys = {}
    for table, key in (("victims", "victim_id"), ("hospitals", "hospital_id")):
        changed = spark.createDataFrame([(1, 5, table == "hospitals")], f"{key} long, merged_key long, alone boolean")
        changed.write.parquet(str(tmp_path / table))
        keys[table] = spark.read.parquet(str(tmp_path / table))
    links = _merged_links(model.admissions, "admissions", keys)
    assert links._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    found = {(r.admission_id, r.hospital_id, r.victim_id, r.alone) for r in links.collect()}
    assert found == {(1, 5, 5, False), (3, 5, 2, True)}
