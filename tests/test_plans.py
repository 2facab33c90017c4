"""Plans stay inside the JVM and read only the columns they need."""

import pytest

from casetrace.operators import incremental
from casetrace.plans import profiles, quality, reports
from casetrace.plans.loading import staged_records
from casetrace.sources.model import read_model
from tests.helpers import data_dir

JOBS = [
    (reports, name)
    for name in (
        "deaths_by_hospital", "effective_treatments", "deceased_with_many_associates",
        "victims_by_contact_type", "top_treatment_recipients", "deaths_by_location_and_treatment",
        "victims_with_n_applications", "isolated_inpatients", "treatment_extremes", "suspicion_months",
        "treatment_extremes_by_name", "hospital_share", "top_contact_type_by_hospital",
    )
] + [(quality, "validate_case_model"), (profiles, "victim_link_profile"), (profiles, "associate_exposure_counts")]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_no_python_evaluation(spark, module, name):
    plan = _plan(getattr(module, name)(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_report_scans_are_pruned_and_filtered(spark):
    plan = reports.effective_treatments(spark, data_dir("sf0.001"))._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,En cuarentena)" in plan
    assert "ReadSchema: struct<treatment_id:bigint,victim_id:bigint,effectiveness:bigint>" in plan


def test_report_orders(spark):
    folder = data_dir("sf0.01")
    rows = reports.isolated_inpatients(spark, folder).collect()
    names = [r.first_name for r in rows]
    assert names == sorted(names, key=lambda n: (n is None, n or ""), reverse=True)
    deaths = [r.deaths for r in reports.deaths_by_hospital(spark, folder).collect()]
    assert deaths == sorted(deaths, reverse=True)
    share = [r.hospital_name for r in reports.hospital_share(spark, folder).collect()]
    assert share == sorted(share, key=lambda n: (n is None, n or ""))
    top = reports.top_treatment_recipients(spark, folder).collect()
    assert len(top) == 5 and [r.applications for r in top] == sorted((r.applications for r in top), reverse=True)


def test_deceased_filter_reaches_the_scan(spark):
    plan = reports.deaths_by_hospital(spark, data_dir("sf0.001"))._jdf.queryExecution().toString()
    assert "Or(EqualTo(status,Muerte),IsNotNull(died_at))" in plan


@pytest.mark.parametrize("name", ["applications", "contacts", "admissions", "visits"])
def test_links_of_namesakes_are_not_compared_again(spark, name):
    """Distinct records give distinct links; a table of them all would fill a task's memory."""
    rows_of, other = incremental.LINK_ROWS[name]
    model = read_model(spark, data_dir("sf0.001"))
    links = rows_of(staged_records(spark, data_dir("sf0.001")), model.victims, model.table(other))
    assert links._jdf.queryExecution().optimizedPlan().toString().startswith("Project")


@pytest.mark.parametrize("name", ["applications", "contacts", "admissions", "visits"])
def test_links_that_a_model_gains_are_not_compared_with_each_other(spark, name):
    staged = staged_records(spark, data_dir("sf0.001"))
    found = read_model(spark, data_dir("sf0.001"))
    added = {table: found.table(table) for table in incremental.ENTITY_ROWS}
    for model in ({table: rows.limit(0) for table, rows in found.items()}, dict(found.items())):
        links = incremental.new_link_rows(name, staged, staged, model, added)
        top = links._jdf.queryExecution().optimizedPlan().toString().splitlines()[0]
        assert top.startswith(("Project", "Union"))


def test_existing_rows_are_not_grouped_to_find_new_ones(spark):
    rows = spark.createDataFrame([(1, None), (2, 3)], "a long, b long")
    existing = spark.createDataFrame([(7, 1, None), (8, 1, None)], "key long, a long, b long")
    fresh = incremental._absent(rows, existing, "key")
    assert "Aggregate" not in fresh._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r) for r in fresh.collect()] == [(2, 3)]
