"""Building the nine keyed model tables from staged case records.

The build reads the staging table the bulk load produced, derives the five
entity tables, then the four link tables from the written entities, and
writes all nine as Parquet tables of one model folder. Keys number each
table's rows 1..n in attribute order, so two builds over the same records
agree key for key.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrace.operators import normalise as N
from casetrace.plans.loading import (
    STAGED_RECORDS_SQL,
    case_lines_at,
    duck_case_date,
    staged_records,
    write_staging,
)
from casetrace.operators.reports import deaths_by_hospital as _deaths_by_hospital
from casetrace.plans.quality import enforce_valid_model
from casetrace.schema import ENTITY_TABLES, MODEL_TABLES
from casetrace.session import checkpoint_root, fresh_folder
from casetrace.sources.model import Model, WrittenModel, read_model, read_table, table_path, write_table
from casetrace.sources.storage import mark_complete, marker_path, path_exists, remove_created


# Entity builders, each a function of the staged records.
ENTITY_BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "victims": N.build_victims,
    "associates": N.build_associates,
    "hospitals": N.build_hospitals,
    "locations": N.build_locations,
    "treatments": N.build_treatments,
}

# Link builders, each a function of the staged records, the victims and the
# other entity table it references.
LINK_BUILDERS: dict[str, tuple[Callable[[DataFrame, DataFrame, DataFrame], DataFrame], str]] = {
    "contacts": (N.build_contacts, "associates"),
    "admissions": (N.build_admissions, "hospitals"),
    "visits": (N.build_visits, "locations"),
    "applications": (N.build_applications, "treatments"),
}


def _write_concurrently(builds: dict[str, Callable[[], DataFrame]], written: WrittenModel) -> None:
    """Build and write independent tables as concurrent Spark jobs.

    The tables of one phase do not read each other, so their jobs are
    submitted together and the scheduler interleaves their stages. Every path
    is recorded before its job starts, so a failure can remove partial output.
    """

    def build_and_write(name: str) -> None:
        write_table(builds[name](), written.folder, name)

    for name in builds:
        written.note(table_path(written.folder, name))
    with ThreadPoolExecutor(max_workers=len(builds)) as pool:
        futures = [pool.submit(build_and_write, name) for name in builds]
    for future in futures:
        error = future.exception()
        if error is not None:
            raise error


def build_victims(spark: SparkSession, folder: str) -> DataFrame:
    """Victims entity table built from the case files in ``folder``."""
    return N.build_victims(staged_records(spark, folder))


def build_associates(spark: SparkSession, folder: str) -> DataFrame:
    """Associates entity table built from the case files in ``folder``."""
    return N.build_associates(staged_records(spark, folder))


def build_hospitals(spark: SparkSession, folder: str) -> DataFrame:
    """Hospitals entity table built from the case files in ``folder``."""
    return N.build_hospitals(staged_records(spark, folder))


def build_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Locations entity table built from the case files in ``folder``."""
    return N.build_locations(staged_records(spark, folder))


def build_treatments(spark: SparkSession, folder: str) -> DataFrame:
    """Treatments entity table built from the case files in ``folder``."""
    return N.build_treatments(staged_records(spark, folder))


def _frozen_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Staged records computed once into the shared checkpoint folder.

    The link jobs read them three times (victims, the other entity, the link
    rows); a reliable checkpoint avoids re-running the load for each read and
    holds no executor memory once the job is done.
    """
    checkpoint_root(spark)
    return staged_records(spark, folder).checkpoint(eager=True)


def build_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Contact link table built from the case files in ``folder``."""
    staged = _frozen_staged(spark, folder)
    return N.build_contacts(staged, N.build_victims(staged), N.build_associates(staged))


def build_admissions(spark: SparkSession, folder: str) -> DataFrame:
    """Admission link table built from the case files in ``folder``."""
    staged = _frozen_staged(spark, folder)
    return N.build_admissions(staged, N.build_victims(staged), N.build_hospitals(staged))


def build_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visit link table built from the case files in ``folder``."""
    staged = _frozen_staged(spark, folder)
    return N.build_visits(staged, N.build_victims(staged), N.build_locations(staged))


def build_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Application link table built from the case files in ``folder``."""
    staged = _frozen_staged(spark, folder)
    return N.build_applications(staged, N.build_victims(staged), N.build_treatments(staged))


class ModelExistsError(FileExistsError):
    """A model table is already present where a fresh build was asked for."""


def write_case_model(
    staged: DataFrame, target: str, verify: bool = True, written: WrittenModel | None = None
) -> DataFrame:
    """Build the nine tables from ``staged`` and write them under ``target``.

    Refuses to start when any model table already exists there. Entity tables
    are written first and the link tables are matched against the written
    entities. With ``verify`` the written model is checked (keys unique and
    non-NULL, every link key present in its parent) before it is marked
    complete. If anything fails, every table this run wrote is removed again,
    so a failed build leaves the target as it found it. Give a ``written`` record
    of the same folder to be able to drop the model later in this run. Returns
    (table_name, row_count) read back from the written tables.
    """
    spark = staged.sparkSession
    present = [t for t in MODEL_TABLES if path_exists(spark, table_path(target, t))]
    if present:
        raise ModelExistsError(f"model tables already exist in {target}: {present}")
    written = written or WrittenModel(target)
    earlier = len(written.paths)
    try:
        _write_concurrently(
            {name: (lambda build=build: build(staged)) for name, build in ENTITY_BUILDERS.items()},
            written,
        )
        entities = {name: read_table(spark, target, name) for name in ENTITY_TABLES}
        _write_concurrently(
            {
                name: (lambda build=build, other=other: build(staged, entities["victims"], entities[other]))
                for name, (build, other) in LINK_BUILDERS.items()
            },
            written,
        )
        if verify:
            enforce_valid_model(read_model(spark, target), written.note(f"{target}/_validation.parquet"))
        rows = [tuple(r) for r in model_row_counts(read_model(spark, target)).collect()]
        mark_complete(spark, target)
        written.note(marker_path(target))
    except BaseException:
        for path in written.paths[earlier:]:
            remove_created(spark, path)
        del written.paths[earlier:]
        raise
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def model_row_counts(model: Model) -> DataFrame:
    """(table_name, row_count) for the nine tables, in build order."""
    counts = None
    for order, (name, table) in enumerate(model.items()):
        one = table.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(order).alias("_order")
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts.orderBy("_order").drop("_order")


def build_case_model(spark: SparkSession, folder: str) -> DataFrame:
    """Load the case files, then build and write the model into a fresh folder."""
    work = fresh_folder(spark, "model")
    load = write_staging(case_lines_at(spark, folder), f"{work}/load")
    staged = spark.read.parquet(load.staging)
    return write_case_model(staged, f"{work}/model")


def deaths_by_hospital_from_case_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw case files to the deaths-per-hospital report, building only what it needs.

    Loads the case lines, builds victims, hospitals and admissions, and counts
    admissions of deceased victims per hospital.
    """
    checkpoint_root(spark)
    staged = staged_records(spark, folder).select(
        "victim_first_name", "victim_last_name", "victim_address", "first_suspected_at",
        "confirmed_at", "died_at", "status", "hospital_name", "hospital_address",
    ).checkpoint(eager=True)
    with ThreadPoolExecutor(max_workers=2) as pool:
        victims_job = pool.submit(N.build_victims, staged)
        hospitals_job = pool.submit(N.build_hospitals, staged)
    victims, hospitals = victims_job.result(), hospitals_job.result()
    admissions = N.admission_rows(staged, victims, hospitals)  # the report needs no keys of their own
    return _deaths_by_hospital(victims, admissions, hospitals)


# ---------------------------------------------------------------------------
# The build in DuckDB SQL over case_lines.


def _order(cols: list[str]) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in cols)


def _keyed(key: str, cols: list[str], body: str) -> str:
    return (
        f"SELECT CAST(row_number() OVER (ORDER BY {_order(cols)}) AS BIGINT) AS {key}, "
        f"{', '.join(cols)} FROM ({body})"
    )


_VICTIM_COLS = [
    "first_name", "last_name", "address", "first_suspected_at", "confirmed_at", "died_at", "status",
]
_BUILT_VICTIMS = _keyed(
    "victim_id",
    _VICTIM_COLS,
    "SELECT DISTINCT victim_first_name AS first_name, victim_last_name AS last_name, "
    "victim_address AS address, "
    f"{duck_case_date('first_suspected_at')} AS first_suspected_at, "
    f"{duck_case_date('confirmed_at')} AS confirmed_at, "
    f"{duck_case_date('died_at')} AS died_at, status FROM staged",
)
_BUILT_ASSOCIATES = _keyed(
    "associate_id",
    ["first_name", "last_name"],
    "SELECT DISTINCT associate_first_name AS first_name, associate_last_name AS last_name FROM staged",
)
_BUILT_HOSPITALS = _keyed(
    "hospital_id",
    ["hospital_name", "hospital_address"],
    "SELECT DISTINCT hospital_name, hospital_address FROM staged",
)
_BUILT_LOCATIONS = _keyed(
    "location_id", ["location_address"], "SELECT DISTINCT location_address FROM staged"
)
_BUILT_TREATMENTS = _keyed(
    "treatment_id",
    ["treatment_name", "general_effectiveness"],
    "SELECT DISTINCT treatment_name, general_effectiveness FROM staged",
)

_PREFIX = f"WITH staged AS ({STAGED_RECORDS_SQL}),\nbuilt_victims AS ({_BUILT_VICTIMS})"
_VICTIM_MATCH = "JOIN built_victims v ON v.first_name = s.victim_first_name AND v.last_name = s.victim_last_name"

BUILD_VICTIMS_SQL = f"{_PREFIX}\nSELECT * FROM built_victims"
BUILD_ASSOCIATES_SQL = f"WITH staged AS ({STAGED_RECORDS_SQL})\n{_BUILT_ASSOCIATES}"
BUILD_HOSPITALS_SQL = f"WITH staged AS ({STAGED_RECORDS_SQL})\n{_BUILT_HOSPITALS}"
BUILD_LOCATIONS_SQL = f"WITH staged AS ({STAGED_RECORDS_SQL})\n{_BUILT_LOCATIONS}"
BUILD_TREATMENTS_SQL = f"WITH staged AS ({STAGED_RECORDS_SQL})\n{_BUILT_TREATMENTS}"

BUILD_CONTACTS_SQL = f"""{_PREFIX},
built_associates AS ({_BUILT_ASSOCIATES})
{_keyed("contact_id", ["victim_id", "associate_id", "started_at", "ended_at", "met_at", "contact_type"],
        f'''SELECT DISTINCT v.victim_id, a.associate_id,
       {duck_case_date("s.contact_started_at")} AS started_at,
       {duck_case_date("s.contact_ended_at")} AS ended_at,
       {duck_case_date("s.met_at")} AS met_at, s.contact_type
FROM staged s {_VICTIM_MATCH}
JOIN built_associates a ON a.first_name = s.associate_first_name AND a.last_name = s.associate_last_name''')}
"""

BUILD_ADMISSIONS_SQL = f"""{_PREFIX},
built_hospitals AS ({_BUILT_HOSPITALS})
{_keyed("admission_id", ["hospital_id", "victim_id"],
        f'''SELECT DISTINCT h.hospital_id, v.victim_id
FROM staged s {_VICTIM_MATCH}
JOIN built_hospitals h ON h.hospital_name = s.hospital_name''')}
"""

BUILD_VISITS_SQL = f"""{_PREFIX},
built_locations AS ({_BUILT_LOCATIONS})
{_keyed("visit_id", ["location_id", "victim_id", "arrived_at", "departed_at"],
        f'''SELECT DISTINCT l.location_id, v.victim_id,
       {duck_case_date("s.arrived_at")} AS arrived_at, {duck_case_date("s.departed_at")} AS departed_at
FROM staged s {_VICTIM_MATCH}
JOIN built_locations l ON l.location_address = s.location_address''')}
"""

BUILD_APPLICATIONS_SQL = f"""{_PREFIX},
built_treatments AS ({_BUILT_TREATMENTS})
{_keyed("application_id", ["treatment_id", "victim_id", "started_at", "ended_at", "effectiveness"],
        f'''SELECT DISTINCT t.treatment_id, v.victim_id,
       {duck_case_date("s.treatment_started_at")} AS started_at,
       {duck_case_date("s.treatment_ended_at")} AS ended_at, s.effectiveness
FROM staged s {_VICTIM_MATCH}
JOIN built_treatments t ON t.treatment_name = s.treatment_name''')}
"""

_COUNT_ROWS = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM built_{name}" for name in MODEL_TABLES
)

BUILD_CASE_MODEL_SQL = f"""{_PREFIX},
built_associates AS ({_BUILT_ASSOCIATES}),
built_hospitals AS ({_BUILT_HOSPITALS}),
built_locations AS ({_BUILT_LOCATIONS}),
built_treatments AS ({_BUILT_TREATMENTS}),
built_contacts AS (SELECT DISTINCT v.victim_id, a.associate_id,
       {duck_case_date("s.contact_started_at")}, {duck_case_date("s.contact_ended_at")},
       {duck_case_date("s.met_at")}, s.contact_type
  FROM staged s {_VICTIM_MATCH}
  JOIN built_associates a ON a.first_name = s.associate_first_name AND a.last_name = s.associate_last_name),
built_admissions AS (SELECT DISTINCT h.hospital_id, v.victim_id
  FROM staged s {_VICTIM_MATCH} JOIN built_hospitals h ON h.hospital_name = s.hospital_name),
built_visits AS (SELECT DISTINCT l.location_id, v.victim_id,
       {duck_case_date("s.arrived_at")}, {duck_case_date("s.departed_at")}
  FROM staged s {_VICTIM_MATCH} JOIN built_locations l ON l.location_address = s.location_address),
built_applications AS (SELECT DISTINCT t.treatment_id, v.victim_id,
       {duck_case_date("s.treatment_started_at")}, {duck_case_date("s.treatment_ended_at")}, s.effectiveness
  FROM staged s {_VICTIM_MATCH} JOIN built_treatments t ON t.treatment_name = s.treatment_name)
{_COUNT_ROWS}
"""

DEATHS_BY_HOSPITAL_FROM_CASE_FILES_SQL = f"""{_PREFIX},
built_hospitals AS ({_BUILT_HOSPITALS}),
built_admissions AS (SELECT DISTINCT h.hospital_id, v.victim_id
  FROM staged s {_VICTIM_MATCH} JOIN built_hospitals h ON h.hospital_name = s.hospital_name)
SELECT h.hospital_name, h.hospital_address, count(v.status) AS deaths
FROM built_admissions a
JOIN built_hospitals h ON a.hospital_id = h.hospital_id
JOIN built_victims v ON a.victim_id = v.victim_id
WHERE v.status = 'Muerte' OR v.died_at IS NOT NULL
GROUP BY h.hospital_name, h.hospital_address
ORDER BY 3 DESC
"""
