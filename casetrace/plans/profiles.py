"""Profiles, estimates and samples of the model tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casetrace.operators import estimates as E
from casetrace.operators import profiles as P
from casetrace.sources.model import read_table


def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def hospital_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Hospital names with several hospital keys, which merge in name-matched links."""
    return P.hospital_name_conflicts(*_t(spark, folder, "hospitals"))


def treatment_effectiveness_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Treatment names with more than one general effectiveness value."""
    return P.treatment_effectiveness_conflicts(*_t(spark, folder, "treatments"))


def death_definition_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Victims dead by status only or by death date only."""
    return P.death_definition_mismatch(*_t(spark, folder, "victims"))


def victims_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct victims per exact status text."""
    return P.victims_by_status(*_t(spark, folder, "victims"))


def victim_link_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per victim: contacts, associates, admissions, visits and applications."""
    return P.victim_link_profile(
        *_t(spark, folder, "victims", "contacts", "admissions", "visits", "applications")
    )


def suspicions_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct and deceased victims per year and month of first suspicion."""
    return P.suspicions_by_month(*_t(spark, folder, "victims"))


def contact_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Contact rows and distinct victims per contact type."""
    return P.contact_type_counts(*_t(spark, folder, "contacts"))


def treatment_application_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Applications, distinct victims and well-rated applications per treatment name."""
    return P.treatment_application_counts(*_t(spark, folder, "applications", "treatments"))


def associate_exposure_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct and deceased victims each associate met."""
    return P.associate_exposure_counts(*_t(spark, folder, "contacts", "victims", "associates"))


def namesake_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Victim names shared by several victims."""
    return P.namesake_fanout(*_t(spark, folder, "victims"))


def contact_period_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Contact types with rows whose end precedes their start, before any duration analysis."""
    return P.contact_period_anomalies(*_t(spark, folder, "contacts"))


def admission_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Admitted victims and deaths by hospital, status and month of suspicion, with all subtotals."""
    return P.admission_totals(*_t(spark, folder, "victims", "admissions", "hospitals"))


def scan_model_table(spark: SparkSession, folder: str, table: str = "victims") -> DataFrame:
    """One model table in full, ordered by its key."""
    return P.scan_table(read_table(spark, folder, table), table)


def sample_victims(spark: SparkSession, folder: str) -> DataFrame:
    """A one-percent Bernoulli sample of victim rows for manual review."""
    return P.sample_rows(read_table(spark, folder, "victims"), 0.01)


def approx_deceased_associate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct associates per deceased victim name and address."""
    return E.approx_deceased_associate_counts(*_t(spark, folder, "victims", "contacts"))


def approx_distinct_victims_per_location(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct victims per location."""
    return E.approx_distinct_victims_per_location(*_t(spark, folder, "visits", "locations"))


def approx_effectiveness_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate effectiveness quartiles per treatment name."""
    return E.approx_effectiveness_quantiles(*_t(spark, folder, "applications", "treatments"))


# ---------------------------------------------------------------------------
# The exact profiles in DuckDB SQL over the model tables.

_DECEASED = "(status = 'Muerte' OR died_at IS NOT NULL)"

HOSPITAL_NAME_CONFLICTS_SQL = """
SELECT hospital_name, count(DISTINCT hospital_address) AS addresses, count(DISTINCT hospital_id) AS hospital_ids
FROM hospitals WHERE hospital_name IS NOT NULL GROUP BY hospital_name HAVING count(DISTINCT hospital_id) > 1
"""

TREATMENT_EFFECTIVENESS_CONFLICTS_SQL = """
SELECT treatment_name, count(DISTINCT general_effectiveness) AS value_count,
       min(general_effectiveness) AS lowest, max(general_effectiveness) AS highest
FROM treatments WHERE treatment_name IS NOT NULL GROUP BY treatment_name
HAVING count(DISTINCT general_effectiveness) > 1
"""

DEATH_DEFINITION_MISMATCH_SQL = """
SELECT DISTINCT victim_id, first_name, last_name, status, died_at,
       CASE WHEN status = 'Muerte' AND died_at IS NULL THEN 'status_only' ELSE 'date_only' END AS reason
FROM victims
WHERE (status = 'Muerte' AND died_at IS NULL)
   OR (died_at IS NOT NULL AND (status IS NULL OR status <> 'Muerte'))
"""

VICTIMS_BY_STATUS_SQL = """
SELECT status, count(DISTINCT victim_id) AS victims,
       count(DISTINCT victim_id) FILTER (WHERE died_at IS NOT NULL) AS with_death_date
FROM victims GROUP BY status
"""

VICTIM_LINK_PROFILE_SQL = """
SELECT v.victim_id, v.first_name, v.last_name,
  (SELECT count(*) FROM contacts c WHERE c.victim_id = v.victim_id) AS contacts,
  (SELECT count(DISTINCT associate_id) FROM contacts c WHERE c.victim_id = v.victim_id) AS associates,
  (SELECT count(*) FROM admissions a WHERE a.victim_id = v.victim_id) AS admissions,
  (SELECT count(*) FROM visits s WHERE s.victim_id = v.victim_id) AS visits,
  (SELECT count(*) FROM applications p WHERE p.victim_id = v.victim_id) AS applications
FROM (SELECT DISTINCT victim_id, first_name, last_name FROM victims) v
"""

SUSPICIONS_BY_MONTH_SQL = f"""
SELECT CAST(year(first_suspected_at) AS BIGINT) AS year, CAST(month(first_suspected_at) AS BIGINT) AS month,
       count(DISTINCT victim_id) AS victims,
       count(DISTINCT victim_id) FILTER (WHERE {_DECEASED}) AS deceased
FROM victims GROUP BY 1, 2
"""

CONTACT_TYPE_COUNTS_SQL = """
SELECT contact_type, count(*) AS contacts, count(DISTINCT victim_id) AS victims
FROM contacts GROUP BY contact_type
"""

TREATMENT_APPLICATION_COUNTS_SQL = """
SELECT t.treatment_name, count(*) AS applications, count(DISTINCT a.victim_id) AS victims,
       count(*) FILTER (WHERE a.effectiveness > 5) AS above_five
FROM applications a JOIN treatments t ON a.treatment_id = t.treatment_id
GROUP BY t.treatment_name
"""

ASSOCIATE_EXPOSURE_COUNTS_SQL = f"""
SELECT c.associate_id, a.first_name, a.last_name,
       count(DISTINCT c.victim_id) AS victims,
       count(DISTINCT c.victim_id) FILTER (
         WHERE c.victim_id IN (SELECT victim_id FROM victims WHERE {_DECEASED})) AS deceased
FROM contacts c
LEFT JOIN (SELECT DISTINCT associate_id, first_name, last_name FROM associates) a
  ON a.associate_id = c.associate_id
WHERE c.associate_id IS NOT NULL
GROUP BY c.associate_id, a.first_name, a.last_name
"""

NAMESAKE_FANOUT_SQL = """
SELECT first_name, last_name, count(DISTINCT victim_id) AS victims, count(DISTINCT address) AS addresses
FROM victims WHERE first_name IS NOT NULL AND last_name IS NOT NULL
GROUP BY first_name, last_name HAVING count(DISTINCT victim_id) > 1
"""

CONTACT_PERIOD_ANOMALIES_SQL = """
SELECT contact_type, count(*) AS timed_contacts,
       count(*) FILTER (WHERE ended_at < started_at) AS inverted,
       min(started_at) FILTER (WHERE ended_at < started_at) AS first_inverted_start
FROM contacts WHERE started_at IS NOT NULL AND ended_at IS NOT NULL
GROUP BY contact_type HAVING count(*) FILTER (WHERE ended_at < started_at) > 0
"""

SCAN_MODEL_TABLE_SQL = "SELECT * FROM victims ORDER BY victim_id ASC NULLS LAST"

ADMISSION_TOTALS_SQL = f"""
WITH admitted AS (
  SELECT hospital_name, status, date_trunc('month', first_suspected_at)::date AS month, victim_id,
         coalesce({_DECEASED}, false) AS died
  FROM admissions JOIN hospitals USING (hospital_id) JOIN victims USING (victim_id)
)
SELECT concat_ws(',', CASE WHEN grouping(hospital_name) = 0 THEN 'hospital_name' END,
                 CASE WHEN grouping(status) = 0 THEN 'status' END,
                 CASE WHEN grouping(month) = 0 THEN 'month' END) AS grouped_by,
       hospital_name, status, month, count(DISTINCT victim_id) AS victims,
       count(DISTINCT victim_id) FILTER (WHERE died) AS deaths
FROM admitted GROUP BY CUBE (hospital_name, status, month)
"""
