"""Tracing jobs: delays, movements, meetings, courses of treatment, histories, survival and outbreaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casetrace.operators import epidemic, persons
from casetrace.operators import tracing as T
from casetrace.plans.loading import STAGED_RECORDS_SQL, duck_case_date, staged_records
from casetrace.schema import FIELD_NAMES
from casetrace.session import checkpoint_root
from casetrace.sources.model import read_all_visits, read_table


def _stored_records(spark: SparkSession, folder: str) -> DataFrame:
    """The staged records, loaded once; long plans on top of the loader's rules take minutes to optimise."""
    checkpoint_root(spark)
    return staged_records(spark, folder).checkpoint()


def case_reporting_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Cases by day of first suspicion and days until a case file first reported them."""
    return T.reporting_delays(staged_records(spark, folder))


def location_movements(spark: SparkSession, folder: str) -> DataFrame:
    """How often victims moved from each location to each other one."""
    return T.location_movements(read_table(spark, folder, "visits"))


def treatment_courses(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous courses of treatment, so that no time is counted twice."""
    return T.treatment_courses(read_table(spark, folder, "applications"), read_table(spark, folder, "treatments"))


def visit_overlap_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Victims who were at a location at the same time as another one who later died, by location and day."""
    victims, locations = (read_table(spark, folder, t) for t in ("victims", "locations"))
    return T.overlap_exposure(read_all_visits(spark, folder), victims, locations)


def victim_history(spark: SparkSession, folder: str) -> DataFrame:
    """What the case files said about each victim over time."""
    return persons.person_history(_stored_records(spark, folder))


def misspelled_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Victims whom the case files spell in slightly different ways."""
    return persons.misspelled_persons(_stored_records(spark, folder))


def survival_by_hospital(spark: SparkSession, folder: str) -> DataFrame:
    """How long victims survive after first suspicion, for each hospital name."""
    return epidemic.survival_by_hospital(*(read_table(spark, folder, t) for t in ("victims", "admissions", "hospitals")))


def outbreak_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which far more victims fell ill than in the days before."""
    return epidemic.outbreak_days(read_table(spark, folder, "victims"))


# --- the same results as SQL (DuckDB) --------------------------------------------------------

CASE_REPORTING_DELAYS_SQL = f"""
WITH cases AS (
  SELECT victim_first_name, victim_last_name, {duck_case_date("first_suspected_at")} AS suspected_at,
         min(CAST(try_strptime(regexp_extract(file_name, 'casos_([0-9]{{8}})', 1), '%Y%m%d') AS DATE)) AS reported_on
  FROM ({STAGED_RECORDS_SQL})
  WHERE victim_first_name IS NOT NULL AND victim_last_name IS NOT NULL AND first_suspected_at IS NOT NULL
  GROUP BY ALL
)
SELECT CAST(suspected_at AS DATE) AS suspected_on,
       date_diff('day', CAST(suspected_at AS DATE), reported_on) AS delay_days, count(*) AS cases
FROM cases WHERE reported_on IS NOT NULL GROUP BY ALL
"""

LOCATION_MOVEMENTS_SQL = """
WITH stops AS (
  SELECT DISTINCT visit_id, victim_id, location_id, arrived_at FROM visits
  WHERE victim_id IS NOT NULL AND location_id IS NOT NULL AND arrived_at IS NOT NULL
), moves AS (
  SELECT victim_id, location_id AS from_location_id,
         lead(location_id) OVER (PARTITION BY victim_id ORDER BY arrived_at, visit_id) AS to_location_id
  FROM stops
)
SELECT from_location_id, to_location_id, count(*) AS movements, count(DISTINCT victim_id) AS victims
FROM moves WHERE from_location_id <> to_location_id GROUP BY ALL
"""

TREATMENT_COURSES_SQL = """
WITH periods AS (
  SELECT DISTINCT application_id, victim_id, treatment_name, started_at, ended_at
  FROM applications JOIN treatments USING (treatment_id)
  WHERE victim_id IS NOT NULL AND treatment_name IS NOT NULL AND ended_at >= started_at
), marked AS (
  SELECT *, started_at > max(ended_at) OVER (
    PARTITION BY victim_id, treatment_name ORDER BY started_at, ended_at, application_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS apart
  FROM periods
), numbered AS (
  SELECT *, count(*) FILTER (WHERE apart) OVER (
    PARTITION BY victim_id, treatment_name ORDER BY started_at, ended_at, application_id
    ROWS UNBOUNDED PRECEDING) AS course
  FROM marked
)
SELECT victim_id, treatment_name, min(started_at) AS started_at, max(ended_at) AS ended_at, count(*) AS applications
FROM numbered GROUP BY victim_id, treatment_name, course
"""

VISIT_OVERLAP_EXPOSURE_SQL = """
WITH stays AS (
  SELECT DISTINCT location_id, victim_id, arrived_at, departed_at, coalesce(died_at > arrived_at, false) AS source
  FROM (SELECT location_id, victim_id, arrived_at, departed_at FROM visits
        UNION ALL SELECT location_id, victim_id, arrived_at, departed_at FROM crowd_visits)
  LEFT JOIN (SELECT DISTINCT victim_id, died_at FROM victims) USING (victim_id)
  WHERE location_id IS NOT NULL AND victim_id IS NOT NULL AND departed_at >= arrived_at
), days AS (
  SELECT *, greatest(arrived_at, day) AS begins, least(departed_at, day + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND) AS ends
  FROM (SELECT *, unnest(generate_series(date_trunc('day', arrived_at)::TIMESTAMP, departed_at, INTERVAL 1 DAY)) AS day FROM stays)
), sources AS (
  SELECT location_id, day, count(DISTINCT victim_id) AS source_victims FROM days WHERE source GROUP BY ALL
), exposed AS (
  SELECT v.location_id, v.day, count(DISTINCT v.victim_id) AS exposed_victims
  FROM days v JOIN days s ON s.source AND s.location_id = v.location_id AND s.day = v.day AND s.victim_id <> v.victim_id
    AND s.begins <= v.ends AND s.ends >= v.begins
  GROUP BY ALL
)
SELECT location_id, location_address, CAST(day AS DATE) AS exposure_day, source_victims,
       coalesce(exposed_victims, 0) AS exposed_victims
FROM sources LEFT JOIN exposed USING (location_id, day)
LEFT JOIN (SELECT DISTINCT location_id, location_address FROM locations) USING (location_id)
"""

SURVIVAL_BY_HOSPITAL_SQL = """
WITH followed AS (
  SELECT DISTINCT victim_id, died_at IS NOT NULL AS died,
         date_sub('day', first_suspected_at, coalesce(died_at,
           (SELECT max(greatest(first_suspected_at, confirmed_at, died_at)) FROM victims))) AS day
  FROM victims
  WHERE first_suspected_at IS NOT NULL AND coalesce(died_at >= first_suspected_at, status IS DISTINCT FROM 'Muerte')
), stays AS (
  SELECT DISTINCT hospital_name, victim_id, day, died
  FROM admissions JOIN hospitals USING (hospital_id) JOIN followed USING (victim_id) WHERE hospital_name IS NOT NULL
), days AS (
  SELECT d.hospital_name, d.day, (SELECT count(*) FROM stays s WHERE s.hospital_name = d.hospital_name AND s.day >= d.day) AS at_risk,
         count(*) AS deaths
  FROM stays d WHERE died GROUP BY d.hospital_name, d.day
)
SELECT *, product(1 - deaths / at_risk) OVER (PARTITION BY hospital_name ORDER BY day) AS survival FROM days
"""

OUTBREAK_DAYS_SQL = """
WITH days AS (
  SELECT CAST(first_suspected_at AS DATE) AS day, count(DISTINCT victim_id) AS cases
  FROM victims WHERE first_suspected_at IS NOT NULL GROUP BY 1
), before AS (
  SELECT d.day, d.cases, avg(coalesce(e.cases, 0)) AS expected, stddev_samp(coalesce(e.cases, 0)) AS spread
  FROM days d, range(3, 10) AS ago(n) LEFT JOIN days e ON e.day = d.day - CAST(n AS INTEGER)
  WHERE d.day >= (SELECT min(day) FROM days) + 9
  GROUP BY ALL
)
SELECT day, cases, expected, expected + 3 * spread AS threshold FROM before WHERE cases > expected + 3 * spread
"""

_SEEN = "(file_date, file_name, line_no)"
_STATE_SQL = ", ".join(
    f"arg_max({c}, {_SEEN}) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in persons.STATE
)
VICTIM_HISTORY_SQL = f"""
WITH dated AS (
  SELECT *, CAST(try_strptime(regexp_extract(file_name, 'casos_([0-9]{{8}})', 1), '%Y%m%d') AS DATE) AS file_date
  FROM ({STAGED_RECORDS_SQL})
), records AS (
  SELECT {", ".join(f"trim(lower(nfc_normalize({c}))) AS {c.removeprefix('victim_')}" for c in persons.IDENTITY)},
         file_date, file_name, line_no, {", ".join(persons.STATE)}
  FROM dated WHERE file_date IS NOT NULL AND victim_first_name IS NOT NULL AND victim_last_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {", ".join(FIELD_NAMES)} ORDER BY file_date, file_name, line_no) = 1
), days AS (
  SELECT d.first_name, d.last_name, d.address, d.valid_from, {_STATE_SQL}
  FROM (SELECT DISTINCT first_name, last_name, address, file_date AS valid_from FROM records) d
  JOIN records r ON r.first_name = d.first_name AND r.last_name = d.last_name
    AND r.address IS NOT DISTINCT FROM d.address AND r.file_date <= d.valid_from
  GROUP BY ALL
), states AS (
  SELECT first_name, last_name, address, valid_from,
         {", ".join(f"{duck_case_date(c)} AS {c}" for c in persons.STATE[:3])}, status
  FROM days
), changes AS (
  SELECT * FROM states
  WINDOW person AS (PARTITION BY first_name, last_name, address ORDER BY valid_from)
  QUALIFY lag(valid_from) OVER person IS NULL
    OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER person" for c in persons.STATE)}
)
SELECT first_name, last_name, address, valid_from,
       lead(valid_from) OVER (PARTITION BY first_name, last_name, address ORDER BY valid_from) AS valid_to,
       {", ".join(persons.STATE)}
FROM changes
"""
