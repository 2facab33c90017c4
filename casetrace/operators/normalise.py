"""Normalising staged case records into the nine keyed model tables.

Entities are the distinct attribute combinations found in the records. Links
are found by matching a record's people, hospital, treatment or place back to
the entity tables the way the original model did: victims by first and last
name only (so every namesake receives the record's links), hospitals and
treatments by name only, associates by both names and locations by address.
NULL never matches. Each link table is the distinct set of matched rows.

Every job projects and deduplicates the records before joining, so a record
repeated many times - or a victim holding a large share of all records - is
joined once per distinct combination rather than once per copy. The entity
tables have unique keys, and a key stands for one name, so distinct records
give distinct links: the many links of namesakes are never compared again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrace.functions import parse_case_date
from casetrace.operators.keys import assign_keys


def _date(name: str, alias: str | None = None):
    return parse_case_date(F.col(name)).alias(alias or name)


def victim_rows(staged: DataFrame) -> DataFrame:
    """Distinct victim descriptions, dates parsed first (no key yet)."""
    return staged.select(
        F.col("victim_first_name").alias("first_name"),
        F.col("victim_last_name").alias("last_name"),
        F.col("victim_address").alias("address"),
        _date("first_suspected_at"),
        _date("confirmed_at"),
        _date("died_at"),
        F.col("status"),
    ).distinct()


def build_victims(staged: DataFrame) -> DataFrame:
    """One keyed row per distinct victim description, dates parsed first."""
    return assign_keys(victim_rows(staged), "victim_id")


def associate_rows(staged: DataFrame) -> DataFrame:
    """Distinct associate (first name, last name) pairs."""
    return staged.select(
        F.col("associate_first_name").alias("first_name"),
        F.col("associate_last_name").alias("last_name"),
    ).distinct()


def build_associates(staged: DataFrame) -> DataFrame:
    """One keyed row per distinct associate (first name, last name)."""
    return assign_keys(associate_rows(staged), "associate_id")


def hospital_rows(staged: DataFrame) -> DataFrame:
    """Distinct (hospital name, address) pairs."""
    return staged.select("hospital_name", "hospital_address").distinct()


def build_hospitals(staged: DataFrame) -> DataFrame:
    """One keyed row per distinct (hospital name, address)."""
    return assign_keys(hospital_rows(staged), "hospital_id")


def location_rows(staged: DataFrame) -> DataFrame:
    """Distinct visited addresses."""
    return staged.select("location_address").distinct()


def build_locations(staged: DataFrame) -> DataFrame:
    """One keyed row per distinct visited address."""
    return assign_keys(location_rows(staged), "location_id")


def treatment_rows(staged: DataFrame) -> DataFrame:
    """Distinct (treatment name, general effectiveness) pairs."""
    return staged.select("treatment_name", "general_effectiveness").distinct()


def build_treatments(staged: DataFrame) -> DataFrame:
    """One keyed row per distinct (treatment name, general effectiveness)."""
    return assign_keys(treatment_rows(staged), "treatment_id")


def _victims_by_name(victims: DataFrame) -> DataFrame:
    return victims.select(
        "victim_id",
        F.col("first_name").alias("victim_first_name"),
        F.col("last_name").alias("victim_last_name"),
    ).filter(F.col("victim_first_name").isNotNull() & F.col("victim_last_name").isNotNull())


_VICTIM_NAME = ["victim_first_name", "victim_last_name"]


def contact_rows(staged: DataFrame, victims: DataFrame, associates: DataFrame) -> DataFrame:
    """Distinct link rows before keys: victim-to-associate contacts, victims matched by name (namesakes fan out)."""
    records = (
        staged.select(
            *_VICTIM_NAME,
            "associate_first_name",
            "associate_last_name",
            _date("contact_started_at", "started_at"),
            _date("contact_ended_at", "ended_at"),
            _date("met_at"),
            "contact_type",
        )
        .filter(
            F.col("victim_first_name").isNotNull()
            & F.col("victim_last_name").isNotNull()
            & F.col("associate_first_name").isNotNull()
            & F.col("associate_last_name").isNotNull()
        )
        .distinct()
    )
    people = associates.select(
        "associate_id",
        F.col("first_name").alias("associate_first_name"),
        F.col("last_name").alias("associate_last_name"),
    )
    rows = (
        records.join(people, ["associate_first_name", "associate_last_name"])
        .join(_victims_by_name(victims), _VICTIM_NAME)
        .select("victim_id", "associate_id", "started_at", "ended_at", "met_at", "contact_type")
    )
    return rows


def build_contacts(staged: DataFrame, victims: DataFrame, associates: DataFrame) -> DataFrame:
    """Victim-to-associate contacts, victims matched by name (namesakes fan out)."""
    return assign_keys(contact_rows(staged, victims, associates), "contact_id")


def admission_rows(staged: DataFrame, victims: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Distinct link rows before keys: hospital admissions, victims by name and hospitals by name only."""
    records = (
        staged.select(*_VICTIM_NAME, "hospital_name")
        .filter(
            F.col("victim_first_name").isNotNull()
            & F.col("victim_last_name").isNotNull()
            & F.col("hospital_name").isNotNull()
        )
        .distinct()
    )
    rows = (
        records.join(hospitals.select("hospital_id", "hospital_name"), "hospital_name")
        .join(_victims_by_name(victims), _VICTIM_NAME)
        .select("hospital_id", "victim_id")
    )
    return rows


def build_admissions(staged: DataFrame, victims: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Hospital admissions, victims by name and hospitals by name only."""
    return assign_keys(admission_rows(staged, victims, hospitals), "admission_id")


def visit_rows(staged: DataFrame, victims: DataFrame, locations: DataFrame) -> DataFrame:
    """Distinct link rows before keys: location visits, victims by name and locations by address."""
    records = (
        staged.select(
            *_VICTIM_NAME, "location_address", _date("arrived_at"), _date("departed_at")
        )
        .filter(
            F.col("victim_first_name").isNotNull()
            & F.col("victim_last_name").isNotNull()
            & F.col("location_address").isNotNull()
        )
        .distinct()
    )
    rows = (
        records.join(locations.select("location_id", "location_address"), "location_address")
        .join(_victims_by_name(victims), _VICTIM_NAME)
        .select("location_id", "victim_id", "arrived_at", "departed_at")
    )
    return rows


def build_visits(staged: DataFrame, victims: DataFrame, locations: DataFrame) -> DataFrame:
    """Location visits, victims by name and locations by address."""
    return assign_keys(visit_rows(staged, victims, locations), "visit_id")


def application_rows(staged: DataFrame, victims: DataFrame, treatments: DataFrame) -> DataFrame:
    """Distinct link rows before keys: treatment applications, victims by name and treatments by name only."""
    records = (
        staged.select(
            *_VICTIM_NAME,
            "treatment_name",
            _date("treatment_started_at", "started_at"),
            _date("treatment_ended_at", "ended_at"),
            "effectiveness",
        )
        .filter(
            F.col("victim_first_name").isNotNull()
            & F.col("victim_last_name").isNotNull()
            & F.col("treatment_name").isNotNull()
        )
        .distinct()
    )
    rows = (
        records.join(treatments.select("treatment_id", "treatment_name"), "treatment_name")
        .join(_victims_by_name(victims), _VICTIM_NAME)
        .select("treatment_id", "victim_id", "started_at", "ended_at", "effectiveness")
    )
    return rows


def build_applications(staged: DataFrame, victims: DataFrame, treatments: DataFrame) -> DataFrame:
    """Treatment applications, victims by name and treatments by name only."""
    return assign_keys(application_rows(staged, victims, treatments), "application_id")
