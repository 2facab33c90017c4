"""The outbreak reports over a model folder, each with its SQL statement.

Every function reads the model tables it needs from ``folder`` and returns the
report as a lazy DataFrame with the report's default parameters; the
DataFrame-level versions in :mod:`casetrace.operators.reports` take the
parameters explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casetrace.operators import reports as R
from casetrace.sources.model import read_table


def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def deaths_by_hospital(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions of deceased victims per hospital name and address."""
    return R.deaths_by_hospital(*_t(spark, folder, "victims", "admissions", "hospitals"))


def effective_treatments(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined victims' blood transfusions rated above 5, one row per application."""
    return R.effective_treatments(*_t(spark, folder, "victims", "applications", "treatments"))


def deceased_with_many_associates(spark: SparkSession, folder: str) -> DataFrame:
    """Deceased victims with more than three distinct associates."""
    return R.deceased_with_many_associates(*_t(spark, folder, "victims", "contacts"))


def victims_by_contact_type(spark: SparkSession, folder: str) -> DataFrame:
    """Suspended victims with more than two distinct associates met by a kiss."""
    return R.victims_by_contact_type(*_t(spark, folder, "victims", "contacts"))


def top_treatment_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """The five victim names that received oxygen most often."""
    return R.top_treatment_recipients(*_t(spark, folder, "victims", "applications", "treatments"))


def deaths_by_location_and_treatment(spark: SparkSession, folder: str) -> DataFrame:
    """Victims with a death date who visited the given address and had the given treatment."""
    return R.deaths_by_location_and_treatment(
        *_t(spark, folder, "victims", "applications", "treatments", "visits", "locations")
    )


def victims_with_n_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Victims with exactly two application rows."""
    return R.victims_with_n_applications(*_t(spark, folder, "victims", "applications", "treatments"))


def isolated_inpatients(spark: SparkSession, folder: str) -> DataFrame:
    """Hospitalised victims with under two associates and exactly two distinct treatments."""
    return R.isolated_inpatients(
        *_t(spark, folder, "victims", "contacts", "admissions", "applications")
    )


def treatment_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Victims, with the month of first suspicion, whose application count is extreme."""
    return R.treatment_extremes(*_t(spark, folder, "victims", "applications", "treatments"))


def suspicion_months(spark: SparkSession, folder: str) -> DataFrame:
    """Every victim's name with the month the case was first suspected."""
    return R.suspicion_months(*_t(spark, folder, "victims"))


def treatment_extremes_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Victim names whose application count is extreme."""
    return R.treatment_extremes_by_name(*_t(spark, folder, "victims", "applications", "treatments"))


def hospital_share(spark: SparkSession, folder: str) -> DataFrame:
    """Admitted victims per hospital name, as a percentage of 366."""
    return R.hospital_share(*_t(spark, folder, "victims", "admissions", "hospitals"))


def top_contact_type_by_hospital(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent contact type among each hospital name's victims."""
    return R.top_contact_type_by_hospital(
        *_t(spark, folder, "victims", "contacts", "admissions", "hospitals")
    )
