"""Descriptive profiles of the model: conflicts, status spellings, link counts, curves.

Each profile is a grouped aggregate over one or two tables. Link tables are
aggregated per victim or per key before any join, and distinct counts are
planned by Spark as two-level aggregates, so no group has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrace.functions import is_deceased
from casetrace.functions.predicates import DEAD_STATUS
from casetrace.schema import key_of


def hospital_name_conflicts(hospitals: DataFrame) -> DataFrame:
    """Hospital names carried by more than one hospital row key, with their address count."""
    return (
        hospitals.filter(F.col("hospital_name").isNotNull())
        .groupBy("hospital_name")
        .agg(
            F.count_distinct("hospital_address").alias("addresses"),
            F.count_distinct("hospital_id").alias("hospital_ids"),
        )
        .filter(F.col("hospital_ids") > 1)
    )


def treatment_effectiveness_conflicts(treatments: DataFrame) -> DataFrame:
    """Treatment names listed with more than one general effectiveness."""
    return (
        treatments.filter(F.col("treatment_name").isNotNull())
        .groupBy("treatment_name")
        .agg(
            F.count_distinct("general_effectiveness").alias("value_count"),
            F.min("general_effectiveness").alias("lowest"),
            F.max("general_effectiveness").alias("highest"),
        )
        .filter(F.col("value_count") > 1)
    )


def death_definition_mismatch(victims: DataFrame) -> DataFrame:
    """Victims dead by status only ('status_only') or by date only ('date_only')."""
    dead_status = F.coalesce(F.col("status") == F.lit(DEAD_STATUS), F.lit(False))
    reason = F.when(dead_status & F.col("died_at").isNull(), F.lit("status_only")).when(
        ~dead_status & F.col("died_at").isNotNull(), F.lit("date_only")
    )
    return (
        victims.select("victim_id", "first_name", "last_name", "status", "died_at")
        .filter(F.col("victim_id").isNotNull())
        .dropDuplicates(["victim_id"])
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
    )


def victims_by_status(victims: DataFrame) -> DataFrame:
    """Distinct victims per exact status text, and how many of them have a death date."""
    return victims.groupBy("status").agg(
        F.count_distinct("victim_id").alias("victims"),
        F.count_distinct(F.when(F.col("died_at").isNotNull(), F.col("victim_id"))).alias("with_death_date"),
    )


def _per_victim(table: DataFrame, alias: str) -> DataFrame:
    return (
        table.filter(F.col("victim_id").isNotNull())
        .groupBy("victim_id")
        .agg(F.count(F.lit(1)).alias(alias))
    )


def victim_link_profile(
    victims: DataFrame,
    contacts: DataFrame,
    admissions: DataFrame,
    visits: DataFrame,
    applications: DataFrame,
) -> DataFrame:
    """Per victim: contacts, distinct associates, admissions, visits and applications."""
    people = (
        victims.filter(F.col("victim_id").isNotNull())
        .select("victim_id", "first_name", "last_name")
        .dropDuplicates(["victim_id"])
    )
    contact_stats = (
        contacts.filter(F.col("victim_id").isNotNull())
        .groupBy("victim_id")
        .agg(F.count(F.lit(1)).alias("contacts"), F.count_distinct("associate_id").alias("associates"))
    )
    joined = (
        people.join(contact_stats, "victim_id", "left")
        .join(_per_victim(admissions, "admissions"), "victim_id", "left")
        .join(_per_victim(visits, "visits"), "victim_id", "left")
        .join(_per_victim(applications, "applications"), "victim_id", "left")
    )
    counts = ["contacts", "associates", "admissions", "visits", "applications"]
    return joined.select(
        "victim_id",
        "first_name",
        "last_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
    )


def suspicions_by_month(victims: DataFrame) -> DataFrame:
    """The case curve: distinct victims and deceased victims per year and month of suspicion."""
    return victims.groupBy(
        F.year("first_suspected_at").cast("long").alias("year"),
        F.month("first_suspected_at").cast("long").alias("month"),
    ).agg(
        F.count_distinct("victim_id").alias("victims"),
        F.count_distinct(F.when(is_deceased(), F.col("victim_id"))).alias("deceased"),
    )


def contact_type_counts(contacts: DataFrame) -> DataFrame:
    """Contact rows and distinct victims per exact contact type (NULL included)."""
    return contacts.groupBy("contact_type").agg(
        F.count(F.lit(1)).alias("contacts"), F.count_distinct("victim_id").alias("victims")
    )


def treatment_application_counts(applications: DataFrame, treatments: DataFrame) -> DataFrame:
    """Per treatment name: applications, distinct victims and applications rated above 5."""
    return (
        applications.select("treatment_id", "victim_id", "effectiveness")
        .join(treatments.select("treatment_id", "treatment_name"), "treatment_id")
        .groupBy("treatment_name")
        .agg(
            F.count(F.lit(1)).alias("applications"),
            F.count_distinct("victim_id").alias("victims"),
            F.count_if(F.coalesce(F.col("effectiveness") > 5, F.lit(False))).alias("above_five"),
        )
    )


def associate_exposure_counts(contacts: DataFrame, victims: DataFrame, associates: DataFrame) -> DataFrame:
    """Per associate in contacts: distinct victims met and how many of them are deceased."""
    pairs = (
        contacts.filter(F.col("associate_id").isNotNull() & F.col("victim_id").isNotNull())
        .select("associate_id", "victim_id")
        .distinct()
    )
    dead = victims.filter(is_deceased()).select("victim_id").distinct().withColumn("_dead", F.lit(1))
    per_associate = (
        pairs.join(dead, "victim_id", "left")
        .groupBy("associate_id")
        .agg(F.count(F.lit(1)).alias("victims"), F.count("_dead").alias("deceased"))
    )
    # Associates that appear only with a NULL victim_id still get a row, with 0 victims.
    every = contacts.filter(F.col("associate_id").isNotNull()).select("associate_id").distinct()
    names = associates.select("associate_id", "first_name", "last_name").dropDuplicates(["associate_id"])
    return (
        every.join(per_associate, "associate_id", "left")
        .join(names, "associate_id", "left")
        .select(
            "associate_id",
            "first_name",
            "last_name",
            F.coalesce(F.col("victims"), F.lit(0)).cast("long").alias("victims"),
            F.coalesce(F.col("deceased"), F.lit(0)).cast("long").alias("deceased"),
        )
    )


def namesake_fanout(victims: DataFrame) -> DataFrame:
    """Victim names shared by several victim keys, with their distinct addresses."""
    return (
        victims.filter(F.col("first_name").isNotNull() & F.col("last_name").isNotNull())
        .groupBy("first_name", "last_name")
        .agg(F.count_distinct("victim_id").alias("victims"), F.count_distinct("address").alias("addresses"))
        .filter(F.col("victims") > 1)
    )


def scan_table(table: DataFrame, name: str) -> DataFrame:
    """A model table in full, ordered by its key (NULLs last)."""
    return table.orderBy(F.col(key_of(name)).asc_nulls_last())


def sample_rows(table: DataFrame, fraction: float = 0.01, seed: int = 20200302) -> DataFrame:
    """Bernoulli sample: each row, copies included, is kept with probability ``fraction``.

    A row is chosen by a hash of its values and of its number among its copies,
    so the sample does not depend on how the table's files are divided.
    """
    copy = F.row_number().over(Window.partitionBy(*table.columns).orderBy(F.lit(1)))
    steps = 1 << 40
    chosen = F.pmod(F.xxhash64(F.lit(seed), *table.columns, "_copy"), F.lit(steps)) < F.lit(int(fraction * steps))
    return table.withColumn("_copy", copy).filter(chosen).drop("_copy")


def contact_period_anomalies(contacts: DataFrame) -> DataFrame:
    """Per contact type: contact rows whose end precedes their start, out of those with both times."""
    timed = contacts.filter(F.col("started_at").isNotNull() & F.col("ended_at").isNotNull())
    return timed.groupBy("contact_type").agg(
        F.count(F.lit(1)).alias("timed_contacts"),
        F.count_if(F.col("ended_at") < F.col("started_at")).alias("inverted"),
        F.min(F.when(F.col("ended_at") < F.col("started_at"), F.col("started_at"))).alias("first_inverted_start"),
    ).filter(F.col("inverted") > 0)


def admission_totals(victims: DataFrame, admissions: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Admitted victims, and how many of them died, by each mix of hospital name, status and month of suspicion.

    ``grouped_by`` names the columns that a row is for, comma-joined, and is empty for the grand total;
    the other columns are NULL there. A victim counts once in each row, even if several hospitals of the
    row admitted them. Admissions without a known victim or hospital don't count; without any, there is no row.

    A victim has one status and one month, so only hospitals overlap. Victims are therefore counted once per
    hospital and once over all hospitals; the totals then add up these counts instead of repeating the rows.
    """
    people = (
        victims.filter(F.col("victim_id").isNotNull())
        .dropDuplicates(["victim_id"])
        .select(
            "victim_id",
            "status",
            F.trunc("first_suspected_at", "month").alias("month"),
            F.coalesce(is_deceased(), F.lit(False)).cast("long").alias("died"),
        )
    )
    stays = (
        admissions.select("hospital_id", "victim_id")
        .join(hospitals.select("hospital_id", "hospital_name"), "hospital_id")
        .select("hospital_name", "victim_id")
        .distinct()
    )

    def totals(people_counted: DataFrame, *hospital: str) -> DataFrame:
        counts = people_counted.groupBy(*hospital, "status", "month").agg(
            F.count(F.lit(1)).alias("victims"), F.sum("died").alias("deaths")
        )
        columns = [F.col(c) for c in (*hospital, "status", "month")]
        named = [F.when(F.grouping(c) == 0, F.lit(c)) for c in ("status", "month")]
        sets = [[*columns[: len(hospital)], *rest] for rest in ([], columns[-2:-1], columns[-1:], columns[-2:])]
        return counts.groupingSets(sets, *columns).agg(
            F.concat_ws(",", *map(F.lit, hospital), *named).alias("grouped_by"),
            F.sum("victims").alias("victims"),
            F.sum("deaths").alias("deaths"),
        )

    per_hospital = totals(stays.join(people, "victim_id"), "hospital_name")
    overall = totals(people.join(stays, "victim_id", "left_semi"))
    return per_hospital.unionByName(overall, allowMissingColumns=True).select(
        "grouped_by", "hospital_name", "status", "month", "victims", "deaths"
    )
