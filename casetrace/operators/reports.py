"""The outbreak reports, as DataFrame plans over the model tables.

Tables are used as they stand: a repeated row joins, and counts, once per
copy, and inner equality joins drop NULL and orphan keys. Names are the pair
(first_name, last_name); grouping treats NULL as one value; text filters are
exact and case-sensitive.

Where a report counts rows across a join, the link tables are first
aggregated per key (map-side partial aggregation), so the joins carry one row
per victim or hospital instead of one per link row, and a victim holding a
large share of the links does not turn into one oversized task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrace.functions import is_deceased

NAME = ["first_name", "last_name"]
# Parts into which one victim's visits, and applications, are counted before they are paired.
PAIR_PARTS = 32


def _copies(table: DataFrame, key: str, alias: str = "copies") -> DataFrame:
    """Rows per key value: how many times a key's row joins."""
    return table.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(alias))


def deaths_by_hospital(victims: DataFrame, admissions: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Admissions of deceased victims per hospital name and address.

    ``deaths`` counts admissions whose victim has a non-NULL status, so a
    hospital whose dead victims only have a death date reports 0.
    """
    dead = victims.filter(is_deceased()).select("victim_id", "status")
    per_hospital = (
        admissions.select("hospital_id", "victim_id")
        .join(dead, "victim_id")
        .groupBy("hospital_id")
        .agg(F.count("status").alias("deaths"))
    )
    return (
        per_hospital.join(hospitals.select("hospital_id", "hospital_name", "hospital_address"), "hospital_id")
        .groupBy("hospital_name", "hospital_address")
        .agg(F.sum("deaths").cast("long").alias("deaths"))
        .orderBy(F.col("deaths").desc())
    )


def effective_treatments(
    victims: DataFrame,
    applications: DataFrame,
    treatments: DataFrame,
    treatment: str = "Transfusiones de sangre",
    status: str = "En cuarentena",
    above: int = 5,
) -> DataFrame:
    """One row per application of ``treatment`` rated above ``above`` to a victim in ``status``."""
    chosen = treatments.filter(F.col("treatment_name") == treatment).select("treatment_id", "treatment_name")
    apps = applications.filter(F.col("effectiveness") > above).select("victim_id", "treatment_id", "effectiveness")
    people = victims.filter(F.col("status") == status).select("victim_id", *NAME, "status")
    return (
        apps.join(chosen, "treatment_id")
        .join(people, "victim_id")
        .select(*NAME, "status", "treatment_name", "effectiveness")
        .orderBy(F.col("effectiveness").desc())
    )


def _distinct_associates(victims: DataFrame, contacts: DataFrame, above: int) -> DataFrame:
    pairs = contacts.filter(F.col("associate_id").isNotNull()).select("victim_id", "associate_id").distinct()
    groups = victims.select("victim_id", *NAME, "address").distinct()
    return (
        pairs.join(groups, "victim_id")
        .groupBy(*NAME, "address")
        .agg(F.count_distinct("associate_id").alias("associates"))
        .filter(F.col("associates") > above)
    )


def deceased_with_many_associates(victims: DataFrame, contacts: DataFrame, above: int = 3) -> DataFrame:
    """Deceased victims, by name and address, with more than ``above`` distinct associates."""
    return _distinct_associates(victims.filter(is_deceased()), contacts, above).orderBy(
        F.col("associates").desc()
    )


def victims_by_contact_type(
    victims: DataFrame,
    contacts: DataFrame,
    status: str = "Suspendido",
    contact_type: str = "Beso",
    above: int = 2,
) -> DataFrame:
    """Victims in ``status`` with more than ``above`` distinct associates met by ``contact_type``.

    Grouped by name and address but output without the address, so two
    addresses of one name give two rows.
    """
    return (
        _distinct_associates(
            victims.filter(F.col("status") == status),
            contacts.filter(F.col("contact_type") == contact_type),
            above,
        )
        .select(*NAME, "associates")
        .orderBy(F.col("associates").desc())
    )


def top_treatment_recipients(
    victims: DataFrame,
    applications: DataFrame,
    treatments: DataFrame,
    treatment: str = "Oxigeno",
    k: int = 5,
) -> DataFrame:
    """The ``k`` victim names with the most applications of ``treatment``.

    Ties go to the smaller first name, then last name (NULLs last).
    """
    chosen = treatments.filter(F.col("treatment_name") == treatment).select("treatment_id")
    per_victim = (
        applications.select("victim_id", "treatment_id")
        .join(chosen, "treatment_id")
        .groupBy("victim_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_victim.join(victims.select("victim_id", *NAME), "victim_id")
        .groupBy(*NAME)
        .agg(F.sum("n").cast("long").alias("applications"))
        .orderBy(
            F.col("applications").desc(),
            F.col("first_name").asc_nulls_last(),
            F.col("last_name").asc_nulls_last(),
        )
        .limit(k)
    )


def deaths_by_location_and_treatment(
    victims: DataFrame,
    applications: DataFrame,
    treatments: DataFrame,
    visits: DataFrame,
    locations: DataFrame,
    location: str = "1987 Delphine Well",
    treatment: str = "Manejo de la presion arterial",
) -> DataFrame:
    """Victims with a death date who visited ``location`` and had ``treatment``.

    One row per (victim row, application, treatment row, visit, location row)
    combination, as the report lists every pair. The joins carry counts only; the
    equal rows of a pair of counts are written out afterwards, spread over all tasks.
    """

    def counted(links: DataFrame, chosen: DataFrame, key: str, label: str, moment: str, count: str) -> DataFrame:
        part = F.pmod(F.xxhash64(moment), F.lit(PAIR_PARTS)).alias(f"{count}_part")
        return links.join(chosen.select(key, label), key).groupBy("victim_id", label, part).agg(F.count(F.lit(1)).alias(count))

    dead = victims.filter(F.col("died_at").isNotNull()).select("victim_id", *NAME, "died_at")
    given = treatments.filter(F.col("treatment_name") == treatment)
    place = locations.filter(F.col("location_address") == location)
    apps = counted(applications, given, "treatment_id", "treatment_name", "started_at", "applications")
    stays = counted(visits, place, "location_id", "location_address", "arrived_at", "visits")
    parts = int(victims.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = [*NAME, "died_at", "location_address", "treatment_name"]
    return (
        dead.join(apps, "victim_id")
        .join(stays, "victim_id")
        .repartition(parts, "victim_id", "applications_part", "visits_part")
        .select(*columns, "visits", F.explode(F.sequence(F.lit(1).cast("long"), "applications")))
        .select(*columns, F.explode(F.sequence(F.lit(1).cast("long"), "visits")))
        .select(*columns)
    )


def _applications_per_victim(applications: DataFrame, treatments: DataFrame) -> DataFrame:
    """Application rows per victim_id, counting only applications whose treatment exists."""
    return (
        applications.select("victim_id", "treatment_id")
        .join(treatments.select("treatment_id"), "treatment_id")
        .groupBy("victim_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def victims_with_n_applications(
    victims: DataFrame, applications: DataFrame, treatments: DataFrame, n: int = 2
) -> DataFrame:
    """Victim rows with exactly ``n`` application rows (even of the same treatment)."""
    counts = _applications_per_victim(applications, treatments)
    how = "left" if n == 0 else "inner"
    return (
        victims.select("victim_id", *NAME, "address")
        .join(counts, "victim_id", how)
        .filter(F.coalesce(F.col("n"), F.lit(0)) == n)
        .select(*NAME, "address")
        .orderBy(F.col("first_name").asc_nulls_last())
    )


def isolated_inpatients(
    victims: DataFrame,
    contacts: DataFrame,
    admissions: DataFrame,
    applications: DataFrame,
    associates_below: int = 2,
    treatments: int = 2,
) -> DataFrame:
    """Hospitalised victims with few associates and exactly ``treatments`` distinct treatments.

    A victim takes part when it has a contact, an admission and an
    application. The two distinct counts are aggregated separately and joined
    on the (NULL-safe) group key, so no contact x application product is built.
    """
    group = [*NAME, "address"]
    taking_part = (
        victims.select("victim_id", *group)
        .distinct()
        .join(contacts.select("victim_id").distinct(), "victim_id", "left_semi")
        .join(admissions.select("victim_id").distinct(), "victim_id", "left_semi")
        .join(applications.select("victim_id").distinct(), "victim_id", "left_semi")
    )
    assoc = (
        contacts.filter(F.col("associate_id").isNotNull())
        .select("victim_id", "associate_id")
        .distinct()
        .join(taking_part, "victim_id")
        .groupBy(*group)
        .agg(F.count_distinct("associate_id").alias("associates"))
    )
    treat = (
        applications.filter(F.col("treatment_id").isNotNull())
        .select("victim_id", "treatment_id")
        .distinct()
        .join(taking_part, "victim_id")
        .groupBy(*group)
        .agg(F.count_distinct("treatment_id").alias("treatments"))
    )
    groups = taking_part.select(*group).distinct()
    a, t, g = assoc.alias("a"), treat.alias("t"), groups.alias("g")
    on_a = [F.col(f"g.{c}").eqNullSafe(F.col(f"a.{c}")) for c in group]
    on_t = [F.col(f"g.{c}").eqNullSafe(F.col(f"t.{c}")) for c in group]
    joined = g.join(a, on_a, "left").join(t, on_t, "left")
    result = joined.select(
        *[F.col(f"g.{c}").alias(c) for c in group],
        F.coalesce(F.col("a.associates"), F.lit(0)).cast("long").alias("associates"),
        F.coalesce(F.col("t.treatments"), F.lit(0)).cast("long").alias("treatments"),
    )
    return result.filter(
        (F.col("associates") < associates_below) & (F.col("treatments") == treatments)
    ).orderBy(F.col("first_name").desc_nulls_first())


def _count_thresholds(applications: DataFrame):
    """Max and min application rows per victim_id (NULL and orphan ids are groups too)."""
    per_victim = applications.groupBy("victim_id").agg(F.count(F.lit(1)).alias("c"))
    # One scalar subquery carries both thresholds.
    bounds = per_victim.select(F.struct(F.max("c").alias("most"), F.min("c").alias("fewest"))).scalar()
    return bounds.getField("most"), bounds.getField("fewest")


def _joined_counts(victims: DataFrame, applications: DataFrame, treatments: DataFrame, group: list[str]) -> DataFrame:
    counts = _applications_per_victim(applications, treatments)
    return (
        victims.select("victim_id", *group)
        .join(counts, "victim_id")
        .groupBy(*group)
        .agg(F.sum("n").cast("long").alias("applications"))
    )


def treatment_extremes(victims: DataFrame, applications: DataFrame, treatments: DataFrame) -> DataFrame:
    """Victims by name and first-suspicion time whose count hits the per-victim max or min.

    The thresholds are single values computed once as scalar subqueries.
    """
    most, fewest = _count_thresholds(applications)
    grouped = _joined_counts(victims, applications, treatments, [*NAME, "first_suspected_at"])
    return (
        grouped.filter((F.col("applications") == most) | (F.col("applications") == fewest))
        .select(*NAME, F.month("first_suspected_at").cast("long").alias("month"), "applications")
        .orderBy(F.col("applications").desc())
    )


def treatment_extremes_by_name(victims: DataFrame, applications: DataFrame, treatments: DataFrame) -> DataFrame:
    """Victim names whose application count hits the per-victim max or min."""
    most, fewest = _count_thresholds(applications)
    grouped = _joined_counts(victims, applications, treatments, NAME)
    return grouped.filter(
        (F.col("applications") == most) | (F.col("applications") == fewest)
    ).orderBy(F.col("applications").desc())


def suspicion_months(victims: DataFrame) -> DataFrame:
    """Every victim row's name and month (1-12) of first suspicion."""
    return victims.select(*NAME, F.month("first_suspected_at").cast("long").alias("month"))


def hospital_share(
    victims: DataFrame, admissions: DataFrame, hospitals: DataFrame, denominator: int = 366
) -> DataFrame:
    """Admitted victims per hospital name and their share of a fixed ``denominator``, in percent."""
    per_hospital = (
        admissions.select("hospital_id", "victim_id")
        .join(_copies(victims, "victim_id", "m"), "victim_id")
        .groupBy("hospital_id")
        .agg(F.sum("m").alias("n"))
    )
    return (
        per_hospital.join(hospitals.select("hospital_id", "hospital_name"), "hospital_id")
        .groupBy("hospital_name")
        .agg(F.sum("n").cast("long").alias("victims"))
        .select(
            "hospital_name",
            "victims",
            (F.col("victims").cast("double") / F.lit(float(denominator)) * F.lit(100.0)).alias("pct"),
        )
        .orderBy(F.col("hospital_name").asc_nulls_last())
    )


def top_contact_type_by_hospital(
    victims: DataFrame, contacts: DataFrame, admissions: DataFrame, hospitals: DataFrame
) -> DataFrame:
    """The most frequent contact type among each hospital name's victims.

    Every contact row of a victim pairs with every admission row of that
    victim; the pairs are counted as products of per-victim counts instead of
    being materialised. Ties go to the smallest type by code point.
    """
    typed = (
        contacts.filter(F.col("contact_type").isNotNull() & F.col("victim_id").isNotNull())
        .groupBy("victim_id", "contact_type")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    admitted = (
        admissions.filter(F.col("victim_id").isNotNull())
        .groupBy("victim_id", "hospital_id")
        .agg(F.count(F.lit(1)).alias("a"))
    )
    per_victim = typed.join(_copies(victims, "victim_id", "m"), "victim_id")
    per_hospital = (
        per_victim.join(admitted, "victim_id")
        .groupBy("hospital_id", "contact_type")
        .agg(F.sum(F.col("c") * F.col("a") * F.col("m")).alias("cases"))
    )
    by_name = (
        per_hospital.join(hospitals.select("hospital_id", "hospital_name"), "hospital_id")
        .groupBy("hospital_name", "contact_type")
        .agg(F.sum("cases").cast("long").alias("cases"))
    )
    best = Window.partitionBy("hospital_name").orderBy(F.col("cases").desc(), F.col("contact_type").asc())
    return (
        by_name.withColumn("_rank", F.row_number().over(best))
        .filter(F.col("_rank") == 1)
        .select("hospital_name", "contact_type", "cases")
    )
