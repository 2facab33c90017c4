"""The course of the epidemic: survival after suspicion, and days with unusually many cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def survival_by_hospital(victims: DataFrame, admissions: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Survival after first suspicion among the victims of each hospital name (Kaplan-Meier estimate).

    Victims who were alive when the records end count as at risk until then. Victims without a first
    suspicion, those who died before it, and those with the status 'Muerte' but no date of death are
    left out. Returns hospital_name, day, at_risk, deaths and survival, for each number of whole days
    after which someone died. Copies of a row count once.
    """
    records_end = victims.agg(F.max(F.greatest("first_suspected_at", "confirmed_at", "died_at"))).scalar()
    until = F.coalesce("died_at", records_end)
    followed = (
        victims.where("first_suspected_at is not null and (died_at >= first_suspected_at or died_at is null)")
        .where("died_at is not null or status is null or status != 'Muerte'")
        .select(
            "victim_id",
            F.timestamp_diff("DAY", "first_suspected_at", until).alias("day"),
            F.col("died_at").isNotNull().alias("died"),
        )
        .distinct()
    )
    names = hospitals.where("hospital_name is not null").select("hospital_id", "hospital_name")
    stays = admissions.select("hospital_id", "victim_id").distinct().join(names, "hospital_id").select("hospital_name", "victim_id").distinct()
    days = (
        stays.join(followed, "victim_id")
        .groupBy("hospital_name", "day")
        .agg(F.count(F.lit(1)).alias("left"), F.count_if("died").alias("deaths"))
    )
    # from here on, a hospital has at most one row for each number of days
    in_order = Window.partitionBy("hospital_name").orderBy("day")
    at_risk = F.sum("left").over(in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    survived = F.product(1 - F.col("deaths") / F.col("at_risk")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return (
        days.withColumn("at_risk", at_risk)
        .withColumn("survival", survived)
        .where("deaths > 0")
        .select("hospital_name", "day", "at_risk", "deaths", "survival")
    )


def outbreak_days(victims: DataFrame) -> DataFrame:
    """Days on which more victims fell ill than expected from the seven days that end three days before.

    Returns day, cases (distinct victims), expected (the mean of those seven days, without cases as 0)
    and threshold (three standard deviations above it). The first nine days of the records can't be
    compared. Copies of a row count once.
    """
    days = (
        victims.where("first_suspected_at is not null")
        .groupBy(F.to_date("first_suspected_at").alias("day"))
        .agg(F.count_distinct("victim_id").alias("cases"))
    )
    # each day counts for the days 3 to 9 days later, so no window has to pass over all days
    later = F.explode(F.sequence(F.date_add("day", 3), F.date_add("day", 9)))
    before = days.select(later.alias("day"), "cases").groupBy("day").agg(
        F.sum("cases").alias("total"), F.sum(F.col("cases") * F.col("cases")).alias("squares")
    )
    total, squares = (F.coalesce(c, F.lit(0)) for c in ("total", "squares"))
    spread = 7 * squares - total * total  # 42 times the variance, in whole numbers
    above = 7 * F.col("cases") - total
    first = days.agg(F.min("day")).scalar()
    return (
        days.join(before, "day", "left")
        .where((F.col("day") >= F.date_add(first, 9)) & (above > 0) & (2 * above * above > 21 * spread))
        .select("day", "cases", (total / 7).alias("expected"), (total / 7 + 3 * F.sqrt(spread / 42)).alias("threshold"))
    )
