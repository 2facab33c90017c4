"""Tracing cases over time: late reports, transmissions, movements and treatment courses.

One victim may hold a large share of all rows. Where rows must be put in order, they are ordered
within short stretches of time first; only one row for each stretch meets the others of its victim.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetrace.functions import parse_case_date
from casetrace.sources.case_files import file_name_date


def reporting_delays(staged: DataFrame) -> DataFrame:
    """(suspected_on, delay_days, cases): days from first suspicion to the first file with the case.

    A case is a distinct victim name and moment of first suspicion. Files without a valid date in
    their name are left out.
    """
    first_report = (
        staged.select(
            "victim_first_name",
            "victim_last_name",
            "first_suspected_at",
            F.try_to_date(file_name_date("file_name"), "yyyyMMdd").alias("reported_on"),
        )
        .dropna()
        .withColumn("first_suspected_at", parse_case_date(F.col("first_suspected_at")))
        .groupBy("victim_first_name", "victim_last_name", "first_suspected_at")
        .agg(F.min("reported_on").alias("reported_on"))
    )
    suspected_on = F.to_date("first_suspected_at")
    return first_report.groupBy(
        suspected_on.alias("suspected_on"), F.date_diff("reported_on", suspected_on).cast("long").alias("delay_days")
    ).agg(F.count(F.lit(1)).alias("cases"))


def possible_transmissions(contacts: DataFrame, associates: DataFrame, victims: DataFrame) -> DataFrame:
    """Associates who were first suspected as victims at or after a contact with a victim.

    People are matched by exact first and last name, so every namesake counts. Returns victim_id,
    associate_id, later_victim_id, contacts and last_contact_at. Copies of a row count once.
    """
    names = ["first_name", "last_name"]
    later = victims.select(F.col("victim_id").alias("later_victim_id"), *names, "first_suspected_at").dropna().distinct()
    became = associates.select("associate_id", *names).distinct().join(later, names).drop(*names)
    return (
        contacts.select("contact_id", "victim_id", "associate_id", "started_at")
        .dropna()
        .distinct()
        .join(became, "associate_id")
        .where("later_victim_id != victim_id and first_suspected_at >= started_at")
        .groupBy("victim_id", "associate_id", "later_victim_id")
        .agg(F.count(F.lit(1)).alias("contacts"), F.max("started_at").alias("last_contact_at"))
    )


def location_movements(visits: DataFrame) -> DataFrame:
    """How often victims went from one location to the next: movements and distinct victims.

    Visits are ordered by arrival, then by key. Two visits in a row to one location are no movement.
    """
    stops = (
        visits.select("victim_id", "arrived_at", "visit_id", "location_id")
        .dropna()
        .distinct()
        .withColumn("hour", F.date_trunc("hour", "arrived_at"))
    )
    within = Window.partitionBy("victim_id", "hour").orderBy("arrived_at", "visit_id")
    moves = stops.select("victim_id", F.col("location_id").alias("from"), F.lead("location_id").over(within).alias("to"))
    stop = F.struct("arrived_at", "visit_id", "location_id")
    hours = stops.groupBy("victim_id", "hour").agg(F.min(stop).alias("first"), F.max(stop).alias("last"))
    onward = F.lead("first.location_id").over(Window.partitionBy("victim_id").orderBy("hour"))
    moves = moves.union(hours.select("victim_id", "last.location_id", onward))
    return (
        moves.where(F.col("from") != F.col("to"))
        .groupBy("from", "to", "victim_id")
        .agg(F.count(F.lit(1)).alias("movements"))
        .groupBy(F.col("from").alias("from_location_id"), F.col("to").alias("to_location_id"))
        .agg(F.sum("movements").alias("movements"), F.count(F.lit(1)).alias("victims"))
    )


def _join_periods(periods: DataFrame, keys: Sequence[str], *totals: Column) -> DataFrame:
    """Join periods of equal ``keys`` that share an instant; ``totals`` are computed over the joined ones."""
    earlier = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    apart = F.col("started_at") > F.max("ended_at").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    course = F.count_if("apart").over(earlier.rowsBetween(Window.unboundedPreceding, 0))
    return (
        periods.withColumn("apart", apart)
        .withColumn("course", course)
        .groupBy(*keys, "course")
        .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), *totals)
        .drop("course")
    )


def treatment_courses(applications: DataFrame, treatments: DataFrame) -> DataFrame:
    """Join each victim's overlapping applications of a treatment name into courses.

    Periods include both ends. Applications that end before they start are left out, as are those
    with a null victim, time or treatment name. Copies of a row count once.
    """
    periods = (
        applications.select("application_id", "treatment_id", "victim_id", "started_at", "ended_at")
        .dropna()
        .where("ended_at >= started_at")
        .distinct()
        .join(treatments.select("treatment_id", "treatment_name").dropna().distinct(), "treatment_id")
        .select("victim_id", "treatment_name", "started_at", "ended_at", F.lit(1).cast("long").alias("applications"))
    )
    keys = ["victim_id", "treatment_name"]
    applied = F.sum("applications").alias("applications")
    daily = _join_periods(periods.withColumn("day", F.to_date("started_at")), [*keys, "day"], applied)
    return _join_periods(daily.drop("day"), keys, applied)


def _days(periods: DataFrame) -> DataFrame:
    """Cut periods (arrived_at to departed_at) at midnight: one row for each ``day``, with ``begins`` and ``ends``."""
    day = F.explode(F.sequence(F.to_date("arrived_at"), F.to_date("departed_at")))
    midnight = F.col("day").cast("timestamp_ntz")
    return (
        periods.withColumn("day", day)
        .withColumn("begins", F.greatest("arrived_at", midnight))
        .withColumn("ends", F.least("departed_at", midnight + F.expr("interval '23:59:59.999999' hour to second")))
    )


def overlap_exposure(visits: DataFrame, victims: DataFrame, locations: DataFrame) -> DataFrame:
    """Victims who were at a location together with another victim who later died, by location and day.

    Returns location_id, location_address, exposure_day, source_victims (those who died after they
    arrived) and exposed_victims, for days with a source. Visits include both ends. Visits with a null
    key or time, or that end before they begin, are left out. Copies of a row count once.

    Visits are not compared with each other. A visit meets another victim's source if, of the sources
    that began before it ended, the one that ends last still ran when it began. So each moment only
    keeps the two sources that end last, of two victims, as one of them may be the visitor. They are
    carried from one moment of the day to the next: a crowded evening has as many rows as it has
    different minutes, however many people came.
    """
    place = ["location_id", "day"]
    died = victims.where("died_at is not null").groupBy("victim_id").agg(F.max("died_at").alias("died_at"))
    visits = (
        visits.select("location_id", "victim_id", "arrived_at", "departed_at")
        .dropna()
        .where("departed_at >= arrived_at")
        .distinct()
        .join(died, "victim_id", "left")
        .withColumn("source", F.coalesce(F.col("died_at") > F.col("arrived_at"), F.lit(False)))
    )
    visits = _days(visits).select(*place, "victim_id", "source", "begins", "ends")

    # of the sources that begin together, the two that end last, of two victims
    begun = visits.where("source").groupBy(*place, "begins", "victim_id").agg(F.max("ends").alias("ends"))
    last_first = Window.partitionBy(*place, "begins").orderBy(F.desc("ends"), "victim_id")
    begun = begun.withColumn("n", F.row_number().over(last_first)).where("n <= 2")
    source = F.struct("ends", "victim_id").alias("source")
    moments = begun.select(*place, F.col("begins").alias("at"), F.lit(False).alias("asks"), source).unionByName(
        visits.select(*place, F.col("ends").alias("at"), F.lit(True).alias("asks")).distinct(), allowMissingColumns=True
    )
    in_order = Window.partitionBy(*place).orderBy("at", "asks", "source")
    so_far, before = (in_order.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    # When the last to end changes, the one before takes the second place. It outlasts all others.
    earlier = F.max("source").over(before)
    second = F.when(earlier["victim_id"] != F.col("source.victim_id"), F.least(earlier["ends"], F.col("source.ends")))
    moments = (
        moments.withColumn("second", second)
        .select(*place, F.col("at").alias("ends"), "asks", F.max("source").over(so_far).alias("last"), F.max("second").over(so_far).alias("second"))
        .where("asks")
        .drop("asks")
    )
    meets = F.when(F.col("last.victim_id") != F.col("victim_id"), F.col("last.ends")).otherwise(F.col("second")) >= F.col("begins")
    return (
        visits.join(moments, [*place, "ends"])
        .groupBy(*place, "victim_id")
        .agg(F.bool_or("source").alias("source"), F.coalesce(F.bool_or(meets), F.lit(False)).alias("exposed"))
        .groupBy(*place)
        .agg(F.count_if("source").alias("source_victims"), F.count_if("exposed").alias("exposed_victims"))
        .where("source_victims > 0")
        .join(locations.select("location_id", "location_address").distinct(), "location_id", "left")
        .select("location_id", "location_address", F.col("day").alias("exposure_day"), "source_victims", "exposed_victims")
    )


def stays_by_day(visits: DataFrame) -> DataFrame:
    """(location_id, day, victim_id, started_at, ended_at): visits cut at midnight, which counts for both days.

    Visits with a null key or time, or that end before they begin, are left out. Copies count once.
    """
    visits = (
        visits.select("location_id", "victim_id", "arrived_at", "departed_at")
        .dropna()
        .where("departed_at >= arrived_at")
        .distinct()
    )
    next_midnight = F.col("day").cast("timestamp_ntz") + F.expr("interval 1 day")
    return _days(visits).select(
        "location_id", "day", "victim_id",
        F.col("begins").alias("started_at"), F.least("departed_at", next_midnight).alias("ended_at"),
    )


def daily_gatherings(stays: DataFrame, at_least: int) -> DataFrame:
    """The longest periods of a day with ``at_least`` victims at a location, from ``stays_by_day``.

    Returns location_id, day, started_at, ended_at and peak_victims. Arrivals and departures are counted
    for each moment before the moments are put in order, so a crowded day has as many rows to order as it
    has different moments, however many people came.
    """
    place = ["location_id", "day"]
    stays = _join_periods(stays, [*place, "victim_id"])
    none, one = F.lit(0), F.lit(1)
    moments = (
        stays.select(*place, F.col("started_at").alias("at"), one.alias("came"), none.alias("went"))
        .union(stays.select(*place, "ended_at", none, one))
        .groupBy(*place, "at")
        .agg(F.sum("came").alias("came"), F.sum("went").alias("went"))
    )
    in_order = Window.partitionBy(*place).orderBy("at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    # those who leave at a moment are still there at that moment, and gone until the next one
    moments = moments.withColumn("stayed", F.sum(F.col("came") - F.col("went")).over(so_far))
    moments = moments.withColumn("present", F.col("stayed") + F.col("went"))
    begins = (F.col("present") >= at_least) & (F.lag("stayed", 1, 0).over(in_order) < at_least)
    return (
        moments.withColumn("begins", begins)
        .withColumn("gathering", F.count_if("begins").over(so_far))
        .where(F.col("present") >= at_least)
        .groupBy(*place, "gathering")
        .agg(F.min("at").alias("started_at"), F.max("at").alias("ended_at"), F.max("present").alias("peak_victims"))
        .drop("gathering")
    )


def whole_gatherings(daily: DataFrame) -> DataFrame:
    """Join ``daily_gatherings`` that go on past midnight; only those are put in order for their location."""
    midnight = F.col("day").cast("timestamp_ntz")
    goes_on = (F.col("started_at") == midnight) | (F.col("ended_at") == midnight + F.expr("interval 1 day"))
    columns = ["location_id", "started_at", "ended_at", "peak_victims"]
    joined = _join_periods(daily.where(goes_on), ["location_id"], F.max("peak_victims").alias("peak_victims"))
    return daily.where(~goes_on).select(columns).union(joined.select(columns))
