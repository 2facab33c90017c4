"""Running counts over streams of contacts, admissions and case lines.

Each job is a pair: ``*_partials(batch)`` pre-aggregates one micro-batch, and
``*_result(partials)`` merges all partials into the current answer. Distinct
counts keep (group, victim_id) pairs per batch, which the merge deduplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casetrace.functions import is_deceased
from casetrace.operators.records import classify_records
from casetrace.schema import MAX_REJECTS_PER_FILE
from casetrace.streaming.engine import BatchOutputs


def _pairs_partial(batch: DataFrame, keys: list[str]) -> DataFrame:
    return batch.groupBy(*keys, "victim_id").agg(F.count(F.lit(1)).alias("n"))


def contact_type_partials(batch: DataFrame) -> dict[str, DataFrame]:
    return {"by_type": _pairs_partial(batch, ["contact_type"])}


CONTACT_TYPE_PARTIAL = T.StructType(
    [T.StructField("contact_type", T.StringType()), T.StructField("victim_id", T.LongType()),
     T.StructField("n", T.LongType())]
)


def contact_type_result(partials: DataFrame) -> DataFrame:
    """(contact_type, contacts, victims) from all partials."""
    return partials.groupBy("contact_type").agg(
        F.sum("n").cast("long").alias("contacts"), F.count_distinct("victim_id").alias("victims")
    )


def daily_contact_partials(batch: DataFrame) -> dict[str, DataFrame]:
    days = batch.filter(F.col("started_at").isNotNull()).withColumn("contact_day", F.to_date("started_at"))
    return {"by_day": _pairs_partial(days, ["contact_day"])}


DAILY_CONTACT_PARTIAL = T.StructType(
    [T.StructField("contact_day", T.DateType()), T.StructField("victim_id", T.LongType()),
     T.StructField("n", T.LongType())]
)


def daily_contact_result(partials: DataFrame) -> DataFrame:
    """(contact_day, contacts, victims): no watermark, so late rows still count."""
    return partials.groupBy("contact_day").agg(
        F.sum("n").cast("long").alias("contacts"), F.count_distinct("victim_id").alias("victims")
    )


def hospital_admission_partials(hospitals: DataFrame) -> BatchOutputs:
    """Per batch: admissions joined to the static hospitals, per (hospital, victim)."""
    static = hospitals.select("hospital_id", "hospital_name", "hospital_address")

    def partials(batch: DataFrame) -> dict[str, DataFrame]:
        joined = batch.select("hospital_id", "victim_id").join(static, "hospital_id")
        return {"by_hospital": _pairs_partial(joined, ["hospital_id", "hospital_name", "hospital_address"])}

    return partials


HOSPITAL_ADMISSION_PARTIAL = T.StructType(
    [T.StructField("hospital_id", T.LongType()), T.StructField("hospital_name", T.StringType()),
     T.StructField("hospital_address", T.StringType()), T.StructField("victim_id", T.LongType()),
     T.StructField("n", T.LongType())]
)


def hospital_admission_result(partials: DataFrame) -> DataFrame:
    """(hospital_id, hospital_name, hospital_address, admissions, victims)."""
    return partials.groupBy("hospital_id", "hospital_name", "hospital_address").agg(
        F.sum("n").cast("long").alias("admissions"), F.count_distinct("victim_id").alias("victims")
    )


def hospital_death_partials(victims: DataFrame, hospitals: DataFrame) -> BatchOutputs:
    """Per batch: admissions of deceased victims per hospital name and address."""
    dead = victims.filter(is_deceased()).select("victim_id", "status")
    static = hospitals.select("hospital_id", "hospital_name", "hospital_address")

    def partials(batch: DataFrame) -> dict[str, DataFrame]:
        rows = (
            batch.select("hospital_id", "victim_id")
            .join(dead, "victim_id")
            .join(static, "hospital_id")
            .groupBy("hospital_name", "hospital_address")
            .agg(F.count("status").alias("deaths"))
        )
        return {"deaths": rows}

    return partials


HOSPITAL_DEATH_PARTIAL = T.StructType(
    [T.StructField("hospital_name", T.StringType()), T.StructField("hospital_address", T.StringType()),
     T.StructField("deaths", T.LongType())]
)


def hospital_death_result(partials: DataFrame) -> DataFrame:
    """(hospital_name, hospital_address, deaths), largest first."""
    return (
        partials.groupBy("hospital_name", "hospital_address")
        .agg(F.sum("deaths").cast("long").alias("deaths"))
        .orderBy(F.col("deaths").desc())
    )


def load_summary_partials(batch: DataFrame) -> dict[str, DataFrame]:
    """Per batch and file: lines read, rejected and discarded so far."""
    classified = classify_records(batch)
    counts = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
        F.count_if(F.col("discarded")).alias("discarded"),
    )
    return {"per_file": counts}


LOAD_SUMMARY_PARTIAL = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("lines_read", T.LongType()),
     T.StructField("rejected", T.LongType()), T.StructField("discarded", T.LongType())]
)


def load_summary_result(partials: DataFrame, max_rejects: int = MAX_REJECTS_PER_FILE) -> DataFrame:
    """The per-file load reconciliation from all partials."""
    totals = partials.groupBy("file_name").agg(
        F.sum("lines_read").cast("long").alias("lines_read"),
        F.sum("rejected").cast("long").alias("rejected"),
        F.sum("discarded").cast("long").alias("discarded"),
    )
    over = F.col("rejected") > F.lit(max_rejects)
    return totals.select(
        "file_name",
        "lines_read",
        F.when(over, F.lit(0).cast("long"))
        .otherwise(F.col("lines_read") - F.col("rejected") - F.col("discarded"))
        .alias("loaded"),
        "rejected",
        "discarded",
        over.alias("over_budget"),
    )
