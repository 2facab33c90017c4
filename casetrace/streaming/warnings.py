"""Warnings and alarms that are raised while rows still arrive.

No row is too late to count: both jobs keep what they have seen, and add to or correct their
earlier output when a new row changes it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casetrace.operators.tracing import daily_gatherings, stays_by_day, whole_gatherings
from casetrace.streaming.engine import BatchOutputs, batch_path, read_partials

WARNING = T.StructType(
    [T.StructField("victim_id", T.LongType()), T.StructField("associate_id", T.LongType()),
     T.StructField("first_name", T.StringType()), T.StructField("last_name", T.StringType())]
)


def meetings_to_warn_of(
    victims: DataFrame, contacts: DataFrame, days_before: int, days_after: int, spread: int = 8
) -> DataFrame:
    """Join two streams: each (victim_id, associate_id) who met around the victim's first suspicion, once.

    Rows with a null key or date match nothing. The join remembers all rows of both streams, so a victim
    may arrive long before or after the contact. Contacts of one victim are spread over ``spread`` tasks
    by associate; each of them gets its own copy of the victim's date. That number and the session's
    shuffle partitions stay as they were when the stream first started.
    """
    ill = (
        victims.select("victim_id", "first_suspected_at")
        .dropna()
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    )
    met = (
        contacts.select(F.col("victim_id").alias("met_victim_id"), "associate_id", "started_at")
        .dropna()
        .withColumn("met_part", F.pmod(F.xxhash64("associate_id"), F.lit(spread)).cast("int"))
    )
    around = F.col("started_at").between(
        F.col("first_suspected_at") - F.make_dt_interval(F.lit(days_before)),
        F.col("first_suspected_at") + F.make_dt_interval(F.lit(days_after)),
    )
    same = (F.col("victim_id") == F.col("met_victim_id")) & (F.col("part") == F.col("met_part"))
    return ill.join(met, same & around).select("victim_id", "associate_id").dropDuplicates()


def named_warnings(associates: DataFrame) -> BatchOutputs:
    """Per batch: the new warnings with the associates' names, null for unknown associates."""
    names = associates.select("associate_id", "first_name", "last_name").dropDuplicates(["associate_id"])

    def warnings(batch: DataFrame) -> dict[str, DataFrame]:
        return {"warnings": batch.join(names, "associate_id", "left").select(WARNING.fieldNames())}

    return warnings


_STAY = T.StructType(
    [T.StructField("location_id", T.LongType()), T.StructField("day", T.DateType()),
     T.StructField("victim_id", T.LongType()), T.StructField("started_at", T.TimestampNTZType()),
     T.StructField("ended_at", T.TimestampNTZType()), T.StructField("batch_id", T.LongType()),
     T.StructField("month", T.IntegerType())]
)
_GATHERING = T.StructType(
    [T.StructField("location_id", T.LongType()), T.StructField("day", T.DateType()),
     T.StructField("started_at", T.TimestampNTZType()), T.StructField("ended_at", T.TimestampNTZType()),
     T.StructField("peak_victims", T.LongType()), T.StructField("batch_id", T.LongType())]
)


def gathering_writer(sink: str, at_least: int) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that keeps the gatherings of each location and day under ``sink`` current.

    Visits are kept by month. A batch works out anew the days and locations that it has visits for, and
    reads only their months. A day whose gatherings are gone, or that never had any, gets a row without
    times. A repeated batch replaces its own output and ignores that of later ones.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        month = (F.year("day") * 12 + F.month("day")).alias("month")
        stays_by_day(batch).select("*", month).write.partitionBy("month").mode("overwrite").parquet(
            batch_path(sink, "stays", batch_id)
        )
        stays = read_partials(batch.sparkSession, sink, "stays", _STAY).where(F.col("batch_id") <= batch_id)
        place = ["location_id", "day"]
        changed = stays.where(F.col("batch_id") == batch_id)
        months = [row.month for row in changed.select("month").distinct().collect()]
        changed = changed.select(place).distinct()
        again = stays.where(F.col("month").isin(months)).drop("batch_id", "month").join(changed, place, "left_semi")
        changed.join(daily_gatherings(again, at_least), place, "left").write.mode("overwrite").parquet(
            batch_path(sink, "gatherings", batch_id)
        )

    return write


def gatherings_so_far(spark: SparkSession, sink: str) -> DataFrame:
    """(location_id, started_at, ended_at, peak_victims) from all visits that have arrived."""
    daily = read_partials(spark, sink, "gatherings", _GATHERING)
    place = ["location_id", "day"]
    latest = daily.groupBy(place).agg(F.max("batch_id").alias("batch_id"))
    return whole_gatherings(daily.join(latest, [*place, "batch_id"]).where("started_at is not null"))
