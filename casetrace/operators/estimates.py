"""Approximate distinct counts and quantiles for large groups.

HyperLogLog sketches and the Greenwald-Khanna sketch (``percentile_approx``) both
merge partial sketches per task, so a group with a third of all rows still sends one
small sketch per task to the final aggregate, instead of shuffling its distinct values.
The distinct-count sketches are sparse: a group with few values has a small one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetrace.functions import is_deceased

# Binary logarithm of the buckets of a distinct-count sketch. 2**14 buckets give a relative
# standard deviation under 1%, so 5% is five standard deviations and 15% is far out of reach.
DISTINCT_LOG_BUCKETS = 14
# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def _approx_distinct(column: str) -> Column:
    sketch = F.hll_sketch_agg(column, DISTINCT_LOG_BUCKETS)
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("long")


def approx_deceased_associate_counts(victims: DataFrame, contacts: DataFrame) -> DataFrame:
    """Estimated distinct associates per deceased victim name and address (no threshold)."""
    dead = victims.filter(is_deceased()).select("victim_id", "first_name", "last_name", "address")
    return (
        contacts.select("victim_id", "associate_id")
        .join(dead, "victim_id")
        .groupBy("first_name", "last_name", "address")
        .agg(_approx_distinct("associate_id").alias("associates_estimate"))
    )


def approx_distinct_victims_per_location(visits: DataFrame, locations: DataFrame) -> DataFrame:
    """Estimated distinct victims per visited location."""
    return (
        visits.select("location_id", "victim_id")
        .join(locations.select("location_id", "location_address").distinct(), "location_id")
        .groupBy("location_id", "location_address")
        .agg(_approx_distinct("victim_id").alias("victims_estimate"))
    )


def approx_effectiveness_quantiles(applications: DataFrame, treatments: DataFrame) -> DataFrame:
    """Exact count and approximate quartiles of per-victim effectiveness per treatment name."""
    q = F.percentile_approx("effectiveness", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        applications.filter(F.col("effectiveness").isNotNull())
        .select("treatment_id", "effectiveness")
        .join(treatments.select("treatment_id", "treatment_name"), "treatment_id")
        .groupBy("treatment_name")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "treatment_name",
            "n",
            F.col("_q")[0].cast("long").alias("q25"),
            F.col("_q")[1].cast("long").alias("q50"),
            F.col("_q")[2].cast("long").alias("q75"),
        )
    )
