"""Surrogate keys and key checks for the model tables.

Keys are dense integers 1..n in the ascending order of a row's attributes,
NULLs last and text by code point, so a rebuild over the same records gives
the same keys. A global ``row_number`` would pull every row into one task, so
the rows are range-partitioned by a distributed sort instead, frozen with a
reliable checkpoint (the sampled range bounds must not change between the two
passes below), and numbered as offset-of-partition + position-in-partition.
The offsets table has one row per partition, so broadcasting it is bounded by
the partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetrace.session import checkpoint_root

_PARTITION_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33



def sort_columns(columns: Sequence[str]) -> list[Column]:
    """Ascending, NULLs last: the key order of every model table."""
    return [F.col(c).asc_nulls_last() for c in columns]


def assign_keys(rows: DataFrame, key: str, order: Sequence[str] | None = None) -> DataFrame:
    """Prefix ``rows`` with ``key`` numbering them 1..n in ascending ``order``.

    ``rows`` should already be distinct on ``order``; ties get arbitrary but
    distinct keys. ``order`` defaults to all columns.
    """
    checkpoint_root(rows.sparkSession)
    columns = list(rows.columns)
    order = list(order or columns)
    return number_rows(rows.orderBy(*sort_columns(order)).checkpoint(eager=True), key)


def number_rows(frozen: DataFrame, key: str) -> DataFrame:
    """Prefix rows with ``key`` numbering them 1..n as they lie.

    They must come from a checkpoint, by nothing but filters and projections, so
    that both passes see them in the same places.
    """
    columns = frozen.columns
    positioned = frozen.select(
        F.spark_partition_id().alias("_part"),
        (
            F.monotonically_increasing_id()
            - F.shiftleft(F.spark_partition_id().cast("long"), _PARTITION_BITS)
        ).alias("_pos"),
        *columns,
    )
    sizes = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return positioned.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("long").alias(key), *columns
    )


def primary_key_violations(table: DataFrame, key: str) -> DataFrame:
    """(key_value, copies): keys held by more than one row, plus one row for NULL keys."""
    counts = table.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("copies"))
    return counts.filter(F.col("key_value").isNull() | (F.col("copies") > 1))


def foreign_key_violations(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """(key_value, row_count): non-NULL child keys with no parent row.

    The child side is aggregated to one row per key value before the anti join,
    so a hot key costs one row, not its whole fan-in.
    """
    per_key = (
        child.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    parents = parent.select(F.col(parent_key).alias("key_value")).filter(F.col("key_value").isNotNull())
    return per_key.join(parents, "key_value", "left_anti")
