"""Integrity checks and clean-up of the nine model tables.

The primary key of each table is its first column; the foreign keys are the
eight victim, associate, hospital, location and treatment references of the
link tables. Every check aggregates the child side per key before comparing
it with the parent keys, so the comparison ships one row per key value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrace.operators.keys import foreign_key_violations, primary_key_violations
from casetrace.schema import ENTITY_NAME_COLUMNS, FOREIGN_KEYS, LINK_TABLES, MODEL_TABLES, key_of
from casetrace.sources.model import Model


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def count_model_rows(model: Model) -> DataFrame:
    """(table_name, row_count): named entity rows and all link rows per table."""
    frames = []
    for name in MODEL_TABLES:
        table = model.table(name)
        counted = F.count(ENTITY_NAME_COLUMNS[name]) if name in ENTITY_NAME_COLUMNS else F.count(F.lit(1))
        frames.append(table.agg(counted.alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    return _union(frames)


def duplicate_model_keys(model: Model) -> DataFrame:
    """(table_name, key_value, copies) for NULL keys and keys held by several rows."""
    return _union(
        [
            primary_key_violations(model.table(name), key_of(name)).select(
                F.lit(name).alias("table_name"), "key_value", "copies"
            )
            for name in MODEL_TABLES
        ]
    )


def orphan_model_links(model: Model) -> DataFrame:
    """(link_table, column_name, key_value, row_count) for references with no parent row."""
    return _union(
        [
            foreign_key_violations(model.table(child), column, model.table(parent), key_of(parent)).select(
                F.lit(child).alias("link_table"), F.lit(column).alias("column_name"), "key_value", "row_count"
            )
            for child, column, parent in FOREIGN_KEYS
        ]
    )


def validate_case_model(model: Model) -> DataFrame:
    """(check_name, violations): 'pk:<table>' and 'fk:<table>.<column>', 0 when clean."""
    frames = []
    for name in MODEL_TABLES:
        bad = primary_key_violations(model.table(name), key_of(name))
        frames.append(
            bad.agg(F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("violations")).select(
                F.lit(f"pk:{name}").alias("check_name"), "violations"
            )
        )
    for child, column, parent in FOREIGN_KEYS:
        bad = foreign_key_violations(model.table(child), column, model.table(parent), key_of(parent))
        frames.append(
            bad.agg(F.coalesce(F.sum("row_count"), F.lit(0)).cast("long").alias("violations")).select(
                F.lit(f"fk:{child}.{column}").alias("check_name"), "violations"
            )
        )
    return _union(frames)


class ModelValidationError(RuntimeError):
    """Raised when a model check finds violations."""


def flag_snapshot_rows(model: Model) -> dict[str, DataFrame]:
    """Each table deduplicated, with ``failed_check`` naming why a row is quarantined.

    Rows sharing a key are copies, so ``distinct`` keeps one of each. A NULL
    key fails 'pk:<table>'; a link row whose non-NULL reference is missing from
    the deduplicated parent fails the first such 'fk:<table>.<column>'.
    """
    flagged: dict[str, DataFrame] = {}
    for name in MODEL_TABLES:
        rows = model.table(name).distinct()
        check = F.when(F.col(key_of(name)).isNull(), F.lit(f"pk:{name}"))
        if name in LINK_TABLES:
            for child, column, parent in FOREIGN_KEYS:
                if child != name:
                    continue
                marker = f"_has_{column}"
                parents = (
                    model.table(parent)
                    .select(F.col(key_of(parent)).alias(column))
                    .filter(F.col(column).isNotNull())
                    .distinct()
                    .withColumn(marker, F.lit(True))
                )
                rows = rows.join(parents, column, "left")
                check = check.when(
                    F.col(column).isNotNull() & F.col(marker).isNull(), F.lit(f"fk:{name}.{column}")
                )
        columns = model.table(name).columns
        flagged[name] = rows.select(*columns, check.alias("failed_check"))
    return flagged


def snapshot_summary(raw: DataFrame, flagged: DataFrame, name: str) -> DataFrame:
    """(table_name, rows_in, copies_removed, quarantined, rows_kept) of one table."""
    rows_in = raw.agg(F.count(F.lit(1))).scalar()
    kept = flagged.agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count("failed_check").alias("quarantined"),
    )
    return kept.select(
        F.lit(name).alias("table_name"),
        rows_in.alias("rows_in"),
        (rows_in - F.col("distinct_rows")).alias("copies_removed"),
        "quarantined",
        (F.col("distinct_rows") - F.col("quarantined")).alias("rows_kept"),
    )
