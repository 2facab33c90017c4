"""Merging newly staged records, or a whole other model, into an existing model without rebuilding it.

Existing rows keep their keys; new rows get keys above the table's current
maximum, numbered in attribute order. Because links match victims by name
only, a new entity can give old records new links. So the new link rows are
those of new victims, which no existing link can equal, and those of known
victims that aren't there yet. Both come out distinct, so the many links of
namesakes are never gathered to drop repeats. After the merge every table holds
the same rows, by value, as a full build over all records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrace.operators import normalise as N
from casetrace.operators.keys import assign_keys, number_rows, sort_columns
from casetrace.schema import ENTITY_TABLES, FOREIGN_KEYS, LINK_TABLES, key_of
from casetrace.session import checkpoint_root, fresh_folder
from casetrace.sources.model import Model

ENTITY_ROWS = {
    "victims": N.victim_rows,
    "associates": N.associate_rows,
    "hospitals": N.hospital_rows,
    "locations": N.location_rows,
    "treatments": N.treatment_rows,
}

# Link table -> (row builder, the non-victim entity it references).
LINK_ROWS = {
    "contacts": (N.contact_rows, "associates"),
    "admissions": (N.admission_rows, "hospitals"),
    "visits": (N.visit_rows, "locations"),
    "applications": (N.application_rows, "treatments"),
}

# How case records name a row of each entity table: record field -> entity column.
NAMED_BY = {
    "victims": {"victim_first_name": "first_name", "victim_last_name": "last_name"},
    "associates": {"associate_first_name": "first_name", "associate_last_name": "last_name"},
    "hospitals": {"hospital_name": "hospital_name"},
    "locations": {"location_address": "location_address"},
    "treatments": {"treatment_name": "treatment_name"},
}


def records_naming(staged: DataFrame, entities: DataFrame, table: str) -> DataFrame:
    """The records that name one of ``entities``; the few new names can be broadcast."""
    names = entities.select(*(F.col(column).alias(field) for field, column in NAMED_BY[table].items()))
    return staged.join(names.dropna().distinct(), list(NAMED_BY[table]), "left_semi")


def _absent(rows: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Rows of ``rows`` whose attributes (NULL-safe) match no existing row."""
    attrs = rows.columns
    present = existing.select(*attrs)
    condition = [rows[c].eqNullSafe(present[c]) for c in attrs]
    return rows.join(present, condition, "left_anti")


def _keyed_after(rows: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Key new rows 1..m in attribute order, shifted above the existing maximum."""
    top = F.coalesce(existing.agg(F.max(key)).scalar(), F.lit(0)).cast("long")
    keyed = assign_keys(rows, key)
    # Frozen once: the link tables below read the new entities several times.
    return keyed.select((F.col(key) + top).alias(key), *rows.columns).checkpoint(eager=True)


def new_link_rows(
    table: str,
    new_staged: DataFrame,
    old_staged: DataFrame,
    model: dict[str, DataFrame],
    added: dict[str, DataFrame],
) -> DataFrame:
    """The rows, without keys, that a link table gains; ``added`` holds the new entities."""
    rows_of, other = LINK_ROWS[table]
    # entity keys must be unique for the rows to come out distinct
    victims, others = model["victims"].distinct(), model[other].distinct().unionByName(added[other])
    of_new_victims = new_staged.unionByName(records_naming(old_staged, added["victims"], "victims"))
    rows = rows_of(of_new_victims, added["victims"], others)
    if model["victims"].isEmpty():
        return rows
    of_known_victims = new_staged.unionByName(records_naming(old_staged, added[other], other))
    return rows.unionByName(_absent(rows_of(of_known_victims, victims, others), model[table], key_of(table)))


def new_model_rows(
    new_staged: DataFrame, old_staged: DataFrame, model: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """The rows each of the nine tables gains when ``new_staged`` joins ``old_staged``."""
    added: dict[str, DataFrame] = {}
    checkpoint_root(new_staged.sparkSession)
    for name, rows_of in ENTITY_ROWS.items():
        key = key_of(name)
        added[name] = _keyed_after(_absent(rows_of(new_staged), model[name], key), model[name], key)
    for name in LINK_ROWS:
        fresh = new_link_rows(name, new_staged, old_staged, model, added)
        added[name] = _keyed_after(fresh, model[name], key_of(name))
    return added


def _merged_keys(rows: DataFrame, values: DataFrame, key: str, path: str) -> DataFrame:
    """(key, merged_key, alone) of the rows that get another key in the merged table or aren't alone there.

    A row is alone if no other row of either model has its value. Written to ``path``, so that a small
    table is known to be small and can be sent to the links instead of moving them.
    """
    values = values.select(F.col(key).alias("merged_key"), "alone", *(F.col(c).alias(f"merged_{c}") for c in rows.columns if c != key))
    same = [rows[c].eqNullSafe(values[f"merged_{c}"]) for c in rows.columns if c != key]
    keys = rows.join(values, same).select(key, "merged_key", "alone")
    keys.where((F.col(key) != F.col("merged_key")) | ~F.col("alone")).write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(keys.schema).parquet(path)


def _merged_links(rows: DataFrame, name: str, keys: dict[str, DataFrame]) -> DataFrame:
    """The different links of one model with merged references, each with its smallest key.

    ``alone`` tells that no other row of either model is the link's victim, so that nothing outside can
    equal the link. The links are moved by victim once, for dropping repeats and for the new reference.
    """
    key = key_of(name)
    references = sorted(((c, p) for child, c, p in FOREIGN_KEYS if child == name), key=lambda r: r[1] == "victims")
    for column, parent in references:
        if parent == "victims":
            values = [c for c in rows.columns if c != key]
            rows = rows.repartition(column).groupBy(values).agg(F.min(key).alias(key))
        rows = rows.join(keys[parent].withColumnRenamed(key_of(parent), column), column, "left").withColumns(
            {
                column: F.coalesce("merged_key", column),
                "is_alone": F.coalesce("alone", F.col(column).isNotNull()),
            }
        ).drop("merged_key", "alone", *(["is_alone"] if parent != "victims" else []))
    return rows.withColumnRenamed("is_alone", "alone")


def _count_values(values: DataFrame, name: str, key: str) -> DataFrame:
    known = F.col(key).isNotNull()
    return values.agg(
        F.count_if(known).alias("snapshot_rows"),
        F.count_if("is_new").alias("new_rows"),
        F.count_if(known & F.col("is_new")).alias("shared_rows"),
        F.count(F.lit(1)).alias("merged_rows"),
    ).select(F.lit(name).alias("table_name"), "*")


def merge_models(held: Model, other: Model) -> tuple[dict[str, DataFrame], DataFrame]:
    """Every row of two models once; rows that ``held`` has keep their key there, the smallest of several.

    Entities are equal if all their attributes are, links if they also refer to equal entities. NULL equals
    NULL. Other rows get keys above those of ``held``. Both models need unique keys and valid references.
    Only links of victims that several rows stand for are compared across the models; the others can't meet
    an equal. Returns the nine tables, and per table its name and the different rows in ``held``, in ``other``
    (new_rows), in both, and in the merged table.
    """
    work = fresh_folder(held.victims.sparkSession, "merged-keys")
    merged: dict[str, DataFrame] = {}
    counts = []
    keys: tuple[dict[str, DataFrame], dict[str, DataFrame]] = ({}, {})

    def both(sides: list[DataFrame], key: str) -> DataFrame:
        return sides[0].withColumn("is_new", F.lit(False)).unionByName(
            sides[1].withColumn(key, F.lit(None).cast("long")).withColumn("is_new", F.lit(True))
        )

    for name in ENTITY_TABLES:
        key = key_of(name)
        sides = [held.table(name), other.table(name)]
        attributes = sides[0].columns[1:]
        values = (
            both(sides, key)
            .groupBy(attributes)
            .agg(F.min(key).alias(key), F.bool_or("is_new").alias("is_new"), (F.count(F.lit(1)) == 1).alias("alone"))
            .checkpoint()
        )
        fresh = _keyed_after(values.where(F.col(key).isNull()).select(*attributes, "alone"), sides[0], key)
        keyed = values.where(F.col(key).isNotNull()).drop("is_new").unionByName(fresh)
        merged[name] = keyed.select(sides[0].columns)
        for side, rows in enumerate(sides):
            keys[side][name] = _merged_keys(rows, keyed, key, f"{work}/{side}/{name}")
        counts.append(_count_values(values, name, key))

    for name in LINK_TABLES:
        key = key_of(name)
        columns = held.table(name).columns
        attributes = columns[1:]
        links = both([_merged_links(model.table(name), name, keys[side]) for side, model in enumerate((held, other))], key)
        links = links.sortWithinPartitions(*sort_columns(attributes)).checkpoint()
        met = links.where(~F.col("alone")).groupBy(attributes).agg(F.min(key).alias(key), F.bool_or("is_new").alias("is_new"))
        top = F.coalesce(held.table(name).agg(F.max(key)).scalar(), F.lit(0))
        tables, values = [], [links.where("alone").drop("alone"), met.checkpoint()]
        for rows in values:
            fresh = rows.where(F.col(key).isNull()).select(attributes)
            tables.append(rows.where(F.col(key).isNotNull()).select(columns))
            tables.append(number_rows(fresh, key).withColumn(key, F.col(key) + top))
            top = top + fresh.agg(F.count(F.lit(1))).scalar()
        merged[name] = reduce(DataFrame.union, tables)
        counts.append(_count_values(reduce(DataFrame.unionByName, values), name, key))
    return merged, reduce(DataFrame.union, counts)
