"""Reading the nine model tables from a folder of Parquet tables.

A model folder holds one Parquet table per model table. A rebuild adds a folder
``build-...`` with a whole new model, an append a folder ``append-...`` with the
new rows. Each shows up in one step, when its marker file is written, so readers
see the model as it was before or as it is after, never a mix.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from casetrace.schema import MODEL_SCHEMAS, MODEL_TABLES
from casetrace.sources.storage import complete_folders


def table_path(folder: str, table: str) -> str:
    """Where a model table lives in a model folder."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def new_part(folder: str, kind: str) -> str:
    """The path of a new ``build`` or ``append`` folder; later ones sort after earlier ones."""
    return f"{folder.rstrip('/')}/{kind}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def model_parts(spark: SparkSession, folder: str) -> list[str]:
    """The folders that make up the current model: its latest complete build, then the appends to it."""
    base = [folder, *complete_folders(spark, folder, "build-")][-1]
    return [base, *complete_folders(spark, base, "append-")]


def read_table(spark: SparkSession, folder: str, table: str, parts: list[str] | None = None) -> DataFrame:
    """One model table, read with its declared schema (never inferred)."""
    paths = [table_path(part, table) for part in parts or model_parts(spark, folder)]
    return spark.read.schema(MODEL_SCHEMAS[table]).parquet(*paths)


def write_table(rows: DataFrame, folder: str, table: str) -> None:
    """Write a model table to a model folder that doesn't have it yet."""
    rows.write.mode("errorifexists").option("compression", "zstd").parquet(table_path(folder, table))


def read_all_visits(spark: SparkSession, folder: str) -> DataFrame:
    """The visits of the model together with those of crowded days, without their keys."""
    columns = ["location_id", "victim_id", "arrived_at", "departed_at"]
    crowds = spark.read.schema(MODEL_SCHEMAS["visits"]).parquet(table_path(folder, "crowd_visits"))
    return read_table(spark, folder, "visits").select(columns).union(crowds.select(columns))


@dataclass
class WrittenModel:
    """A model folder and everything this run wrote there; each path is noted before it is written."""

    folder: str
    paths: list[str] = field(default_factory=list)

    def note(self, path: str) -> str:
        self.paths.append(path)
        return path


@dataclass(frozen=True)
class Model:
    """The nine model tables as DataFrames."""

    victims: DataFrame
    associates: DataFrame
    hospitals: DataFrame
    locations: DataFrame
    treatments: DataFrame
    contacts: DataFrame
    admissions: DataFrame
    visits: DataFrame
    applications: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(name, self.table(name)) for name in MODEL_TABLES]

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> "Model":
        return cls(**{name: tables[name] for name in MODEL_TABLES})


def read_model(spark: SparkSession, folder: str) -> Model:
    """All nine tables of a model folder; each is read lazily."""
    parts = model_parts(spark, folder)
    return Model.from_tables({name: read_table(spark, folder, name, parts) for name in MODEL_TABLES})
