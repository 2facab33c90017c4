"""Reading the corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casetrace.session import fresh_folder
from casetrace.sources.storage import remove_created


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage and computes costly columns once. The rows are on shared
    storage, so a lost executor loses none of them.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like ``keep``, whose tables are removed when the block ends.

    What the block returns must not read them any more: write it with ``keep`` first.
    """
    paths: list[str] = []

    def keep_for_now(df: DataFrame, label: str) -> DataFrame:
        paths.append(fresh_folder(spark, label))
        df.write.parquet(paths[-1])
        return spark.read.schema(df.schema).parquet(paths[-1])

    try:
        yield keep_for_now
    finally:
        for path in paths:
            remove_created(spark, path)


@contextmanager
def spare_disk(spark: SparkSession) -> Iterator[None]:
    """For jobs with large intermediate tables: within the block, these are packed tightly.

    Each job's shuffle files go when it ends, as no later job reads them. Otherwise they stay until Java
    collects the objects they belong to, which may take many jobs.
    """
    settings = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", "spark.sql.parquet.compression.codec": "zstd"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def map_rows(df: DataFrame, start: Callable[[], Callable[..., tuple]], schema: str) -> DataFrame:
    """Turn each row into one row of ``schema`` with a plain Python function.

    ``start`` is called once for each task and returns the function, which gets a row's values.
    Rows are converted a few hundred at a time, so that long texts don't pile up.
    """
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                values = [c.to_pylist() for c in batch.slice(first, 256).columns]
                rows = [function(*row) for row in zip(*values, strict=True)]
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(columns, fields, strict=True)], schema=fields
                )

    return df.mapInArrow(run, schema)
