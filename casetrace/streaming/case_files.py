"""Streaming bulk load and streaming model maintenance.

Case files arrive whole, one or more per micro-batch. Each batch is classified
with the batch loader's rules; because a file never spans batches, its error
budget is decided inside the batch. Accepted rows, rejects, discards and the
per-file summary each go to their own ``batch_id=<n>`` folder.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from casetrace.operators.incremental import new_model_rows
from casetrace.operators.records import (
    classify_records,
    discarded_lines,
    file_load_summary,
    rejected_lines,
    staged_rows,
)
from casetrace.schema import MODEL_SCHEMAS, MODEL_TABLES, STAGING_SCHEMA
from casetrace.sources.model import table_path


def load_batch(batch: DataFrame) -> dict[str, DataFrame]:
    """The loader's outputs for a micro-batch of whole files."""
    classified = classify_records(batch)
    summary = file_load_summary(classified)
    within = summary.filter(~F.col("over_budget")).select("file_name")
    good = classified.filter(F.col("reject_reason").isNull() & ~F.col("discarded"))
    return {
        "staging": staged_rows(good.join(within, "file_name", "left_semi")),
        "rejected": rejected_lines(classified),
        "discarded": discarded_lines(classified),
        "summary": summary,
    }


def _batches_before(spark: SparkSession, path: str, schema, batch_id: int) -> DataFrame:
    """Rows written by batches before ``batch_id`` (a replayed batch ignores its own output)."""
    with_batch = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
    try:
        rows = spark.read.schema(with_batch).parquet(path)
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error):
            return spark.createDataFrame([], schema).drop("batch_id")
        raise
    return rows.filter(F.col("batch_id") < batch_id).drop("batch_id")


def model_batch_writer(sink: str):
    """A foreachBatch function that keeps the nine model tables under ``sink`` current.

    Each table is a folder of ``batch_id=<n>`` parts. A batch stages its files,
    reads the model and staging as of the batches before it, computes the rows
    every table gains (existing keys never change) and writes them as its own
    parts, overwriting any output of an earlier attempt of the same batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            outputs = load_batch(batch)
            new_staged_path = f"{sink}/staging/batch_id={batch_id}"
            outputs["staging"].write.mode("overwrite").parquet(new_staged_path)
            for name in ("rejected", "discarded", "summary"):
                outputs[name].write.mode("overwrite").parquet(f"{sink}/{name}/batch_id={batch_id}")
        finally:
            batch.unpersist()
        new_staged = spark.read.schema(STAGING_SCHEMA).parquet(new_staged_path)
        old_staged = _batches_before(spark, f"{sink}/staging", StructType(STAGING_SCHEMA.fields), batch_id)
        model = {
            name: _batches_before(
                spark, table_path(f"{sink}/model", name), StructType(MODEL_SCHEMAS[name].fields), batch_id
            )
            for name in MODEL_TABLES
        }
        added = new_model_rows(new_staged, old_staged, model)
        staged_parts = {}
        for name in MODEL_TABLES:
            part = f"{sink}/model_parts/{name}/batch_id={batch_id}"
            added[name].write.mode("overwrite").parquet(part)
            staged_parts[name] = part
        for name in MODEL_TABLES:
            spark.read.parquet(staged_parts[name]).write.mode("overwrite").parquet(
                f"{table_path(f'{sink}/model', name)}/batch_id={batch_id}"
            )

    return write


def load_batch_writer(sink: str):
    """A foreachBatch function writing the loader's outputs of each batch of whole files."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for name, frame in load_batch(batch).items():
                frame.write.mode("overwrite").parquet(f"{sink}/{name}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return write
