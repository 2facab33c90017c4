"""Running a file stream to completion with idempotent per-batch outputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from casetrace.sources.storage import is_directory

BatchOutputs = Callable[[DataFrame], dict[str, DataFrame]]


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a glob."""
    if is_directory(spark, path):
        return path
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/{{{name}}}"


def file_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A Parquet file stream over ``path``; each micro-batch takes all waiting files."""
    path = stream_path(spark, path)
    return spark.readStream.schema(schema).parquet(path)


def batch_path(sink: str, name: str, batch_id: int) -> str:
    return f"{sink.rstrip('/')}/{name}/batch_id={batch_id}"


def run_to_completion(stream: DataFrame, outputs: BatchOutputs, sink: str, checkpoint: str) -> None:
    """Process everything available now, writing ``outputs(batch)`` per batch.

    Each output DataFrame of a batch is written to ``<sink>/<name>/batch_id=<n>``
    with overwrite, which makes a replayed batch idempotent. The checkpoint
    holds the offsets, so a restart continues after the last committed batch.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        for name, frame in outputs(batch).items():
            frame.write.mode("overwrite").parquet(batch_path(sink, name, batch_id))

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def read_partials(spark: SparkSession, sink: str, name: str, schema: StructType) -> DataFrame:
    """All batches' partial results of one output (empty before the first batch)."""
    path = f"{sink.rstrip('/')}/{name}"
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error):
            return spark.createDataFrame([], schema)
        raise
