"""Streaming sources for the input tables."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderstar.sources.scratch import new_scratch_path, parquet_writer

REPLAY_FILE_ROWS = 100_000


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing folder using an explicit schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay(
    spark: SparkSession, path: str, schema: StructType, batches: int = 3
) -> DataFrame:
    """Replay a Parquet table as a stream of roughly equal micro-batches, for backfills.

    A file cannot be split across batches. A table with enough files is read in place; otherwise,
    the columns in ``schema`` are first copied into smaller files under a scratch path.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < max(batches, 2):
        rows_per_batch = ceil(df.count() / batches)
        files_per_batch = ceil(rows_per_batch / REPLAY_FILE_ROWS) or 1
        path = new_scratch_path(spark, "replay")
        rows_per_file = ceil(rows_per_batch / files_per_batch)
        parquet_writer(df).option("maxRecordsPerFile", rows_per_file).parquet(path)
        df = spark.read.schema(schema).parquet(path)
    return read_landing_stream(
        spark, path, schema, ceil(len(df.inputFiles()) / batches)
    )
