"""Intermediate results, kept in the shared folder ``spark.checkpoint.dir``.

They survive the loss of any executor. Results may read from them lazily, so nothing here is ever
deleted; give the folder an expiry policy.
"""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Tasks read whole row groups, so Parquet's 128 MB default would limit read parallelism for data
# written by only a few tasks.
ROW_GROUP_BYTES = 8 * 2**20


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="orderstar-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so that several jobs can read it without recomputing it."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that uses fast Zstandard compression, unless the session sets a codec."""
    codec = (
        df.sparkSession.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"
    )
    writer = df.write.option("parquet.block.size", ROW_GROUP_BYTES)
    return writer.option("compression", codec).option(
        "parquet.compression.codec.zstd.level", 1
    )


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize like ``checkpoint``, but as Parquet for column pruning and size statistics."""
    spark = df.sparkSession
    folder = new_scratch_path(spark, "table")
    parquet_writer(df).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
