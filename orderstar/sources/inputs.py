"""Readers for the input tables, stored as ``<folder>/<name>.parquet``."""

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.schema import INPUT_SCHEMAS

# Default cutoff between staging rows already loaded into the warehouse and new ones.
LAST_REFRESH = "2017-01-01"


def input_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(folder, name))


def read_staging(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "staging_orders")


def loaded_before(cutoff: str) -> Column:
    """Return a predicate for rows loaded before ``cutoff``, a timezone-naive ISO date or timestamp."""
    return F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")


@dataclass(frozen=True)
class Feeds:
    """Supplier, freight and stock data that supplements the order files."""

    line_supplier: DataFrame
    line_freight: DataFrame
    stock_snapshots: DataFrame
    stock_locations: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Feeds":
        return cls(*[read_input(spark, folder, feed.name) for feed in fields(cls)])
