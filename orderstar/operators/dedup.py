"""Deduplication operators that keep one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    rank: Column | str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return ``columns`` (all by default) of the row with the lowest ``rank`` for each key.

    ``rank`` must not be null; inside a struct, nulls are allowed and sort first. Partial
    aggregation keeps one candidate per key in each task, so a hot key costs no more to shuffle
    than any other. Only the requested columns are read and shuffled.
    """
    columns = df.columns if columns is None else columns
    value_columns = [name for name in columns if name not in keys]
    if not value_columns:
        return df.select(*keys).distinct().select(*columns)
    first_row = F.min_by(F.expr(f"struct({', '.join(value_columns)})"), rank).alias(
        "_first"
    )
    select_exprs = [name if name in keys else f"_first.{name}" for name in columns]
    return df.groupBy(*keys).agg(first_row).selectExpr(*select_exprs)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], rank: Column | str, maybe_duplicate: Column
) -> DataFrame:
    """Deduplicate like ``first_per_key``, optimized for wide rows with mostly unique keys.

    ``maybe_duplicate`` is a pre-filter that must match every row with a duplicate key. Only the
    matching rows are shuffled.
    """
    return df.filter(~maybe_duplicate).unionByName(
        first_per_key(df.filter(maybe_duplicate), keys, rank)
    )
