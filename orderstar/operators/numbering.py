"""Global row numbers, running totals and quartiles without a single-partition window."""

from collections.abc import Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.sources.scratch import checkpoint


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **measures: Column
) -> tuple[DataFrame, dict[str, int | Decimal]]:
    """Add a running total of each non-null measure, and also return the grand totals.

    ``order_by`` must have no ties. The rows are range-partitioned, and each partition is summed
    independently and offset by the totals of the preceding ones. Only one row per partition is
    collected. The checkpoint fixes the range boundaries, which Spark resamples on every run.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    sums = [F.sum(measure).alias(name) for name, measure in measures.items()]
    by_range = {
        row["_range"]: row for row in partitioned.groupBy("_range").agg(*sums).collect()
    }
    range_ids = range(max(by_range, default=0) + 1)
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    columns, totals = {}, {}
    for name, measure in measures.items():
        range_sums = [
            by_range[index][name] if index in by_range else 0 for index in range_ids
        ]
        *offsets, totals[name] = accumulate(range_sums, initial=0)
        columns[name] = F.get(F.lit(offsets), "_range") + F.sum(measure).over(window)
    # The window's default hash partitioning would put several ranges in one task and none in others.
    return (
        partitioned.repartitionById(len(range_ids), "_range")
        .withColumns(columns)
        .drop("_range"),
        totals,
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Add a 1-based ``position`` column in the given order, and also return the row count.

    Works like ``with_running_totals``, but each task numbers its sorted rows as it checkpoints
    them, so reading the result needs no further shuffle.
    """
    partitioned = checkpoint(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _sequence",
        )
    )
    range_stats = (
        partitioned.groupBy("_range").agg(F.min("_sequence"), F.count("*")).collect()
    )
    offsets, row_count = {}, 0
    for index, first_sequence, size in sorted(range_stats):
        offsets[index] = row_count + 1 - first_sequence
        row_count += size
    offsets_sql = ", ".join(
        f"{offsets.get(index, 0)}L" for index in range(max(offsets, default=0) + 1)
    )
    numbered = partitioned.selectExpr(
        "*", f"_sequence + array({offsets_sql})[_range] AS position"
    )
    return numbered.drop("_range", "_sequence"), row_count


def ntile_from_position(
    position: Column, row_count: int, num_buckets: int = 4
) -> Column:
    """Compute SQL's NTILE from a row number: buckets of near-equal size, larger ones first."""
    bucket_size, remainder = divmod(row_count, num_buckets)
    bounds = [
        bucket * bucket_size + min(bucket, remainder)
        for bucket in range(1, num_buckets)
    ]
    return sum(((position > bound).cast("int") for bound in bounds), F.lit(1))
