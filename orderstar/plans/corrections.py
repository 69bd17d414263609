"""Maintain a table with the latest version of each order line.

The fact table keeps the first version of a line to arrive. This table is last-write-wins instead,
for cases where resent lines are corrections, such as a new status or quantity.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.dates import DEFAULT_CALENDAR, Calendar
from orderstar.plans.merge import merge
from orderstar.schema import (
    NON_PII_COLUMNS,
    Rules,
    Table,
    key_range_partitioning,
    build_schema,
)
from orderstar.sources.warehouse import Update
from orderstar.star.lines import LINE_KEY, filter_valid_rows

LATEST_LINES = Table(
    "latest_lines",
    build_schema(*NON_PII_COLUMNS),
    Rules(*LINE_KEY),
    key_range_partitioning(*LINE_KEY),
)


def upsert_resent_lines(
    update: Update, staging: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> None:
    """Upsert the latest valid row for each order line, replacing existing rows in full."""
    update.create_missing(LATEST_LINES)
    valid_df = filter_valid_rows(staging, calendar)
    latest_first = F.bitwise_not("row_id")
    merge(
        update,
        LATEST_LINES.name,
        valid_df,
        LINE_KEY,
        latest_first,
        like=staging,
        few_repeats=True,
    )


def with_merge_action(after: DataFrame, before: DataFrame) -> DataFrame:
    """Label each line of ``after`` as inserted, updated or kept, relative to ``before``."""
    previous = before.select("order_item_id", F.col("row_id").alias("_earlier_row"))
    action = (
        F.when(F.col("_earlier_row").isNull(), "inserted")
        .when(F.col("_earlier_row") != F.col("row_id"), "updated")
        .otherwise("kept")
    )
    labeled = after.join(previous, "order_item_id", "left").withColumn(
        "merge_action", action
    )
    return labeled.drop("_earlier_row")
