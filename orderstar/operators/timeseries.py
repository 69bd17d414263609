"""Monthly aggregation and gap filling for daily time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.dates import Calendar, year_month
from orderstar.functions.measures import zero_if_null


def aggregate_by_month(
    df: DataFrame,
    *measures: Column,
    day: Column | str = "order_day",
    by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate per ``by`` and ``year_month``, formatting the month per group rather than per row."""
    totals = df.groupBy(*by, F.trunc(day, "month").alias("year_month")).agg(*measures)
    return totals.withColumn("year_month", year_month("year_month"))


def fill_missing_days(daily: DataFrame, key: str, calendar: Calendar) -> DataFrame:
    """Expand daily totals to one row per key and calendar day, filling missing measures with 0.

    ``daily`` must have at most one row per key and ``full_date``, within the calendar; its other
    columns are measures. Each row is exploded across the gap that follows it, so the input is read
    once and no key has more rows than the calendar has days.
    """
    window = Window.partitionBy(key).orderBy("full_date")
    is_first = F.lag("full_date").over(window).isNull()
    spans = daily.withColumns(
        {
            "_from": F.when(is_first, calendar.start).otherwise(F.col("full_date")),
            "_to": F.coalesce(
                F.date_sub(F.lead("full_date").over(window), 1), F.lit(calendar.end)
            ),
        }
    )
    is_source_day = F.col("_day") == F.col("full_date")
    measures = [name for name in daily.columns if name not in (key, "full_date")]
    return spans.withColumn("_day", F.explode(F.sequence("_from", "_to"))).select(
        key,
        F.col("_day").alias("full_date"),
        *[
            zero_if_null(F.when(is_source_day, F.col(name))).alias(name)
            for name in measures
        ],
    )
