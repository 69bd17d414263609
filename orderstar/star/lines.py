"""Validate and deduplicate staged rows into order lines, and report rejection reasons.

A row is *valid* if it has all four ids, a shipping mode, all geography columns, and two valid dates
within the calendar. Valid rows are deduplicated by ``order_item_id``, keeping the first to arrive
(the lowest ``row_id``) as the *order line*.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.functions.dates import Calendar, date_key, parse_day
from orderstar.operators.dedup import first_per_key, deduplicate_by_key
from orderstar.operators.joins import with_size_estimate
from orderstar.operators.screening import build_duplicate_key_filter
from orderstar.schema import (
    GEOGRAPHY_COLUMNS,
    ID_COLUMNS,
    REJECTED_ROWS,
    REQUIRED_COLUMNS,
)

LINE_KEY = ("order_item_id",)
REPEATED_ID = "repeated_id"
OUTSIDE_CALENDAR = "outside_calendar"


def with_dates(staging: DataFrame) -> DataFrame:
    """Add ``order_day``, ``ship_day`` and their yyyymmdd keys, null for invalid date strings."""
    days = F.struct(
        parse_day("order_date").alias("order_day"),
        parse_day("shipping_date").alias("ship_day"),
    )
    # Predicate pushdown copies a projected column's expression into every filter on it.
    # Using a generator prevents that, so each string is parsed only once.
    return staging.select("*", F.inline(F.array(days))).withColumns(
        {"order_date_key": date_key("order_day"), "ship_date_key": date_key("ship_day")}
    )


def parse_date_keys(staging: DataFrame) -> DataFrame:
    """Return both date keys for each distinct row, including dates outside the calendar."""
    return (
        with_dates(staging)
        .select("row_id", "order_date_key", "ship_date_key")
        .distinct()
    )


def infer_calendar(staging: DataFrame) -> Calendar | None:
    """Return the shortest calendar covering all valid order and ship dates, or None if none exist."""
    date_cols = ["order_day", "ship_day"]
    first, last = (
        with_dates(staging)
        .agg(F.min(F.least(*date_cols)), F.max(F.greatest(*date_cols)))
        .first()
    )
    return Calendar(first, last) if first else None


def with_delivery_measures(df: DataFrame) -> DataFrame:
    """Add ``delivery_days`` and ``is_late_delivery``.

    Both are copied from the source, not recomputed from the dates or the schedule.
    """
    return df.selectExpr(
        "*",
        "days_for_shipping_real AS delivery_days",
        "late_delivery_risk AS is_late_delivery",
    )


def any_null(columns: Sequence[str]) -> Column:
    return F.expr(" OR ".join(f"{name} IS NULL" for name in columns))


def is_within_calendar(calendar: Calendar) -> Column:
    return calendar.covers("order_day") & calendar.covers("ship_day")


def filter_valid_rows(staging: DataFrame, calendar: Calendar) -> DataFrame:
    """Return valid rows, including duplicates, with parsed dates and delivery measures."""
    complete_df = staging.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS)
    )
    return with_delivery_measures(
        with_dates(complete_df).filter(is_within_calendar(calendar))
    )


def order_lines(
    staging: DataFrame, calendar: Calendar, columns: Sequence[str]
) -> DataFrame:
    """Return the given columns of the valid, deduplicated order lines."""
    return first_per_key(
        filter_valid_rows(staging, calendar), LINE_KEY, "row_id", columns
    )


def rejected_rows(
    staging: DataFrame,
    calendar: Calendar,
    lines: DataFrame | None = None,
    contested: Column | None = None,
    suspects: DataFrame | None = None,
    copied: Column | None = None,
) -> DataFrame:
    """Return each distinct rejected staging row with the first ``reason`` that applies.

    All columns except PII are retained. Invalid rows need no join to detect, and a valid row can
    only be rejected if another row shares its line id. Only those duplicates are anti-joined to the
    order lines, using ``row_id`` as the join key so that a hot line id cannot skew the join.

    A load can pass in results it has already computed: ``lines``, which must include at least the
    staged order lines with duplicate ids; ``contested``, a filter for line ids shared by several
    valid rows; ``suspects``, the result of ``find_reject_candidates``; and ``copied``, a filter for
    duplicate row ids.
    """
    if contested is None:
        existing_lines = (
            [] if lines is None else [lines.join(staging, "row_id", "left_anti")]
        )
        contested = build_duplicate_key_filter(LINE_KEY, staging, *existing_lines)
    if lines is None:
        accepted_ids = order_lines(staging.filter(contested), calendar, ["row_id"])
    else:
        accepted_ids = lines.filter(contested).select("row_id")
    if suspects is None:
        suspects = find_reject_candidates(staging, calendar, contested)
    if copied is None:
        copied = build_duplicate_key_filter(["row_id"], suspects)
    is_invalid = F.isnotnull("reason")
    duplicates = suspects.filter(~is_invalid).join(
        with_size_estimate(accepted_ids), "row_id", "left_anti"
    )
    rejected_df = suspects.filter(is_invalid).union(
        duplicates.withColumn("reason", F.lit(REPEATED_ID))
    )
    return deduplicate_by_key(rejected_df, ["row_id"], "row_id", copied)


def find_reject_candidates(
    staging: DataFrame, calendar: Calendar, contested: Column
) -> DataFrame:
    """Return invalid rows with their ``reason``, plus rows matching the duplicate line id filter."""
    validated_df = with_dates(staging).withColumn("reason", _rejection_reason(calendar))
    candidates = validated_df.filter(F.isnotnull("reason") | contested)
    return with_size_estimate(candidates.selectExpr(*REJECTED_ROWS.schema.names))


def _rejection_reason(calendar: Calendar) -> Column:
    """Return the reason code of the first failed validation check, or null for a valid row."""
    return (
        F.when(any_null(ID_COLUMNS), "missing_id")
        .when(any_null(["shipping_mode"]), "missing_mode")
        .when(any_null(GEOGRAPHY_COLUMNS), "missing_geography")
        .when(any_null(["order_day", "ship_day"]), "bad_date")
        .when(~is_within_calendar(calendar), OUTSIDE_CALENDAR)
    )
