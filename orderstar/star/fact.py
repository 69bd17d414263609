"""Build the order-line fact table."""

from pyspark.sql import DataFrame

from orderstar.functions.dates import DEFAULT_CALENDAR, Calendar
from orderstar.operators.dedup import first_per_key
from orderstar.operators.joins import SkewProfile, lookup_join, with_size_estimate
from orderstar.operators.spellings import with_match_keys
from orderstar.schema import FACT_ORDERS, GEOGRAPHY_COLUMNS, LINE_NAME_COLUMNS
from orderstar.star.lines import LINE_KEY, filter_valid_rows


def build_fact_rows(
    staging: DataFrame,
    region_df: DataFrame,
    shipping_df: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
    skew_profile: SkewProfile | None = None,
) -> DataFrame:
    """Transform valid staging rows to the fact table schema, without deduplicating them.

    ``region_df`` and ``shipping_df`` are the two surrogate-key dimensions; their names need not be
    normalized. ``skew_profile`` holds the geography and shipping mode hot keys, if already computed.
    """
    df = with_match_keys(filter_valid_rows(staging, calendar), LINE_NAME_COLUMNS)
    skew_profile = skew_profile or SkewProfile(
        with_match_keys(staging, LINE_NAME_COLUMNS),
        GEOGRAPHY_COLUMNS,
        ["shipping_mode"],
    )
    for dim_df, join_keys in (
        (region_df, GEOGRAPHY_COLUMNS),
        (shipping_df, ["shipping_mode"]),
    ):
        df = lookup_join(
            df,
            with_size_estimate(with_match_keys(dim_df, join_keys)),
            join_keys,
            like=skew_profile,
        )
    return df.selectExpr(*FACT_ORDERS.schema.names)


def fact_orders(
    staging: DataFrame,
    region_df: DataFrame,
    shipping_df: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Return one row per order line with its dimension keys, measures and source ``row_id``.

    Surrogate keys are resolved before deduplication, so its shuffle carries two integers instead
    of six strings.
    """
    return first_per_key(
        build_fact_rows(staging, region_df, shipping_df, calendar), LINE_KEY, "row_id"
    )
