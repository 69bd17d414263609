"""Staging data profiles: row counts, date ranges, cardinality and spelling variants."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderstar.functions.dates import DEFAULT_CALENDAR, Calendar
from orderstar.functions.measures import SKETCH_PRECISION
from orderstar.operators.spellings import (
    SPELLING_KEY,
    get_distinct_spellings,
    with_match_keys,
)
from orderstar.schema import GEOGRAPHY_COLUMNS, LINE_NAME_COLUMNS
from orderstar.sources.scratch import checkpoint
from orderstar.star.lines import with_dates

GEOGRAPHY_COUNTS = dict(
    zip(GEOGRAPHY_COLUMNS, ("markets", "regions", "countries", "states", "cities"))
)
DATE_COLUMNS = {"order_date": "order_day", "shipping_date": "ship_day"}
# Number of intermediate partitions that merge the per-task sketches before the final merge.
SKETCH_MERGE_PARTITIONS = 256


def row_counts(tables: Mapping[str, DataFrame], *extra_aggs: Column) -> DataFrame:
    """Return ``table_name, row_count`` and any ``extra_aggs`` for each table."""
    counts = [
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            *extra_aggs,
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def member_counts(staging: DataFrame) -> DataFrame:
    """Return ``row_counts`` for staging and the four dimensions it would produce, in one scan."""
    dimension_keys = {
        "dim_customer": ["customer_id"],
        "dim_product": ["product_card_id"],
        "dim_region": GEOGRAPHY_COLUMNS,
        "dim_shipping": ["shipping_mode"],
    }
    columns = [name for key in dimension_keys.values() for name in key]
    raw_key_counts = staging.groupingSets(list(dimension_keys.values()), *columns).agg(
        F.count("*").alias("rows"),
        F.expr(f"grouping({GEOGRAPHY_COLUMNS[0]}) = 0 AS is_geography"),
    )
    members = with_match_keys(raw_key_counts, LINE_NAME_COLUMNS).groupBy(
        *columns, "is_geography"
    )
    count_exprs = {name: f"count({key[0]})" for name, key in dimension_keys.items()} | {
        "dim_region": "count_if(is_geography)",
        "staging": "coalesce(sum(rows) FILTER (WHERE is_geography), 0)",
    }
    totals = members.agg(F.sum("rows").alias("rows")).selectExpr(
        *[f"{expr} AS {name}" for name, expr in count_exprs.items()]
    )
    return totals.unpivot([], list(count_exprs), "table_name", "row_count")


def geo_cardinality(df: DataFrame) -> DataFrame:
    """Count the distinct names in each geography column independently."""
    return count_distinct_names(
        get_distinct_spellings(df, GEOGRAPHY_COLUMNS).select(*SPELLING_KEY).distinct()
    )


def count_distinct_names(spellings: DataFrame) -> DataFrame:
    """Compute ``geo_cardinality`` from a table with one row per column and name."""
    return spellings.agg(
        *[
            F.count_if(F.col("column_name") == column).alias(label)
            for column, label in GEOGRAPHY_COUNTS.items()
        ]
    )


def spelling_variants(
    staging: DataFrame, columns: Sequence[str] = LINE_NAME_COLUMNS
) -> DataFrame:
    """Return spellings that share a match key, with the canonical spelling used in reports."""
    spellings = checkpoint(get_distinct_spellings(staging, columns))
    canonical_spellings = (
        spellings.groupBy(*SPELLING_KEY)
        .agg(
            F.min_by("spelling", "row_id").alias("kept_spelling"),
            F.count("*").alias("variants"),
        )
        .filter("variants > 1")
    )
    return spellings.join(canonical_spellings, list(SPELLING_KEY)).select(
        "column_name", "spelling", "kept_spelling", "row_count"
    )


def date_coverage(
    staging: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each date column's range and its valid, null, invalid and out-of-calendar counts.

    The range uses parsed dates because the raw strings don't sort chronologically:
    9/30/2015 sorts after 1/31/2018.
    """
    summaries = [
        F.struct(
            F.lit(raw_column).alias("column_name"),
            F.min(parsed_column).alias("first_date"),
            F.max(parsed_column).alias("last_date"),
            F.count(parsed_column).alias("valid_count"),
            (F.count("*") - F.count(raw_column)).alias("null_count"),
            (F.count(raw_column) - F.count(parsed_column)).alias("invalid_count"),
            F.count_if(~calendar.covers(parsed_column)).alias("outside_calendar_count"),
        )
        for raw_column, parsed_column in DATE_COLUMNS.items()
    ]
    return (
        with_dates(staging)
        .agg(F.array(*summaries).alias("both"))
        .select(F.inline("both"))
    )


def approx_profile(df: DataFrame) -> DataFrame:
    """Return each column's null count, approximate distinct count and maximum string length.

    All columns are profiled in one scan, and only sketches are shuffled. Values are hashed first
    because HLL sketches don't support decimals and ignore empty strings.
    """
    input_exprs = []
    partial_aggs = ["count(*) AS row_count"]
    final_aggs = []
    for index, field in enumerate(df.schema):
        quoted_name = f"`{field.name}`"
        length_expr = (
            f"length({quoted_name})"
            if isinstance(field.dataType, StringType)
            else "int(NULL)"
        )
        input_exprs += [
            f"if({quoted_name} IS NULL, NULL, xxhash64({quoted_name})) AS hash_{index}",
            f"{length_expr} AS length_{index}",
        ]
        partial_aggs += [
            f"count(hash_{index}) AS values_{index}",
            f"hll_sketch_agg(hash_{index}, {SKETCH_PRECISION}) AS sketch_{index}",
            f"max(length_{index}) AS length_{index}",
        ]
        final_aggs.append(f"""struct('{field.name}' AS column_name,
                       coalesce(sum(row_count - values_{index}), 0) AS null_count,
                       hll_sketch_estimate(hll_union_agg(sketch_{index})) AS approx_distinct,
                       max(length_{index}) AS max_length)""")
    return (
        df.selectExpr(
            f"spark_partition_id() % {SKETCH_MERGE_PARTITIONS} AS merger", *input_exprs
        )
        .groupBy("merger")
        .agg(*map(F.expr, partial_aggs))
        .selectExpr(f"array({', '.join(final_aggs)}) AS profile")
        .select(F.inline("profile"))
    )
