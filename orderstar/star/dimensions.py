"""Build the five dimensions. All staging rows contribute, even those excluded from the fact table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.functions.dates import Calendar, date_key, year_month
from orderstar.operators.dedup import first_per_key
from orderstar.operators.joins import SkewProfile, fits_broadcast
from orderstar.operators.numbering import with_row_numbers
from orderstar.operators.screening import build_bloom_filter
from orderstar.operators.spellings import (
    get_first_spellings,
    spelled_rows,
    with_match_keys,
)
from orderstar.schema import (
    COLUMN_TYPES,
    CUSTOMER_ATTRIBUTES,
    DIM_REGION,
    DIM_SHIPPING,
    GEOGRAPHY_COLUMNS,
    LINE_NAME_COLUMNS,
    PRODUCT_ATTRIBUTES,
    Table,
)
from orderstar.sources.scratch import materialize_as_parquet

# English month and weekday names. Using date formatting would involve a time zone conversion.
MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
WEEKDAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()


def date_spine(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Generate one ``full_date`` row per calendar day."""
    days_df = spark.range(calendar.day_count, numPartitions=1)
    return days_df.select(
        F.date_add(F.lit(calendar.start), days_df.id.cast("int")).alias("full_date")
    )


def dim_date(spine_df: DataFrame) -> DataFrame:
    """Derive calendar attributes for each ``full_date``. Weekdays run from Monday 0 to Sunday 6."""
    date_col = "full_date"
    attributes = {
        "date_key": date_key(date_col),
        "full_date": F.col(date_col),
        "year_num": F.year(date_col),
        "quarter_num": F.quarter(date_col),
        "quarter_name": F.concat(F.lit("Q"), F.quarter(date_col)),
        "month_num": F.month(date_col),
        "month_name_val": F.get(F.lit(MONTH_NAMES), F.month(date_col) - 1),
        "year_month": year_month(date_col),
        "day_num": F.dayofmonth(date_col),
        "weekday_num": F.weekday(date_col),
        "weekday_name": F.get(F.lit(WEEKDAY_NAMES), F.weekday(date_col)),
        "is_weekend": F.weekday(date_col) >= 5,
    }
    typed_columns = [
        column.cast(COLUMN_TYPES[name]).alias(name)
        for name, column in attributes.items()
    ]
    return spine_df.select(*typed_columns)


def select_member_rows(staging: DataFrame, key: str) -> DataFrame:
    """Select staging rows with a non-null ``key`` and add ``first_item_id`` for ``member_rank``."""
    return staging.filter(f"{key} IS NOT NULL").selectExpr(
        "*", "order_item_id AS first_item_id"
    )


def member_rank() -> Column:
    """Return the sort key that picks a member's first row: line id (nulls first), then load order."""
    return F.struct("first_item_id", "row_id")


def select_member_candidates(staging: DataFrame) -> DataFrame:
    """Prefilter staging to a small superset of the first rows of all customers and products.

    Deduplicating by ``member_rank`` sorts rows along with all their attributes. Finding each
    member's minimum line id needs neither a sort nor the attributes, and only a row with that id
    or a null id can rank first.
    """
    keys = ["customer_id", "product_card_id"]
    attributes = CUSTOMER_ATTRIBUTES + PRODUCT_ATTRIBUTES
    df = staging.select("row_id", "order_item_id", *keys, *attributes)
    if fits_broadcast(df):
        return df
    members_df = df.select(
        F.posexplode(F.array(*keys)).alias("kind", "member"), "order_item_id"
    )
    min_ids_df = members_df.groupBy("kind", "member").agg(
        F.min("order_item_id").alias("order_item_id")
    )
    may_be_min_id = build_bloom_filter(min_ids_df.select("order_item_id"))
    return materialize_as_parquet(df.filter(F.isnull("order_item_id") | may_be_min_id))


def dim_customer(
    staging: DataFrame, columns: Sequence[str] = CUSTOMER_ATTRIBUTES
) -> DataFrame:
    """Return one row per customer, copied unchanged from its first row. No history is kept."""
    return _get_first_row_per_member(staging, "customer_id", columns)


def dim_product(
    staging: DataFrame, columns: Sequence[str] = PRODUCT_ATTRIBUTES
) -> DataFrame:
    """Return one row per product, copied unchanged from its first row. No history is kept."""
    return _get_first_row_per_member(staging, "product_card_id", columns)


def _get_first_row_per_member(
    staging: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    return first_per_key(
        select_member_rows(staging, key), [key], member_rank(), [key, *columns]
    )


def natural_key(dimension: Table) -> list[str]:
    """Return the natural key columns of the region or shipping dimension."""
    return [name for name in dimension.columns if name != dimension.rules.primary_key]


def with_dimension_match_keys(df: DataFrame, dimension: Table) -> DataFrame:
    return with_match_keys(df, natural_key(dimension))


class NameUsage:
    """A single-scan summary of staging's name columns, used for spellings, dimensions and hot keys.

    ``rows`` is shaped like a small staging table. It has one row per exact geography and,
    separately, one per combination of the other ``columns``, each with its minimum ``row_id`` and
    its ``row_count``.
    """

    def __init__(self, staging: DataFrame, columns: Sequence[str] = LINE_NAME_COLUMNS):
        other_columns = [name for name in columns if name not in GEOGRAPHY_COLUMNS]
        self.rows = materialize_as_parquet(
            staging.groupingSets([GEOGRAPHY_COLUMNS, other_columns], *columns).agg(
                F.min("row_id").alias("row_id"),
                F.count("*").alias("row_count"),
                F.expr(f"grouping({GEOGRAPHY_COLUMNS[0]}) = 0 AS is_geography"),
            )
        )
        match_keys_df = with_match_keys(self.rows, LINE_NAME_COLUMNS)
        self.census = SkewProfile(
            match_keys_df, GEOGRAPHY_COLUMNS, ["shipping_mode"], weight="row_count"
        )

    def of(self, dimension: Table) -> DataFrame:
        """Return the summary rows for the region or shipping dimension."""
        return self.rows.filter(F.col("is_geography") == (dimension == DIM_REGION))

    def row_count(self) -> int:
        return self.of(DIM_REGION).agg(F.sum("row_count")).first()[0] or 0


def get_distinct_members(staging: DataFrame, dimension: Table) -> DataFrame:
    """Return the distinct region or shipping members, with names normalized to match keys."""
    key_columns = natural_key(dimension)
    required = [name for name in key_columns if name in dimension.rules.not_null]
    return with_dimension_match_keys(
        staging.select(*key_columns).dropna(subset=required), dimension
    ).distinct()


def surrogate_keys(
    staging: DataFrame, dimension: Table, known: DataFrame | None = None
) -> DataFrame:
    """Assign the next surrogate keys to members from ``get_distinct_members`` not yet in ``known``.

    Members are numbered from 1 in natural key order, so the keys are deterministic. ``known``
    holds the existing dimension rows, with names normalized to match keys.
    """
    surrogate_key = dimension.rules.primary_key
    key_columns = natural_key(dimension)
    members_df = get_distinct_members(staging, dimension)
    max_key = 0
    if known is not None and not known.isEmpty():
        members_df = members_df.subtract(known.select(*key_columns))
        max_key = known.agg(F.max(surrogate_key)).first()[0]
    numbered_df, _ = with_row_numbers(members_df, key_columns)
    return numbered_df.selectExpr(
        f"int({max_key} + position) AS {surrogate_key}", *key_columns
    )


def dim_region(staging: DataFrame) -> DataFrame:
    """Return each distinct five-part geography with its surrogate key, including those with nulls."""
    return build_surrogate_dimension(NameUsage(staging), DIM_REGION)


def dim_shipping(staging: DataFrame) -> DataFrame:
    """Return each distinct non-null shipping mode with its surrogate key."""
    return build_surrogate_dimension(NameUsage(staging), DIM_SHIPPING)


def build_surrogate_dimension(usage: NameUsage, dimension: Table) -> DataFrame:
    df = usage.of(dimension)
    key_columns = natural_key(dimension)
    return spelled_rows(
        surrogate_keys(df, dimension), get_first_spellings(df, key_columns), key_columns
    )
