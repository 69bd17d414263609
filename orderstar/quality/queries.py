"""Entry points that run each profile and data quality check on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from orderstar.functions.dates import DEFAULT_CALENDAR
from orderstar.quality import consistency, constraints, profiling
from orderstar.schema import (
    DIM_REGION,
    DIM_SHIPPING,
    FACT_ORDERS,
    REQUIRED_COLUMNS,
    SOURCE_COLUMNS,
    STAR_TABLES,
)
from orderstar.sources.inputs import (
    LAST_REFRESH,
    Feeds,
    loaded_before,
    read_input,
    read_staging,
)
from orderstar.star import dimensions
from orderstar.star.lines import LINE_KEY
from orderstar.star.model import StagedStar


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in staging and in each table that a load would build from it."""
    star = StagedStar.read(spark, folder)
    other_tables = {
        "dim_date": dimensions.date_spine(spark, star.calendar),
        "fact_orders": star.lines(*LINE_KEY),
    }
    return profiling.member_counts(star.staging).union(
        profiling.row_counts(other_tables)
    )


def geo_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct markets, regions, countries, states and cities in staging."""
    return profiling.geo_cardinality(read_staging(spark, folder))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find geography and shipping mode spellings that differ only in case or accents."""
    return profiling.spelling_variants(read_staging(spark, folder))


def date_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the range and validity of the staged order and ship dates."""
    return profiling.date_coverage(read_staging(spark, folder))


def approx_staging_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls, approximate distinct counts and string lengths of the 53 source columns."""
    return profiling.approx_profile(
        read_staging(spark, folder).selectExpr(*SOURCE_COLUMNS)
    )


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find line ids staged more than once, as exact duplicates or conflicting versions."""
    source_df = read_staging(spark, folder).selectExpr(*SOURCE_COLUMNS)
    return constraints.check_unique(source_df, LINE_KEY)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in the staging columns required to load a row."""
    return constraints.check_not_null(read_staging(spark, folder), REQUIRED_COLUMNS)


def check_foreign_keys(
    spark: SparkSession, folder: str, refreshed: str = LAST_REFRESH
) -> DataFrame:
    """Find staged rows with no match in the dimensions as of the ``refreshed`` timestamp."""
    staging = read_staging(spark, folder)
    reference_df = staging.filter(loaded_before(refreshed))
    return constraints.check_foreign_keys(staging, reference_df, DEFAULT_CALENDAR)


def check_star_text_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the strings a load would write to the star schema with their length limits."""
    star = StagedStar.read(spark, folder)
    name_usage = dimensions.NameUsage(star.staging)
    tables = {
        "dim_date": dimensions.dim_date(dimensions.date_spine(spark, star.calendar)),
        "dim_customer": dimensions.dim_customer(star.staging),
        "dim_product": dimensions.dim_product(star.staging),
        "dim_region": dimensions.build_surrogate_dimension(name_usage, DIM_REGION),
        "dim_shipping": dimensions.build_surrogate_dimension(name_usage, DIM_SHIPPING),
        "fact_orders": star.lines(*FACT_ORDERS.rules.text_limits),
    }
    return constraints.check_text_limits(
        tables, {table.name: table.rules for table in STAR_TABLES}
    )


def check_column_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Find fields in the pending order files that violate their column domains."""
    return constraints.check_column_domains(
        read_input(spark, folder, "order_file_lines")
    )


def check_line_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Find order lines with inconsistent amounts, day counts, late flags or redundant ids."""
    return consistency.check_line_consistency(read_staging(spark, folder))


def dimension_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers and products with conflicting attributes in staging."""
    return consistency.dimension_conflicts(read_staging(spark, folder))


def check_feed_links(spark: SparkSession, folder: str) -> DataFrame:
    """Find feed rows without an order line, and order lines without a feed row."""
    return consistency.check_feed_links(
        StagedStar.read(spark, folder), Feeds.read(spark, folder)
    )
