"""Derive star schema tables from a folder of input tables without persisting them."""

from pyspark.sql import DataFrame, SparkSession

from orderstar.functions.dates import DEFAULT_CALENDAR
from orderstar.schema import DIM_REGION, DIM_SHIPPING, FACT_ORDERS
from orderstar.session import run_concurrently
from orderstar.sources.inputs import read_staging
from orderstar.star import dimensions, fact, lines
from orderstar.star.model import StagedStar


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per day from the first to the last valid date in staging."""
    calendar = lines.infer_calendar(read_staging(spark, folder))
    if calendar is None:
        return dimensions.date_spine(spark, DEFAULT_CALENDAR).limit(0)
    return dimensions.date_spine(spark, calendar)


def parse_date_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order and ship dates of each staged row as yyyymmdd keys."""
    return lines.parse_date_keys(read_staging(spark, folder))


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per customer, excluding email, password and street."""
    return dimensions.dim_customer(read_staging(spark, folder))


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per product, with its category and department."""
    return dimensions.dim_product(read_staging(spark, folder))


def dim_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per destination, with its surrogate key."""
    return dimensions.dim_region(read_staging(spark, folder))


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per order line, with its dimension keys and measures."""
    staging = read_staging(spark, folder)
    regions, modes = run_concurrently(
        spark,
        lambda: dimensions.surrogate_keys(staging, DIM_REGION),
        lambda: dimensions.surrogate_keys(staging, DIM_SHIPPING),
    )
    return fact.fact_orders(staging, regions, modes).selectExpr(*FACT_ORDERS.columns)


def delivery_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order line's actual and scheduled delivery days and its late delivery flag."""
    return StagedStar.read(spark, folder).lines(
        "order_item_id",
        "delivery_days",
        "days_for_shipment_scheduled",
        "is_late_delivery",
    )
