"""Train each model on a directory of input tables and evaluate it on the most recent months.

Predictions, error metrics and models are saved to a new warehouse in the checkpoint directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderstar.forecasting import demand, jobs, lateness, purchasing, replenishment
from orderstar.functions.dates import Calendar
from orderstar.operators.spellings import with_match_keys
from orderstar.reports.inventory import current_stock
from orderstar.sources.inputs import Feeds, read_input
from orderstar.sources.warehouse import Warehouse
from orderstar.star.model import StagedStar

HOLDOUT_QUARTER = Calendar(date(2017, 11, 1), date(2018, 1, 31))
DELIVERY_HOLDOUT_START = date(2017, 8, 1)


def product_demand_smoothing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's smoothed level, trend and forecast units for next month."""
    return demand.product_demand_smoothing(StagedStar.read(spark, folder))


def sales_forecast(
    spark: SparkSession, folder: str, horizon: Calendar = HOLDOUT_QUARTER
) -> DataFrame:
    """Return forecast and actual sales by market and day."""
    with Warehouse.scratch(spark).update() as update:
        jobs.forecast_sales(update, StagedStar.read(spark, folder), horizon)
    return update.read("sales_forecast").drop("baseline")


def demand_prediction(
    spark: SparkSession, folder: str, cutoff: date = HOLDOUT_QUARTER.start
) -> DataFrame:
    """Return predicted and actual units by product over a three-month horizon."""
    with Warehouse.scratch(spark).update() as update:
        jobs.predict_demand(update, StagedStar.read(spark, folder), cutoff)
    return update.read("demand_prediction").drop("baseline")


def late_delivery_prediction(
    spark: SparkSession, folder: str, cutoff: date = DELIVERY_HOLDOUT_START
) -> DataFrame:
    """Return the late delivery probability and actual label for each holdout order line."""
    star = StagedStar.read(spark, folder).keeping(*lateness.LINE_COLUMNS)
    with Warehouse.scratch(spark).update() as update:
        jobs.predict_lateness(update, star, cutoff)
    return update.read("late_delivery_prediction").drop("baseline")


def customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's recency, orders, sales and assigned segment (one of five)."""
    with Warehouse.scratch(spark).update() as update:
        jobs.cluster_customers(update, StagedStar.read(spark, folder))
    return update.read("customer_clusters")


def inventory_optimization(spark: SparkSession, folder: str) -> DataFrame:
    """Plan next month's stock usage, transfers, purchases, shortages and held stock, with costs."""
    star = StagedStar.read(spark, folder).keeping(*replenishment.LINE_COLUMNS)
    return replenishment.inventory_optimization(star, Feeds.read(spark, folder))


def purchase_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Plan next quarter's cheapest purchases and transfers from actual offers, lanes and costs."""
    star = StagedStar.read(spark, folder)
    feeds = Feeds.read(spark, folder)
    locations = with_match_keys(feeds.stock_locations, ["market"])
    plan = purchasing.purchase_plan(
        replenishment.forecast_market_demand(star, purchasing.PLANNED_MONTHS),
        current_stock(feeds.stock_snapshots),
        read_input(spark, folder, "supplier_offers"),
        read_input(spark, folder, "inventory_costs"),
        purchasing.find_cheapest_routes(
            locations, read_input(spark, folder, "transfer_rates")
        ),
    )
    return star.spelled_rows(plan, "market")
