"""Entry points for running each report as an ad hoc query on a folder of input tables.

These derive the star schema from staging on each call. To run many reports, build it once and pass
a ``StoredStar`` to the report functions. See their docstrings for metric definitions.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderstar.reports import (
    customers,
    estimates,
    inventory,
    logistics,
    orders,
    products,
    regions,
    sales,
    suppliers,
)
from orderstar.sources.inputs import read_input
from orderstar.sources.warehouse import Warehouse
from orderstar.star import slicing
from orderstar.star.model import StagedStar

# The dashboard's default slicer settings.
CORE_BUSINESS_SLICERS = slicing.Slicers(
    first_day=date(2015, 7, 1),
    last_day=date(2017, 12, 31),
    markets=("norvalia", "austremar", "telumbra"),
    segments=("household", "business"),
    categories=("hand tools", "cafe ware", "storage"),
    shipping_modes=("ground", "air"),
)
LAST_ORDER_DAY = date(2018, 1, 31)


def _read_star_and_feeds(spark: SparkSession, folder: str, *feeds: str) -> tuple:
    return StagedStar.read(spark, folder), *[
        read_input(spark, folder, feed) for feed in feeds
    ]


def executive_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales, profit, orders, average delivery days and late delivery rate in one row."""
    return sales.executive_kpis(StagedStar.read(spark, folder))


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales, profit and orders per month."""
    return sales.monthly_sales(StagedStar.read(spark, folder))


def profit_margin_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the profit margin per month."""
    return sales.profit_margin_trend(StagedStar.read(spark, folder))


def running_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly sales and their running total."""
    return sales.running_sales(StagedStar.read(spark, folder))


def sales_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-over-month (MoM) and year-over-year (YoY) sales growth."""
    return sales.sales_growth(StagedStar.read(spark, folder))


def calendar_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return MoM and YoY growth per product and overall, including months without sales."""
    return sales.calendar_growth(StagedStar.read(spark, folder))


def daily_sales_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily, period-to-date, trailing and prior-year sales per market."""
    return sales.daily_sales_to_date(StagedStar.read(spark, folder))


def discount_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return units, sales and margin per discount rate band."""
    return sales.discount_impact(StagedStar.read(spark, folder))


def slicer_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return KPIs for all combinations of year, market and shipping mode."""
    return sales.slicer_cube(StagedStar.read(spark, folder))


def slice_star(
    spark: SparkSession, folder: str, slicers: slicing.Slicers = CORE_BUSINESS_SLICERS
) -> DataFrame:
    """Return monthly sales for the lines that match the slicer filters."""
    return sales.monthly_sales(
        slicing.SlicedStar(StagedStar.read(spark, folder), slicers)
    )


def profit_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales, profit, orders and margin per region."""
    return regions.profit_by_region(StagedStar.read(spark, folder))


def geo_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales, profit and orders at every level of the geography hierarchy."""
    return regions.geo_drilldown(StagedStar.read(spark, folder))


def top_products_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 products by sales in each region."""
    return regions.top_products_by_region(StagedStar.read(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 customers."""
    return customers.top_customers(StagedStar.read(spark, folder))


def sales_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers, sales and margin per customer segment."""
    return customers.sales_by_segment(StagedStar.read(spark, folder))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer retention by monthly acquisition cohort."""
    return customers.customer_cohorts(StagedStar.read(spark, folder))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) quartiles per customer."""
    return customers.customer_rfm_scores(StagedStar.read(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 products by sales."""
    return products.top_products(StagedStar.read(spark, folder))


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales, profit, units, orders and margin per product."""
    return products.product_performance(StagedStar.read(spark, folder))


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales, profit and units per category and department."""
    return products.sales_by_category(StagedStar.read(spark, folder))


def product_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Classify products as fast-moving, moderate or slow-moving by units sold."""
    return products.product_velocity(StagedStar.read(spark, folder))


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify products as A, B or C by cumulative share of sales."""
    return products.product_abc_classes(StagedStar.read(spark, folder))


def order_status_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders, lines and sales per order status."""
    return orders.order_status_breakdown(StagedStar.read(spark, folder))


def order_fulfilment(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly order-level on-time, in-full and on-time-in-full (OTIF) rates."""
    return orders.order_fulfilment(StagedStar.read(spark, folder))


def order_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return every order line, denormalized with its dimension attributes."""
    return orders.order_details(StagedStar.read(spark, folder))


def late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the late delivery rate per delivery status."""
    return logistics.late_deliveries(StagedStar.read(spark, folder))


def shipping_days_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Compare actual and scheduled shipping days per shipping mode."""
    return logistics.shipping_days_by_mode(StagedStar.read(spark, folder))


def delivery_time_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return delivery times and late delivery rate per order month and per ship month."""
    return logistics.delivery_time_trend(StagedStar.read(spark, folder))


def unshipped_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return open and overdue line counts per shipping mode and day."""
    return logistics.unshipped_backlog(StagedStar.read(spark, folder))


def shipping_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Return freight cost per shipping mode."""
    return logistics.shipping_costs(
        *_read_star_and_feeds(spark, folder, "line_freight")
    )


def shipping_mode_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Return delivery time, late delivery rate and freight cost per region and shipping mode."""
    return logistics.shipping_mode_efficiency(
        *_read_star_and_feeds(spark, folder, "line_freight")
    )


def supplier_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return on-time rate, fulfilment rate and lead times per supplier."""
    return suppliers.supplier_performance(
        *_read_star_and_feeds(spark, folder, "line_supplier")
    )


def supplier_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 suppliers by rating."""
    return suppliers.supplier_ratings(
        *_read_star_and_feeds(spark, folder, "line_supplier")
    )


def supplier_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return lead time percentiles per supplier and year."""
    return suppliers.supplier_lead_times(
        *_read_star_and_feeds(spark, folder, "line_supplier")
    )


def inventory_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current stock level and status per product."""
    return inventory.inventory_status(
        *_read_star_and_feeds(spark, folder, "stock_snapshots")
    )


def low_stock_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return low-stock products with their sales velocity."""
    return inventory.low_stock_products(
        *_read_star_and_feeds(spark, folder, "stock_snapshots")
    )


def inventory_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return current stock per location and category."""
    inputs = _read_star_and_feeds(spark, folder, "stock_snapshots", "stock_locations")
    return inventory.inventory_distribution(*inputs)


def stockout_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return stockout periods and their durations per product and location."""
    return inventory.stockout_spells(read_input(spark, folder, "stock_snapshots"))


def stock_at_order_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return stock on hand as of each line's order date."""
    return inventory.stock_at_order_date(
        *_read_star_and_feeds(spark, folder, "stock_snapshots")
    )


def inventory_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Return average and closing stock, availability and turnover per product and month."""
    return inventory.inventory_turnover(
        *_read_star_and_feeds(spark, folder, "stock_snapshots")
    )


def market_stock_cover(
    spark: SparkSession, folder: str, as_of: date = LAST_ORDER_DAY
) -> DataFrame:
    """Return days of stock cover per product and market."""
    inputs = _read_star_and_feeds(spark, folder, "stock_snapshots", "stock_locations")
    return inventory.market_stock_cover(*inputs, as_of)


def reorder_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return safety stock and reorder point per product."""
    return inventory.reorder_points(
        *_read_star_and_feeds(spark, folder, "stock_snapshots")
    )


def approx_distinct_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Store order and customer sketches per month and market, and roll them up."""
    sketches = estimates.distinct_sketches(StagedStar.read(spark, folder))
    with Warehouse.scratch(spark).update() as update:
        update.store("distinct_sketches", sketches)
    return estimates.approx_distinct_rollup(update.read("distinct_sketches"))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate order value quantiles per market and year."""
    return estimates.approx_order_value_quantiles(StagedStar.read(spark, folder))
