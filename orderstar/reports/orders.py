"""Reports on order status, order fulfilment and line-level details."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions import measures as m
from orderstar.functions.text import customer_name, match_key
from orderstar.operators.timeseries import aggregate_by_month
from orderstar.schema import LINE_NAME_COLUMNS
from orderstar.star.model import Star


def order_status_breakdown(star: Star) -> DataFrame:
    """Return orders, lines and sales per status. An order counts under each of its statuses."""
    totals = (
        star.lines("order_status", "order_id", "sales")
        .groupBy(match_key("order_status").alias("order_status"))
        .agg(m.order_count(), m.line_count(), m.total_sales())
    )
    return star.spelled(totals, "order_status")


def order_fulfilment(star: Star) -> DataFrame:
    """Return on-time, in-full and on-time-in-full (OTIF) rates by month of an order's first line.

    A customer waits for the whole order, so this is stricter than the line-level late rate. An
    order is on time if every line is flagged as not late, and in full if no line was canceled.
    """
    orders = (
        star.lines("order_id", "order_day", "is_late_delivery", "delivery_status")
        .groupBy("order_id")
        .agg(
            F.min("order_day").alias("order_day"),
            F.every(F.col("is_late_delivery").eqNullSafe(0)).alias("on_time"),
            F.every(~m.is_canceled()).alias("in_full"),
        )
        .withColumn("on_time_in_full", F.col("on_time") & F.col("in_full"))
    )
    rates = [
        m.percentage(F.count_if(outcome), F.count("*")).alias(f"{outcome}_pct")
        for outcome in ("on_time", "in_full", "on_time_in_full")
    ]
    return aggregate_by_month(
        orders, F.count("*").alias("order_count"), *rates
    ).orderBy("year_month")


def order_details(star: Star) -> DataFrame:
    """Return every order line, denormalized with its dimension attributes and measures."""
    id_and_date_columns = ["order_item_id", "order_id", "order_day", "ship_day"]
    product_columns = ["product_name", "category_name", "department_name"]
    fact_columns = [
        "order_status",
        "delivery_status",
        "delivery_days",
        "order_item_quantity",
        "sales",
        "order_profit_per_order",
    ]
    customers = star.customers("customer_fname", "customer_lname", "customer_segment")

    def join_dimensions(df: DataFrame) -> DataFrame:
        """Join customers, then products, which go last because their strings are longer."""
        return star.join_members(
            star.join_members(df, customers), star.products(*product_columns)
        )

    columns = [
        *id_and_date_columns,
        "customer_id",
        "product_card_id",
        *LINE_NAME_COLUMNS,
        *fact_columns,
    ]
    return star.joined_lines(join_dimensions, *columns, named=True).select(
        *id_and_date_columns,
        "customer_id",
        customer_name(),
        "customer_segment",
        "product_card_id",
        *product_columns,
        *LINE_NAME_COLUMNS,
        *fact_columns,
    )
