"""Reports on delivery time, late deliveries, backlog and freight cost."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions import measures as m
from orderstar.functions.text import match_key
from orderstar.operators.timeseries import fill_missing_days, aggregate_by_month
from orderstar.reports.regions import REGION
from orderstar.star.model import Star

DATE_ROLES = {"order": "order_day", "ship": "ship_day"}
EFFICIENCY_COLUMNS = (*REGION, "shipping_mode", "delivery_days", "is_late_delivery")
FREIGHT_COST_COLUMNS = (*EFFICIENCY_COLUMNS, "sales")


def late_deliveries(star: Star) -> DataFrame:
    """Return the line count and source-flagged late rate per delivery status, most lines first."""
    totals = (
        star.lines("delivery_status", "is_late_delivery")
        .groupBy(match_key("delivery_status").alias("delivery_status"))
        .agg(
            F.count("*").alias("order_line_count"),
            F.sum("is_late_delivery").alias("late_count"),
            m.late_delivery_pct(),
        )
    )
    report = star.spelled(totals, "delivery_status")
    return report.orderBy(F.desc("order_line_count"), "delivery_status")


def shipping_days_by_mode(star: Star) -> DataFrame:
    """Return average actual, scheduled and over-schedule days per shipping mode, slowest first.

    Days over schedule are averaged over lines where both values are non-null, so the result may
    not equal the difference between the other two averages.
    """
    actual = "days_for_shipping_real"
    scheduled = "days_for_shipment_scheduled"
    averages = (
        star.lines("shipping_mode", actual, scheduled)
        .groupBy("shipping_mode")
        .agg(
            F.avg(actual).alias("avg_actual_shipping_days"),
            F.avg(scheduled).alias("avg_scheduled_shipping_days"),
            F.avg(F.col(actual).cast("long") - F.col(scheduled)).alias(
                "avg_days_over_schedule"
            ),
        )
    )
    report = star.spelled(averages, "shipping_mode")
    return report.orderBy(F.desc("avg_actual_shipping_days"), "shipping_mode")


def delivery_time_trend(
    star: Star, date_roles: Sequence[str] = tuple(DATE_ROLES)
) -> DataFrame:
    """Return monthly delivery times and late delivery rate by order date, ship date or both."""
    date_columns = {role: DATE_ROLES[role] for role in date_roles}
    lines = star.lines(
        *date_columns.values(),
        "delivery_days",
        "days_for_shipment_scheduled",
        "is_late_delivery",
    )
    role_structs = [
        F.struct(F.lit(role).alias("date_role"), F.col(column).alias("day"))
        for role, column in date_columns.items()
    ]
    return aggregate_by_month(
        lines.select("*", F.inline(F.array(*role_structs))),
        m.line_count(),
        F.avg("delivery_days").alias("avg_actual_days"),
        F.avg("days_for_shipment_scheduled").alias("avg_scheduled_days"),
        m.late_delivery_pct(),
        day="day",
        by=["date_role"],
    )


def unshipped_backlog(star: Star) -> DataFrame:
    """Return open lines, open units and overdue lines per shipping mode and calendar day.

    A line is open from its order day until the day before it ships, and overdue once its
    scheduled days have passed. To avoid exploding lines into one row per day, the backlog is a
    running sum of deltas: one when a line enters the backlog and one when it leaves.
    """
    lines = star.lines(
        "shipping_mode",
        "order_day",
        "ship_day",
        "days_for_shipment_scheduled",
        "order_item_quantity",
    )
    # If a line is never open, or never overdue, its deltas fall on the same day and cancel out.
    open_days = F.greatest(F.datediff("ship_day", "order_day"), F.lit(0))
    days_to_due = F.greatest(
        F.least("days_for_shipment_scheduled", open_days), F.lit(0)
    )
    cohorts = lines.groupBy(
        "shipping_mode",
        "order_day",
        F.date_add("order_day", days_to_due).alias("due_day"),
        F.date_add("order_day", open_days).alias("closed_day"),
    ).agg(
        F.count("*").alias("lines"),
        m.zero_if_null(F.sum("order_item_quantity")).alias("units"),
    )

    metrics = ["open_lines", "open_units", "overdue_lines"]
    deltas = (
        cohorts.selectExpr(
            "shipping_mode",
            f"""stack(3, order_day,   lines,  units,     0L,
                         due_day,        0L,     0L,  lines,
                         closed_day, -lines, -units, -lines) AS (full_date, {", ".join(metrics)})""",
        )
        .groupBy("shipping_mode", "full_date")
        .agg(*[F.sum(metric).alias(metric) for metric in metrics])
    )
    running_window = Window.partitionBy("shipping_mode").orderBy("full_date")
    backlog = fill_missing_days(deltas, "shipping_mode", star.calendar).withColumns(
        {metric: F.sum(metric).over(running_window) for metric in metrics}
    )
    return star.spelled(backlog, "shipping_mode")


def line_costs(line_freight: DataFrame) -> DataFrame:
    """Sum the deduplicated charges and credits of each billed line into ``line_cost``."""
    charges = line_freight.select("order_item_id", "shipping_cost").dropna().distinct()
    return charges.groupBy("order_item_id").agg(
        F.sum("shipping_cost").alias("line_cost")
    )


def costed_lines(star: Star, line_freight: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of every line plus ``line_cost``, which is null if unbilled."""
    costs = line_costs(line_freight)
    join_key = "order_item_id"
    joined = star.joined_lines(
        lambda df: df.join(costs, join_key, "left"), join_key, *columns
    )
    return joined.select(*columns, "line_cost")


def _cost_per_line() -> Column:
    """Average the cost of billed lines, dividing whole cents so that equal ratios tie exactly."""
    return m.ratio(F.sum("line_cost") * 100, F.count("line_cost") * 100).alias(
        "cost_per_line"
    )


def shipping_costs(star: Star, line_freight: DataFrame) -> DataFrame:
    """Return freight cost of billed lines by shipping mode: total, per line and share of sales."""
    totals = (
        star.shared(
            costed_lines, line_freight, ["shipping_mode", "sales"], FREIGHT_COST_COLUMNS
        )
        .filter("line_cost IS NOT NULL")
        .groupBy("shipping_mode")
        .agg(
            F.count("*").alias("billed_lines"),
            m.money_sum("line_cost").alias("total_cost"),
            F.sum("sales").alias("billed_sales"),
            _cost_per_line(),
        )
        .withColumn("cost_pct_of_sales", m.percentage("total_cost", "billed_sales"))
    )
    return star.spelled(totals, "shipping_mode")


def shipping_mode_efficiency(star: Star, line_freight: DataFrame) -> DataFrame:
    """Rank each region's shipping modes by cost per line, with delivery time and late rate."""
    group_keys = [*REGION, "shipping_mode"]
    rank_window = Window.partitionBy(*REGION).orderBy(F.asc_nulls_last("cost_per_line"))
    cost_rank = F.when(F.col("cost_per_line").isNotNull(), F.rank().over(rank_window))
    mode_metrics = (
        star.shared(
            costed_lines, line_freight, EFFICIENCY_COLUMNS, FREIGHT_COST_COLUMNS
        )
        .groupBy(*group_keys)
        .agg(
            m.line_count(),
            F.avg("delivery_days").alias("avg_actual_days"),
            m.late_delivery_pct(),
            _cost_per_line(),
        )
        .withColumn("cost_rank", cost_rank)
    )
    return star.spelled(mode_metrics, *group_keys)
