"""Reports on sales and profit totals, trends and discount impact."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderstar.functions import measures as m
from orderstar.functions.dates import year_month
from orderstar.operators.rollup import rollup_totals
from orderstar.operators.timeseries import fill_missing_days, aggregate_by_month
from orderstar.schema import MONEY_TOTAL
from orderstar.sources.scratch import checkpoint
from orderstar.star.model import Star

TRAILING_DAYS = 28


def executive_kpis(star: Star) -> DataFrame:
    """Return one row of KPIs: sales, profit, orders, delivery time and late delivery rate."""
    lines = star.lines(
        "order_id",
        "sales",
        "order_profit_per_order",
        "delivery_days",
        "is_late_delivery",
    )
    return lines.agg(
        m.total_sales(),
        m.total_profit(),
        m.order_count(),
        F.avg("delivery_days").alias("avg_delivery_days"),
        m.late_delivery_pct(),
    )


def monthly_sales(star: Star) -> DataFrame:
    """Return sales, profit and order count by order month, including returns and canceled lines."""
    lines = star.lines("order_day", "order_id", "sales", "order_profit_per_order")
    monthly = aggregate_by_month(
        lines, m.total_sales(), m.total_profit(), m.order_count()
    )
    return monthly.orderBy("year_month")


def profit_margin_trend(star: Star) -> DataFrame:
    """Return sales, profit and margin per order month."""
    lines = star.lines("order_day", "sales", "order_profit_per_order")
    monthly = aggregate_by_month(lines, m.total_sales(), m.total_profit())
    return monthly.select("*", m.profit_margin_pct()).orderBy("year_month")


def running_sales(star: Star) -> DataFrame:
    """Return monthly sales with a running total that doesn't reset at year boundaries."""
    running_window = Window.orderBy("year_month").rowsBetween(
        Window.unboundedPreceding, 0
    )
    running_total = F.sum("month_sales").over(running_window).cast(MONEY_TOTAL)
    return (
        _aggregate_monthly_sales(star)
        .withColumn("running_total_sales", running_total)
        .orderBy("year_month")
    )


def sales_growth(star: Star) -> DataFrame:
    """Return month-over-month (MoM) and year-over-year (YoY) sales growth.

    Prior periods use lags of 1 and 12 *rows*, so a month with no lines shifts the comparison.
    Use ``calendar_growth`` to compare by calendar month instead.
    """
    return _with_growth(
        _aggregate_monthly_sales(star), Window.orderBy("year_month")
    ).orderBy("year_month")


def calendar_growth(star: Star) -> DataFrame:
    """Return calendar-aligned MoM and YoY growth per product and overall (null product id).

    Each series runs from its first order month through the latest order month of any product,
    with gaps filled with 0, so its row count is bounded by the number of calendar months.
    """
    product_key = "product_card_id"
    month = F.trunc("order_day", "month").alias("month")
    lines = star.lines(product_key, "order_day", "sales")
    monthly = checkpoint(
        lines.groupBy(product_key, month).agg(m.money_sum("sales").alias("sales"))
    )
    overall = monthly.groupBy("month").agg(m.money_sum("sales").alias("sales"))
    product_window = Window.partitionBy(product_key).orderBy("month")
    fill_end_month = F.add_months(F.lead("month").over(product_window), -1)
    gap_filled = (
        monthly.unionByName(overall, allowMissingColumns=True)
        .withColumn(
            "last", F.coalesce(fill_end_month, monthly.agg(F.max("month")).scalar())
        )
        .selectExpr(
            product_key, "sales", "posexplode(sequence(month, last, INTERVAL 1 MONTH))"
        )
        .select(
            product_key,
            year_month("col"),
            m.zero_if_null(F.when(F.col("pos") == 0, F.col("sales"))).alias(
                "month_sales"
            ),
        )
    )
    return _with_growth(
        gap_filled, Window.partitionBy(product_key).orderBy("year_month")
    )


def _with_growth(monthly: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``month_sales`` lagged by 1 and 12 rows, and the percentage growth over each."""

    def growth_pct(prior_column: str) -> Column:
        return m.percentage(F.col("month_sales") - F.col(prior_column), prior_column)

    return monthly.select(
        "*",
        F.lag("month_sales", 1).over(window).alias("prior_month_sales"),
        F.lag("month_sales", 12).over(window).alias("same_month_prior_year_sales"),
    ).select(
        "*",
        growth_pct("prior_month_sales").alias("mom_growth_pct"),
        growth_pct("same_month_prior_year_sales").alias("yoy_growth_pct"),
    )


def _aggregate_monthly_sales(star: Star) -> DataFrame:
    """Sum sales per order month. The result is small enough for an unpartitioned window."""
    return aggregate_by_month(
        star.lines("order_day", "sales"), F.sum("sales").alias("month_sales")
    )


def daily_market_sales(star: Star) -> DataFrame:
    """Return ``day_sales`` per market key and ``full_date``, omitting days with no lines."""
    lines = star.lines("market", "order_day", "sales")
    return lines.groupBy("market", F.col("order_day").alias("full_date")).agg(
        F.sum("sales").alias("day_sales")
    )


def daily_sales_to_date(star: Star) -> DataFrame:
    """Return daily, MTD, YTD, trailing and prior-year sales per market and calendar day."""
    window = Window.partitionBy("market").orderBy("full_date")

    def sum_period_to_date(period: str) -> Column:
        period_window = Window.partitionBy(
            "market", F.trunc("full_date", period)
        ).orderBy("full_date")
        return F.sum("day_sales").over(
            period_window.rowsBetween(Window.unboundedPreceding, 0)
        )

    spans_leap_day = F.datediff("full_date", F.add_months("full_date", -12)) == 366
    metrics = {
        "day_sales": F.col("day_sales"),
        "mtd_sales": sum_period_to_date("month"),
        "ytd_sales": sum_period_to_date("year"),
        "trailing_28_sales": F.sum("day_sales").over(
            window.rowsBetween(1 - TRAILING_DAYS, 0)
        ),
        "prior_year_day_sales": F.when(
            spans_leap_day, F.lag("day_sales", 366).over(window)
        ).otherwise(F.lag("day_sales", 365).over(window)),
    }
    daily = fill_missing_days(daily_market_sales(star), "market", star.calendar)
    amounts = [amount.cast(MONEY_TOTAL).alias(name) for name, amount in metrics.items()]
    return star.spelled(daily.select("market", "full_date", *amounts), "market")


def discount_impact(star: Star, band_pct: int = 5) -> DataFrame:
    """Return lines, average units, sales, discount, profit and margin per discount rate band.

    Bands are labeled by their upper bound, so lines without a discount fall in band 0. Lines
    with a null rate fall in a null band.
    """
    lines = star.lines(
        "order_item_discount_rate",
        "order_item_discount",
        "order_item_quantity",
        "sales",
        "order_profit_per_order",
    )
    band = F.ceil(F.col("order_item_discount_rate") * 100 / band_pct) * band_pct
    return (
        lines.groupBy(band.cast("int").alias("discount_up_to_pct"))
        .agg(
            m.line_count(),
            F.avg("order_item_quantity").alias("avg_units"),
            m.total_sales(),
            F.sum("order_item_discount").alias("total_discount"),
            m.total_profit(),
        )
        .select("*", m.profit_margin_pct())
        .orderBy("discount_up_to_pct")
    )


def slicer_cube(star: Star) -> DataFrame:
    """Return KPIs for every combination of year, market and shipping mode; null means all values.

    Order and customer counts are exact distinct counts and are not additive across rows.
    """
    lines = star.lines(
        "order_day",
        "market",
        "shipping_mode",
        "order_id",
        "customer_id",
        "sales",
        "order_profit_per_order",
    )
    slicers = ["order_year", "market", "shipping_mode"]
    cube = rollup_totals(
        lines.withColumn("order_year", F.year("order_day")),
        hierarchies=[
            slicers[offset:] + slicers[:offset] for offset in range(len(slicers))
        ],
        sums={
            "line_count": F.lit(1),
            "total_sales": F.col("sales"),
            "total_profit": F.col("order_profit_per_order"),
        },
        distinct={"order_count": "order_id", "customer_count": "customer_id"},
    )
    return star.spelled(cube, "market", "shipping_mode").select(
        *slicers,
        "line_count",
        "order_count",
        "customer_count",
        F.col("total_sales").cast(MONEY_TOTAL),
        F.col("total_profit").cast(MONEY_TOTAL),
    )
