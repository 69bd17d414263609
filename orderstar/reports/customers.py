"""Customer reports: top customers, sales by segment, cohort retention and RFM scores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions import measures as m
from orderstar.functions.dates import year_month
from orderstar.functions.text import customer_name, match_key
from orderstar.operators.joins import join_top_n
from orderstar.operators.numbering import with_row_numbers, ntile_from_position
from orderstar.sources.scratch import checkpoint
from orderstar.star.model import Star

RFM_QUARTILES = ("recency_quartile", "frequency_quartile", "monetary_quartile")


def top_customers(star: Star, n: int = 20) -> DataFrame:
    """Return the top ``n`` customers by sales. Ties share a rank; the cutoff keeps lower ids."""
    lines = star.lines("customer_id", "sales", "order_profit_per_order")
    sort_order = [F.desc("total_sales"), "customer_id"]
    # Ranking after the limit is safe because a rank depends only on the preceding rows.
    top_n = (
        lines.groupBy("customer_id")
        .agg(m.total_sales(), m.total_profit())
        .orderBy(*sort_order)
        .limit(n)
        .withColumn("sales_rank", F.rank().over(Window.orderBy(F.desc("total_sales"))))
    )
    customers = star.customers("customer_fname", "customer_lname", "customer_segment")
    return (
        join_top_n(customers, top_n, "customer_id")
        .select(
            "customer_id",
            customer_name(),
            "customer_segment",
            "total_sales",
            "total_profit",
            "sales_rank",
        )
        .orderBy(*sort_order)
        .limit(n)
    )


def sales_by_segment(star: Star) -> DataFrame:
    """Return buyer count, line count, sales and profit per customer segment, highest sales first.

    Lines are attributed to the segment in the customer dimension. Segments that differ only in
    case or accents are merged, using the spelling from the lowest customer id.
    """
    lines = star.lines("customer_id", "sales", "order_profit_per_order")
    return (
        lines.groupBy("customer_id")
        .agg(m.line_count(), m.total_sales(), m.total_profit())
        .join(star.customers("customer_segment"), "customer_id")
        .groupBy(match_key("customer_segment").alias("match_key"))
        .agg(
            F.min_by("customer_segment", "customer_id").alias("customer_segment"),
            F.count("*").alias("customer_count"),
            F.sum("line_count").alias("line_count"),
            m.money_sum("total_sales").alias("total_sales"),
            m.money_sum("total_profit").alias("total_profit"),
        )
        .drop("match_key")
        .select("*", m.profit_margin_pct())
        .orderBy(F.desc("total_sales"), "customer_segment")
    )


def customer_cohorts(star: Star) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month.

    Lines are pre-aggregated to one row per customer and month, so no window partition has more
    rows than the calendar has months. Months in which a cohort placed no orders are omitted.
    """
    customer_months = (
        star.lines("customer_id", "order_day", "sales")
        .groupBy("customer_id", F.trunc("order_day", "month").alias("month"))
        .agg(m.total_sales())
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    month_offset = F.expr(
        "(year(month) - year(cohort)) * 12 + month(month) - month(cohort)"
    )
    cohort_size = F.max("customer_count").over(Window.partitionBy("cohort_month"))
    return (
        customer_months.groupBy(
            year_month("cohort").alias("cohort_month"), month_offset.alias("month_no")
        )
        .agg(
            F.count("*").alias("customer_count"),
            m.money_sum("total_sales").alias("total_sales"),
        )
        .withColumn("retention_pct", m.percentage("customer_count", cohort_size))
    )


def customer_activity(star: Star) -> DataFrame:
    """Return non-null ``last_order_day``, ``order_count`` and ``total_sales`` per customer."""
    lines = star.lines("customer_id", "order_id", "order_day", "sales")
    return lines.groupBy("customer_id").agg(
        F.max("order_day").alias("last_order_day"),
        m.order_count(),
        m.zero_if_null(F.sum("sales")).alias("total_sales"),
    )


def customer_rfm_scores(star: Star) -> DataFrame:
    """Return each customer's recency, frequency and monetary (RFM) quartiles, where 1 is best.

    The three metrics are stacked and numbered in one distributed sort. Each has one row per
    customer, so subtracting a multiple of the customer count gives the position within a metric.
    """
    activity = checkpoint(customer_activity(star))
    scores = F.array(F.unix_date("last_order_day"), "order_count", "total_sales")
    stacked = activity.select("*", F.posexplode(scores).alias("ranking", "score"))
    ranked, row_count = with_row_numbers(
        stacked, ["ranking", F.desc("score"), "customer_id"]
    )
    customer_count = row_count // len(RFM_QUARTILES)
    metric_index = F.col("ranking").cast("long")
    quartile = ntile_from_position(
        F.col("position") - metric_index * customer_count, customer_count
    )
    quartiles = [
        F.max(F.when(metric_index == index, quartile)).alias(name)
        for index, name in enumerate(RFM_QUARTILES)
    ]
    return (
        ranked.groupBy(*activity.columns)
        .agg(*quartiles)
        .withColumn("rfm_code", F.concat(*RFM_QUARTILES))
    )
