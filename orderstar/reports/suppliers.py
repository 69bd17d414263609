"""Reports on supplier reliability and lead times.

``line_supplier`` is a bridge table: an order line has zero or more suppliers and counts once for
each. A supplier's lead time is measured by the delivery days of its lines.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions import measures as m
from orderstar.star.model import Star

LEAD_TIME_PERCENTILES = (50, 90, 99)
SCORECARD_COLUMNS = ("is_late_delivery", "delivery_status", "delivery_days")
SUPPLIER_LINE_COLUMNS = ("order_day", *SCORECARD_COLUMNS)


def supplied_lines(star: Star, line_supplier: DataFrame, *columns: str) -> DataFrame:
    """Return the given line columns with one row per line and ``supplier_id``."""
    bridge = line_supplier.select("order_item_id", "supplier_id").dropna().distinct()
    return star.lines("order_item_id", *columns).join(bridge, "order_item_id")


def get_canonical_supplier_names(line_supplier: DataFrame) -> DataFrame:
    """Return one name per supplier, using the lexicographic minimum for a deterministic result."""
    name_variants = line_supplier.select("supplier_id", "supplier_name")
    return name_variants.groupBy("supplier_id").agg(
        F.min("supplier_name").alias("supplier_name")
    )


def _build_scorecards(
    star: Star, line_supplier: DataFrame, canceled_statuses: tuple[str, ...]
) -> DataFrame:
    lines = star.shared(
        supplied_lines, line_supplier, SCORECARD_COLUMNS, SUPPLIER_LINE_COLUMNS
    )
    supplier_metrics = lines.groupBy("supplier_id").agg(
        m.line_count(),
        F.count_if(F.col("is_late_delivery") == 0).alias("on_time_lines"),
        F.count_if(~m.is_canceled(canceled_statuses)).alias("fulfilled_lines"),
        F.avg("delivery_days").alias("avg_lead_days"),
        F.max("delivery_days").alias("max_lead_days"),
    )
    return get_canonical_supplier_names(line_supplier).join(
        supplier_metrics, "supplier_id"
    )


def supplier_performance(
    star: Star,
    line_supplier: DataFrame,
    canceled_statuses: tuple[str, ...] = m.CANCELED_STATUSES,
) -> DataFrame:
    """Return line count, on-time rate, fulfilment rate and lead times per supplier.

    A null late flag counts as not on time; a null delivery status counts as fulfilled.
    """
    return _build_scorecards(star, line_supplier, canceled_statuses).select(
        "supplier_id",
        "supplier_name",
        "line_count",
        m.percentage("on_time_lines", "line_count").alias("on_time_pct"),
        m.percentage("fulfilled_lines", "line_count").alias("fulfilment_pct"),
        "avg_lead_days",
        "max_lead_days",
    )


def supplier_ratings(
    star: Star,
    line_supplier: DataFrame,
    n: int = 20,
    canceled_statuses: tuple[str, ...] = m.CANCELED_STATUSES,
) -> DataFrame:
    """Return the top ``n`` suppliers by the average of their on-time and fulfilment percentages."""
    # Use a single division with integer operands so that equal ratios tie exactly.
    rating = m.ratio(
        (F.col("on_time_lines") + F.col("fulfilled_lines")) * 50, "line_count"
    )
    sort_order = [F.desc("rating"), "supplier_id"]
    return (
        _build_scorecards(star, line_supplier, canceled_statuses)
        .select("supplier_id", "supplier_name", "line_count", rating.alias("rating"))
        .orderBy(*sort_order)
        .limit(n)
        .withColumn("rating_rank", F.rank().over(Window.orderBy(F.desc("rating"))))
        .orderBy(*sort_order)
    )


def supplier_lead_times(star: Star, line_supplier: DataFrame) -> DataFrame:
    """Return exact lead time percentiles and standard deviation per supplier and order year.

    Lines are pre-aggregated into a histogram of integer delivery days, so high-volume suppliers
    don't skew the window sort.
    """
    group_keys = ["supplier_id", "order_year"]
    histogram = (
        star.shared(
            supplied_lines,
            line_supplier,
            ["order_day", "delivery_days"],
            SUPPLIER_LINE_COLUMNS,
        )
        .filter("delivery_days IS NOT NULL")
        .groupBy(
            "supplier_id", F.year("order_day").alias("order_year"), "delivery_days"
        )
        .agg(F.count("*").alias("lines"))
    )
    days = F.col("delivery_days")
    frequency = F.col("lines")
    running_window = Window.partitionBy(*group_keys).orderBy(days)
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.select(
        "*",
        F.sum(frequency).over(running_window).alias("at_or_below"),
        F.sum(frequency).over(total_window).alias("line_count"),
        F.sum(days.cast("double") * frequency).over(total_window).alias("all_days"),
    )
    line_count = F.col("line_count")
    percentiles = [
        F.min(F.when(F.col("at_or_below") * 100 >= line_count * p, days)).alias(
            f"p{p}_days"
        )
        for p in LEAD_TIME_PERCENTILES
    ]
    squared_deviations = F.sum(frequency * (days - F.col("all_days") / line_count) ** 2)
    return cumulative.groupBy(*group_keys, "line_count").agg(
        *percentiles,
        F.sqrt(m.ratio(squared_deviations, line_count - 1)).alias("stddev_days"),
    )
