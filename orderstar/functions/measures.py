"""Business measures shared by all reports.

Monetary amounts are always summed as decimals. Ratios are unrounded doubles computed from those
exact sums, and are null when the denominator is null or zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderstar.functions.text import matches_any
from orderstar.schema import MONEY_TOTAL

CANCELED_STATUSES = ("Canceled",)
# 2^14 HyperLogLog registers: at most 8 KB per sketch, and a standard error of 0.8%.
SKETCH_PRECISION = 14


def _to_double(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("double")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    return F.try_divide(_to_double(numerator), _to_double(denominator))


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    return F.try_divide(_to_double(numerator) * 100, _to_double(denominator))


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def money_sum(amount: Column | str) -> Column:
    """Sum monetary amounts, with the same result type for order lines and subtotals."""
    return F.sum(amount).cast(MONEY_TOTAL)


def total_sales() -> Column:
    """Sum sales before discount."""
    return F.sum("sales").alias("total_sales")


def total_profit() -> Column:
    """Sum profit. Despite its name, the source column holds the profit per order line."""
    return F.sum("order_profit_per_order").alias("total_profit")


def total_units() -> Column:
    return F.sum("order_item_quantity").alias("total_units_sold")


def line_count() -> Column:
    return F.count("*").alias("line_count")


def order_count() -> Column:
    """Count distinct order ids, since an order can have multiple lines."""
    return F.count_distinct("order_id").alias("order_count")


def late_delivery_pct() -> Column:
    """Compute the percentage of lines flagged late; the denominator includes null flags."""
    return percentage(F.sum("is_late_delivery"), F.count("*")).alias(
        "late_delivery_pct"
    )


def profit_margin_pct() -> Column:
    """Compute the margin from aggregated profit and sales, rather than averaging line margins."""
    return percentage("total_profit", "total_sales").alias("profit_margin_pct")


def is_canceled(statuses: tuple[str, ...] = CANCELED_STATUSES) -> Column:
    return matches_any("delivery_status", *statuses)
