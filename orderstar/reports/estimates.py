"""Approximate metrics from fixed-size sketches, where exact results would need a full shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.functions import measures as m
from orderstar.operators.timeseries import aggregate_by_month
from orderstar.star.model import Star

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
ORDER_VALUE_PERCENTILES = (50, 90, 99)


def distinct_sketches(star: Star) -> DataFrame:
    """Return the line count and HLL sketches of orders and customers per month and market.

    Distinct counts are not additive, but sketches can be merged. Once stored, they can be rolled
    up or filtered without rescanning the order lines.
    """
    sketches = aggregate_by_month(
        star.lines("order_day", "market", "order_id", "customer_id"),
        m.line_count(),
        F.hll_sketch_agg("order_id", m.SKETCH_PRECISION).alias("order_sketch"),
        F.hll_sketch_agg("customer_id", m.SKETCH_PRECISION).alias("customer_sketch"),
        by=["market"],
    )
    return star.spelled(sketches, "market")


def _approx_aggregates() -> list[Column]:
    return [
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("order_sketch")).alias("approx_orders"),
        F.hll_sketch_estimate(F.hll_union_agg("customer_sketch")).alias(
            "approx_customers"
        ),
    ]


def approx_distinct(sketches: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Merge ``distinct_sketches`` into line, order and customer counts per group, e.g. quarter."""
    return sketches.groupBy(*by).agg(*_approx_aggregates())


def approx_distinct_rollup(sketches: DataFrame) -> DataFrame:
    """Return ``approx_distinct`` counts cubed by month and market; a null key marks a total."""
    return sketches.cube("year_month", "market").agg(*_approx_aggregates())


def approx_order_value_quantiles(star: Star) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per market and order year."""
    probabilities = [percentile / 100 for percentile in ORDER_VALUE_PERCENTILES]
    quantiles = (
        star.lines("market", "order_day", "order_id", "sales")
        .groupBy("market", F.year("order_day").alias("order_year"), "order_id")
        .agg(m.zero_if_null(F.sum("sales")).alias("order_value"))
        .groupBy("market", "order_year")
        .agg(
            F.count("*").alias("order_count"),
            F.percentile_approx("order_value", probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    percentile_columns = {
        f"p{percentile}_value": F.col("quantiles")[index]
        for index, percentile in enumerate(ORDER_VALUE_PERCENTILES)
    }
    return star.spelled(
        quantiles.withColumns(percentile_columns).drop("quantiles"), "market"
    )
