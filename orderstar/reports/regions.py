"""Reports on sales and profit by order destination."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions import measures as m
from orderstar.operators.joins import lookup_join, with_size_estimate
from orderstar.operators.rollup import rollup_totals
from orderstar.schema import GEOGRAPHY_COLUMNS, MONEY_TOTAL
from orderstar.sources.scratch import checkpoint
from orderstar.star.model import Star

REGION = ["market", "order_region"]


def profit_by_region(star: Star) -> DataFrame:
    """Return sales, profit, order count and margin per market and region, highest profit first."""
    lines = star.lines(*REGION, "order_id", "sales", "order_profit_per_order")
    totals = lines.groupBy(*REGION).agg(
        m.total_sales(), m.total_profit(), m.order_count()
    )
    return (
        star.spelled(totals, *REGION)
        .select("*", m.profit_margin_pct())
        .orderBy(F.desc("total_profit"), *REGION)
    )


def geo_drilldown(star: Star) -> DataFrame:
    """Return sales, profit and orders from the grand total (level 0) down to the city (level 5).

    ``parent_share_pct`` is each row's share of its parent's sales in the geography hierarchy.
    """
    totals = rollup_totals(
        star.lines(*GEOGRAPHY_COLUMNS, "order_id", "sales", "order_profit_per_order"),
        hierarchies=[GEOGRAPHY_COLUMNS],
        sums={
            "total_sales": F.col("sales"),
            "total_profit": F.col("order_profit_per_order"),
        },
        distinct={"order_count": "order_id"},
    )
    geo_totals = checkpoint(totals)
    path = F.array(*GEOGRAPHY_COLUMNS)
    depth = F.col("depth")
    parents = geo_totals.filter(depth < len(GEOGRAPHY_COLUMNS)).select(
        F.slice(path, 1, depth).alias("parent"),
        F.col("total_sales").alias("parent_sales"),
    )
    children = geo_totals.withColumn(
        "parent", F.when(depth > 0, F.slice(path, 1, depth - 1))
    )
    report = lookup_join(children, with_size_estimate(parents), ["parent"]).select(
        depth.alias("geo_level"),
        *GEOGRAPHY_COLUMNS,
        F.col("total_sales").cast(MONEY_TOTAL),
        F.col("total_profit").cast(MONEY_TOTAL),
        "order_count",
        m.percentage("total_sales", "parent_sales").alias("parent_share_pct"),
    )
    return star.spelled_rows(report, *GEOGRAPHY_COLUMNS)


def top_products_by_region(star: Star, n: int = 20) -> DataFrame:
    """Return the top ``n`` products by sales in each region, with their share of its sales."""
    lines = star.lines(*REGION, "product_card_id", "sales")
    product_sales = lines.groupBy(*REGION, "product_card_id").agg(m.total_sales())
    region_sales = product_sales.groupBy(*REGION).agg(
        F.sum("total_sales").alias("region_sales")
    )
    # Spark applies the limit per task before the shuffle, which keeps window partitions small.
    rank_window = Window.partitionBy(*REGION).orderBy(
        F.desc("total_sales"), "product_card_id"
    )
    top_n = (
        product_sales.withColumn("sales_row_num", F.row_number().over(rank_window))
        .filter(F.col("sales_row_num") <= n)
        .join(region_sales, REGION)
        .join(star.products("product_name"), "product_card_id", "left")
    )
    return star.spelled(top_n, *REGION).select(
        *REGION,
        "product_card_id",
        "product_name",
        "total_sales",
        "sales_row_num",
        m.percentage("total_sales", "region_sales").alias("region_share_pct"),
    )
