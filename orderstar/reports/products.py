"""Reports on sales, profit and units sold by product and category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions import measures as m
from orderstar.operators.joins import join_top_n
from orderstar.operators.numbering import (
    with_row_numbers,
    with_running_totals,
    ntile_from_position,
)
from orderstar.operators.spellings import with_match_keys
from orderstar.star.model import Star

CATEGORY = ["category_name", "department_name"]


def top_products(star: Star, n: int = 20) -> DataFrame:
    """Return the top ``n`` products by sales with row numbers, breaking ties by lowest id."""
    lines = star.lines("product_card_id", "sales", "order_item_quantity")
    sort_order = [F.desc("total_sales"), "product_card_id"]
    top_n = (
        lines.groupBy("product_card_id")
        .agg(m.total_sales(), m.total_units())
        .orderBy(*sort_order)
        .limit(n)
        .withColumn("sales_row_num", F.row_number().over(Window.orderBy(*sort_order)))
    )
    products = star.products("product_name", "category_name")
    return (
        join_top_n(products, top_n, "product_card_id").orderBy("sales_row_num").limit(n)
    )


def product_performance(star: Star) -> DataFrame:
    """Return sales, profit, units, distinct orders and margin for each product sold."""
    lines = star.lines(
        "product_card_id",
        "order_id",
        "sales",
        "order_profit_per_order",
        "order_item_quantity",
    )
    totals = lines.groupBy("product_card_id").agg(
        m.total_sales(), m.total_profit(), m.total_units(), m.order_count()
    )
    products = star.products("product_name", "category_name")
    return products.join(totals, "product_card_id").select("*", m.profit_margin_pct())


def sales_by_category(star: Star) -> DataFrame:
    """Return sales, profit and units per category and department, highest sales first.

    Names come from the product dimension, and codes that share a name are merged. Lines are
    pre-aggregated by product so that best sellers don't skew the join.
    """
    lines = star.lines(
        "product_card_id", "sales", "order_profit_per_order", "order_item_quantity"
    )
    totals = (
        lines.groupBy("product_card_id")
        .agg(m.total_sales(), m.total_profit(), m.total_units())
        .join(with_match_keys(star.products(*CATEGORY), CATEGORY), "product_card_id")
        .groupBy(*CATEGORY)
        .agg(
            m.money_sum("total_sales").alias("total_sales"),
            m.money_sum("total_profit").alias("total_profit"),
            F.sum("total_units_sold").alias("total_units_sold"),
        )
    )
    return star.spelled(totals, *CATEGORY).orderBy(F.desc("total_sales"), *CATEGORY)


def velocity_segments(star: Star) -> DataFrame:
    """Return total units, quartile by units and velocity segment for each product sold."""
    lines = star.lines("product_card_id", "order_item_quantity")
    units = lines.groupBy("product_card_id").agg(m.total_units())
    ranked, product_count = with_row_numbers(
        units, [F.desc("total_units_sold"), "product_card_id"]
    )
    quartile = F.col("velocity_quartile")
    segment = (
        F.when(quartile == 1, "Fast-moving")
        .when(quartile == 4, "Slow-moving")
        .otherwise("Moderate")
    )
    return (
        ranked.withColumn(
            "velocity_quartile", ntile_from_position(F.col("position"), product_count)
        )
        .withColumn("velocity_segment", segment)
        .drop("position")
    )


def product_velocity(star: Star) -> DataFrame:
    """Return product velocity, most units first. Ties sort by lowest id and may span segments."""
    return (
        star.products("product_name")
        .join(velocity_segments(star), "product_card_id")
        .orderBy(F.desc("total_units_sold"), "product_card_id")
    )


def product_abc_classes(star: Star, a_pct: int = 80, b_pct: int = 95) -> DataFrame:
    """Assign ABC classes to products with positive sales by cumulative share of those sales.

    A product is A if higher-ranked products account for less than ``a_pct`` percent, B if they
    account for less than ``b_pct``, and C otherwise. The comparison uses exact decimals.
    """
    sales = (
        star.lines("product_card_id", "sales")
        .groupBy("product_card_id")
        .agg(m.total_sales())
        .filter("total_sales > 0")
    )
    ranked, totals = with_running_totals(
        sales,
        [F.desc("total_sales"), "product_card_id"],
        sales_position=F.lit(1),
        cumulative=F.col("total_sales"),
    )
    total = F.lit(totals["cumulative"])
    preceding_x100 = (F.col("cumulative") - F.col("total_sales")) * 100
    abc_class = (
        F.when(preceding_x100 < total * a_pct, "A")
        .when(preceding_x100 < total * b_pct, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_card_id",
        "total_sales",
        "sales_position",
        (m.ratio("cumulative", total) * 100).alias("cumulative_share_pct"),
        abc_class.alias("abc_class"),
    )
