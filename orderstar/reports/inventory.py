"""Stock level, shortage and replenishment reports built from inventory snapshots.

Snapshots with any null are dropped, and negative quantities are clamped to zero. Duplicates for a
product, location and day resolve to the lowest quantity. The latest snapshot is treated as current
stock regardless of its age.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions import measures as m
from orderstar.functions.dates import Calendar, year_month
from orderstar.operators.joins import lookup_join, with_size_estimate, salted_join
from orderstar.operators.spellings import with_match_keys
from orderstar.reports.products import velocity_segments
from orderstar.sources.scratch import checkpoint
from orderstar.star.model import Star
from orderstar.star.slicing import slice_star

STOCK_KEY = ["product_card_id", "location_id"]
LOW_STOCK_UNITS = 20
# Safety stock z-score for a service level of about 95%.
SERVICE_FACTOR = 1.65
# Width in days of the date buckets used to join stock history to order lines.
PERIOD_DAYS = 32


def clean_stock_snapshots(snapshots: DataFrame) -> DataFrame:
    non_null_df = snapshots.select(*STOCK_KEY, "snapshot_date", "on_hand").dropna()
    return non_null_df.withColumn("on_hand", F.greatest("on_hand", F.lit(0)))


def deduplicate_daily_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep the lowest on-hand quantity per product, location and day."""
    cleaned = clean_stock_snapshots(snapshots)
    return cleaned.groupBy(*STOCK_KEY, "snapshot_date").agg(
        F.min("on_hand").alias("on_hand")
    )


def stock_snapshot_rank() -> Column:
    """Return a sort key that orders snapshots by latest date, then lowest quantity.

    Using a single number rather than a struct avoids a sort-based aggregation.
    """
    return F.expr("on_hand - shiftleft(bigint(unix_date(snapshot_date)), 32)")


def current_stock(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot for each product and location."""
    grouped = clean_stock_snapshots(snapshots).groupBy(*STOCK_KEY)
    return grouped.agg(
        F.max("snapshot_date").alias("snapshot_date"),
        F.min_by("on_hand", stock_snapshot_rank()).alias("on_hand"),
    )


def stock_status(units_column: str, low: int = LOW_STOCK_UNITS) -> Column:
    status = F.when(F.col(units_column) == 0, "out of stock").when(
        F.col(units_column) <= low, "low"
    )
    return status.otherwise("available").alias("stock_status")


def _aggregate_product_stock(snapshots: DataFrame) -> DataFrame:
    return (
        current_stock(snapshots)
        .groupBy("product_card_id")
        .agg(
            F.sum("on_hand").alias("units_on_hand"),
            F.count("*").alias("location_count"),
            F.max("snapshot_date").alias("last_counted"),
        )
    )


def inventory_status(
    star: Star, snapshots: DataFrame, low: int = LOW_STOCK_UNITS
) -> DataFrame:
    """Return current units and stock status for every product with a snapshot, sold or not."""
    return (
        star.products("product_name")
        .join(_aggregate_product_stock(snapshots), "product_card_id", "right")
        .select("*", stock_status("units_on_hand", low))
    )


def low_stock_products(
    star: Star, snapshots: DataFrame, low: int = LOW_STOCK_UNITS
) -> DataFrame:
    """Return low-stock and out-of-stock products with their sales velocity (null if never sold)."""
    return (
        _aggregate_product_stock(snapshots)
        .filter(F.col("units_on_hand") <= low)
        .select("product_card_id", "units_on_hand", stock_status("units_on_hand", low))
        .join(
            velocity_segments(star).drop("velocity_quartile"), "product_card_id", "left"
        )
    )


def inventory_distribution(
    star: Star, snapshots: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return current units, share of total stock and stockout count per location and category."""
    categories = with_match_keys(star.products("category_name"), ["category_name"])
    totals = checkpoint(
        lookup_join(
            current_stock(snapshots),
            with_size_estimate(categories),
            ["product_card_id"],
            like=snapshots,
        )
        .groupBy("location_id", "category_name")
        .agg(
            F.sum("on_hand").alias("units_on_hand"),
            F.count("*").alias("product_count"),
            F.count_if(F.col("on_hand") == 0).alias("out_of_stock_products"),
        )
    )
    total_units = totals.agg(F.sum("units_on_hand")).scalar()
    with_locations = lookup_join(
        totals, locations.select("location_id", "location_name"), ["location_id"]
    )
    return star.spelled(with_locations, "category_name").select(
        "location_id",
        "category_name",
        "location_name",
        "units_on_hand",
        "product_count",
        "out_of_stock_products",
        m.percentage("units_on_hand", total_units).alias("unit_share_pct"),
    )


def stockout_spells(snapshots: DataFrame) -> DataFrame:
    """Return each stockout period per product and location, with its restock date if any."""
    snapshot_window = Window.partitionBy(*STOCK_KEY).orderBy("snapshot_date")
    # Gaps and islands: consecutive zero-stock rows share the same running count of in-stock rows.
    daily_stock = deduplicate_daily_snapshots(snapshots).select(
        "*",
        F.count_if(F.col("on_hand") > 0).over(snapshot_window).alias("spell"),
        F.lead("snapshot_date").over(snapshot_window).alias("next_date"),
    )
    return (
        daily_stock.filter("on_hand = 0")
        .groupBy(*STOCK_KEY, "spell")
        .agg(
            F.min("snapshot_date").alias("start_date"),
            F.count("*").alias("zero_counts"),
            F.max_by("next_date", "snapshot_date").alias("restocked_date"),
        )
        .withColumn("days_out", F.datediff("restocked_date", "start_date"))
        .drop("spell")
    )


def compute_stock_levels(snapshots: DataFrame, calendar: Calendar) -> DataFrame:
    """Return product ``units`` across all locations, valid from ``first_day`` through ``last_day``.

    Snapshots are converted to deltas per product and location, then summed per day before the
    running total, so no product has more rows than the calendar has days.
    """
    daily_stock = deduplicate_daily_snapshots(
        snapshots.filter(F.col("snapshot_date") <= calendar.end)
    )
    snapshot_window = Window.partitionBy(*STOCK_KEY).orderBy("snapshot_date")
    first_day = F.greatest("snapshot_date", F.lit(calendar.start)).alias("first_day")
    daily_deltas = (
        daily_stock.withColumn(
            "change", F.col("on_hand") - F.lag("on_hand", 1, 0).over(snapshot_window)
        )
        .groupBy("product_card_id", first_day)
        .agg(F.sum("change").alias("change"))
    )
    product_window = Window.partitionBy("product_card_id").orderBy("first_day")
    last_day = F.coalesce(
        F.date_sub(F.lead("first_day").over(product_window), 1), F.lit(calendar.end)
    )
    return daily_deltas.select(
        "product_card_id",
        "first_day",
        last_day.alias("last_day"),
        F.sum("change").over(product_window).alias("units"),
    )


def stock_at_order_date(star: Star, snapshots: DataFrame) -> DataFrame:
    """Return units on hand as of each line's order date, and whether its quantity exceeds them.

    The as-of join runs as an equi-join on product and date bucket. Each bucket holds the few stock
    levels in effect during it, so a line matches at most one row. Salting spreads hot products
    across all tasks.
    """

    def date_bucket(date_column: str) -> Column:
        return F.floor(F.unix_date(date_column) / PERIOD_DAYS)

    join_keys = ["product_card_id", "period"]
    bucketed_levels = (
        compute_stock_levels(snapshots, star.calendar)
        .withColumn(
            "period",
            F.explode(F.sequence(date_bucket("first_day"), date_bucket("last_day"))),
        )
        .groupBy(*join_keys)
        .agg(F.collect_list(F.struct("first_day", "units")).alias("levels"))
        # Prevent a broadcast join: Spark's size estimate doesn't account for the explode.
        .hint("merge")
    )
    lines = star.lines(
        "order_item_id", "product_card_id", "order_day", "order_item_quantity"
    )
    joined = salted_join(
        lines.withColumn("period", date_bucket("order_day")),
        bucketed_levels,
        join_keys,
        like=star.key_census().withColumn("period", date_bucket("order_day")),
    )
    levels_to_date = F.filter(
        "levels", lambda level: level["first_day"] <= F.col("order_day")
    )
    return joined.withColumn(
        "units_on_hand", F.array_max(levels_to_date)["units"]
    ).select(
        "order_item_id",
        "product_card_id",
        "order_day",
        "units_on_hand",
        (F.col("order_item_quantity") > F.col("units_on_hand")).alias("is_short"),
    )


def inventory_turnover(star: Star, snapshots: DataFrame) -> DataFrame:
    """Return mean and closing stock, availability, units sold and turnover per product and month.

    Days and sales before a product's first snapshot are excluded. Stock intervals are split at
    month boundaries and weighted by duration, which avoids generating a row per day.
    """
    product_key = "product_card_id"
    month_starts = F.expr(
        "explode(sequence(trunc(first_day, 'month'), last_day, INTERVAL 1 MONTH))"
    )
    days = F.datediff(F.least("last_day", F.last_day("month")), "since") + 1
    monthly_stock = (
        compute_stock_levels(snapshots, star.calendar)
        .withColumn("month", month_starts)
        .withColumn("since", F.greatest("first_day", "month"))
        .groupBy(product_key, "month")
        .agg(
            F.min("since").alias("since"),
            F.sum(days).cast("int").alias("known_days"),
            m.ratio(F.sum(days * F.col("units")), F.sum(days)).alias("avg_units"),
            F.max_by("units", "since").alias("closing_units"),
            F.sum(F.when(F.col("units") > 0, days).otherwise(0)).alias("stocked_days"),
        )
    )
    monthly_sales = (
        star.lines(product_key, "order_day", "order_item_quantity")
        .groupBy(product_key, "order_day")
        .agg(m.zero_if_null(F.sum("order_item_quantity")).alias("units"))
        .groupBy(product_key, F.trunc("order_day", "month").alias("month"))
        .agg(F.collect_list(F.struct("order_day", "units")).alias("days"))
    )
    sales_in_range = F.filter("days", lambda day: day.order_day >= F.col("since"))
    units_sold = F.aggregate(
        sales_in_range, F.lit(0).cast("long"), lambda acc, day: acc + day.units
    )
    return (
        monthly_stock.join(monthly_sales, [product_key, "month"], "left")
        .select(
            product_key,
            year_month("month"),
            *["known_days", "avg_units", "closing_units"],
            m.percentage("stocked_days", "known_days").alias("availability_pct"),
            m.zero_if_null(units_sold).alias("units_sold"),
        )
        .withColumn("turnover", m.ratio("units_sold", "avg_units"))
    )


def get_stock_with_market(snapshots: DataFrame, locations: DataFrame) -> DataFrame:
    """Return current stock with its location's ``market`` match key, or null if none is listed."""
    markets = with_match_keys(locations.select("location_id", "market"), ["market"])
    return lookup_join(
        current_stock(snapshots), markets, ["location_id"], like=snapshots
    )


def market_stock_cover(
    star: Star,
    snapshots: DataFrame,
    locations: DataFrame,
    as_of: date | None = None,
    days: int = 90,
) -> DataFrame:
    """Compute days of cover per product and market at the recent sales rate.

    The rate uses a lookback of ``days`` through ``as_of``, which defaults to the latest order date.
    Products without positive net sales in that window need no cover and are excluded.
    """
    if as_of is None:
        as_of = (
            star.lines("order_day").agg(F.max("order_day")).first()[0]
            or star.calendar.end
        )
    join_keys = ["product_card_id", "market"]
    recent_star = slice_star(
        star, first_day=as_of - timedelta(days - 1), last_day=as_of
    )
    demand = (
        recent_star.lines(*join_keys, "order_item_quantity")
        .groupBy(*join_keys)
        .agg(F.sum("order_item_quantity").alias("recent_units"))
        .filter("recent_units > 0")
    )
    stock = (
        get_stock_with_market(snapshots, locations)
        .groupBy(*join_keys)
        .agg(F.sum("on_hand").alias("units"))
    )
    cover = demand.join(stock, join_keys, "left").select(
        *join_keys,
        "recent_units",
        m.zero_if_null("units").alias("units_on_hand"),
        m.ratio(m.zero_if_null("units") * days, "recent_units").alias("days_of_cover"),
    )
    return star.spelled_rows(cover, "market")


def reorder_points(
    star: Star, snapshots: DataFrame, service_factor: float = SERVICE_FACTOR
) -> DataFrame:
    """Return the safety stock, reorder point and current stock of each sold product.

    Daily demand excludes returns and spans the product's first order through the last order of
    any product. Days without orders count as zero demand but are never materialized: the mean and
    variance are adjusted using only the number of such days.
    """
    quantity = F.col("order_item_quantity")
    lead_time = F.col("delivery_days")
    demand_stats = checkpoint(
        star.lines(
            "product_card_id", "order_day", "order_item_quantity", "delivery_days"
        )
        .groupBy("product_card_id", "order_day")
        .agg(
            F.sum(F.greatest(quantity, F.lit(0))).alias("units"),
            F.sum(F.when(lead_time >= 0, lead_time)).alias("lead_total"),
            F.count_if(lead_time >= 0).alias("lead_lines"),
        )
        .groupBy("product_card_id")
        .agg(
            F.min("order_day").alias("first_day"),
            F.max("order_day").alias("last_day"),
            F.count("*").alias("active_days"),
            F.avg("units").alias("active_mean"),
            F.var_pop("units").alias("active_variance"),
            m.zero_if_null(m.ratio(F.sum("lead_total"), F.sum("lead_lines"))).alias(
                "lead_days"
            ),
        )
    )
    total_days = (
        F.datediff(demand_stats.agg(F.max("last_day")).scalar(), "first_day") + 1
    )
    active_share = F.col("active_share")
    active_mean = F.col("active_mean")
    variance = (
        active_share * F.col("active_variance")
        + active_share * (1 - active_share) * active_mean**2
    )
    safety_stock = service_factor * F.col("stddev_daily_units") * F.sqrt("lead_days")
    reorder_point = F.col("mean_daily_units") * F.col("lead_days") + F.col(
        "safety_stock"
    )
    stock = _aggregate_product_stock(snapshots).select(
        "product_card_id", "units_on_hand"
    )
    return (
        demand_stats.withColumn("active_share", F.col("active_days") / total_days)
        .select(
            "product_card_id",
            (active_share * active_mean).alias("mean_daily_units"),
            F.sqrt(variance).alias("stddev_daily_units"),
            "lead_days",
        )
        .withColumn("safety_stock", safety_stock)
        .withColumn("reorder_point", reorder_point)
        .join(stock, "product_card_id", "left")
    )
