"""Consistency checks beyond key constraints: within an order line, across rows and across feeds."""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.dates import DEFAULT_CALENDAR, Calendar
from orderstar.functions.measures import is_canceled, zero_if_null
from orderstar.operators.dedup import first_per_key
from orderstar.quality.constraints import explode_true_conditions
from orderstar.schema import CUSTOMER_ATTRIBUTES, PRODUCT_ATTRIBUTES
from orderstar.sources.inputs import Feeds
from orderstar.star.dimensions import member_rank, select_member_rows
from orderstar.star.lines import LINE_KEY, filter_valid_rows
from orderstar.star.model import Star

ROUNDING_TOLERANCE = Decimal("0.01")

# Join key between each feed and the order lines.
FEED_KEYS = {
    "line_supplier": "order_item_id",
    "line_freight": "order_item_id",
    "stock_snapshots": "product_card_id",
}


def check_line_consistency(
    staging: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return ``order_item_id, rule_name`` for each mismatch between a line's redundant columns.

    A rule with a null input is not violated. Rules are evaluated before deduplication, so the
    shuffle carries six flags instead of their source columns.
    """
    c = F.col
    actual = c("days_for_shipping_real")
    scheduled = c("days_for_shipment_scheduled")
    expected_sales = c("order_item_product_price") * c("order_item_quantity")
    expected_total = c("sales") - c("order_item_discount")
    violations = {
        "sales": F.abs(c("sales") - expected_sales) > ROUNDING_TOLERANCE,
        "total": F.abs(c("order_item_total") - expected_total) > ROUNDING_TOLERANCE,
        "shipping_days": actual != F.datediff("ship_day", "order_day"),
        "late_flag": (c("late_delivery_risk") != (actual > scheduled).cast("int"))
        & ~is_canceled(),
        "customer_copy": c("order_customer_id") != c("customer_id"),
        "product_copy": c("order_item_cardprod_id") != c("product_card_id"),
    }
    flags = [flag.alias(rule) for rule, flag in violations.items()]
    flagged = filter_valid_rows(staging, calendar).select(
        "order_item_id", "row_id", *flags
    )
    lines = first_per_key(flagged, LINE_KEY, "row_id", ["order_item_id", *violations])
    rule_name = explode_true_conditions({rule: c(rule) for rule in violations})
    return lines.select("order_item_id", rule_name.alias("rule_name"))


def dimension_conflicts(staging: DataFrame) -> DataFrame:
    """Find customer and product attributes with conflicting values across staged rows.

    The dimensions keep only each member's first row, which hides these conflicts.
    ``differing_rows`` counts the distinct rows whose value differs from the retained one.
    """
    customers = _find_attribute_conflicts(
        staging, "customer", "customer_id", CUSTOMER_ATTRIBUTES
    )
    products = _find_attribute_conflicts(
        staging, "product", "product_card_id", PRODUCT_ATTRIBUTES
    )
    return customers.unionByName(products)


def _find_attribute_conflicts(
    staging: DataFrame, dimension: str, key: str, attributes: Sequence[str]
) -> DataFrame:
    # Aggregate to each member's few distinct versions before unpivoting the attributes.
    versions = (
        select_member_rows(staging, key)
        .select("row_id", "first_item_id", F.col(key).alias("member_id"), *attributes)
        .distinct()
        .groupBy("member_id", *attributes)
        .agg(F.count("*").alias("rows"), F.min(member_rank()).alias("rank"))
    )
    string_columns = [F.col(name).cast("string").alias(name) for name in attributes]
    return (
        versions.unpivot(
            ["member_id", "rows", "rank"], string_columns, "attribute", "value"
        )
        .groupBy("member_id", "attribute", "value")
        .agg(F.sum("rows").alias("rows"), F.min("rank").alias("rank"))
        .groupBy("member_id", "attribute")
        .agg(
            F.count("*").alias("value_count"),
            (F.sum("rows") - F.min_by("rows", "rank")).alias("differing_rows"),
        )
        .filter("value_count > 1")
        .select(F.lit(dimension).alias("dimension"), "*")
    )


def check_feed_links(star: Star, feeds: Feeds) -> DataFrame:
    """Report referential integrity between each feed and the order lines, in both directions.

    Keys from the order lines and all feeds are unioned into a single aggregation, which scans the
    lines once and avoids joining on skewed or null keys.
    """
    key_columns = sorted(set(FEED_KEYS.values()))
    line_keys = star.lines(*key_columns).select(
        F.lit("lines").alias("origin"),
        F.posexplode(F.array(*key_columns)).alias("kind", "key"),
    )
    feed_keys = [
        getattr(feeds, feed).select(
            F.lit(feed), F.lit(key_columns.index(join_key)), join_key
        )
        for feed, join_key in FEED_KEYS.items()
    ]
    key_counts = (
        reduce(DataFrame.union, feed_keys, line_keys)
        .groupBy("kind", "key")
        .agg(
            *[
                F.count_if(F.col("origin") == name).alias(name)
                for name in ["lines", *FEED_KEYS]
            ]
        )
    )

    has_key = F.col("key").isNotNull()
    in_lines = F.col("lines") > 0
    summaries = []
    for feed, join_key in FEED_KEYS.items():
        row_count = F.col(feed)
        is_join_key = F.col("kind") == key_columns.index(join_key)
        summaries.append(
            F.struct(
                F.lit(feed).alias("feed"),
                zero_if_null(F.sum(row_count)).alias("feed_rows"),
                zero_if_null(F.sum(F.when(~has_key, row_count))).alias("null_key_rows"),
                zero_if_null(F.sum(F.when(has_key & ~in_lines, row_count))).alias(
                    "orphan_rows"
                ),
                F.count_if(in_lines & (row_count > 0)).alias("matched_keys"),
                F.count_if(is_join_key & in_lines & (row_count == 0)).alias(
                    "missing_keys"
                ),
            )
        )
    return key_counts.agg(F.array(*summaries).alias("feeds")).select(F.inline("feeds"))
