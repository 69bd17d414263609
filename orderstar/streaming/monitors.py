"""Streaming order metrics: daily KPIs and the late delivery rate over sliding windows.

Each job tracks the lines it has counted in a state table. A batch adds its new lines to the stored
totals and retracts any line superseded by a row with a lower ``row_id``. Totals are updated
incrementally and never recomputed from history, no matter how late a row arrives.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderstar.functions.dates import DEFAULT_CALENDAR, Calendar
from orderstar.functions.measures import zero_if_null, percentage
from orderstar.operators.spellings import (
    SPELLING_KEY,
    get_first_spellings,
    spelled,
    with_match_keys,
)
from orderstar.plans.merge import merge, prune_by_batch_keys
from orderstar.schema import (
    BIGINT,
    DATE,
    MONEY_TOTAL,
    NAME_SPELLINGS,
    REQUIRED_COLUMNS,
    Rules,
    Table,
    key_range_partitioning,
    build_schema,
)
from orderstar.session import run_concurrently
from orderstar.sources.scratch import checkpoint
from orderstar.sources.warehouse import Snapshot, Update, Warehouse
from orderstar.star.lines import LINE_KEY, filter_valid_rows
from orderstar.streaming.sink import write_stream

# The staging columns that these jobs read.
MONITORED_COLUMNS = (
    "row_id",
    *REQUIRED_COLUMNS,
    "sales",
    "order_profit_per_order",
    "days_for_shipping_real",
    "late_delivery_risk",
)
WINDOW_DAYS = 7

# Each sum is stored with its non-null count, to distinguish a sum of 0 from all-null input.
DAILY_SUMS = {
    "total_sales": "sales",
    "total_profit": "order_profit_per_order",
    "late_count": "is_late_delivery",
}
VALUE_COUNTS = {total: f"{column}_values" for total, column in DAILY_SUMS.items()}
DAILY_KPIS = Table(
    "daily_kpis",
    build_schema(
        order_day=DATE,
        line_count=BIGINT,
        order_count=BIGINT,
        total_sales=MONEY_TOTAL,
        total_profit=MONEY_TOTAL,
        late_count=BIGINT,
        **dict.fromkeys(VALUE_COUNTS.values(), BIGINT),
    ),
)
DAILY_KPI_LINES = Table(
    "daily_kpi_lines",
    build_schema(
        "order_item_id", "row_id", "order_id", *DAILY_SUMS.values(), order_day=DATE
    ),
    Rules("order_item_id"),
    key_range_partitioning("order_item_id"),
)
DAILY_KPI_ORDERS = Table(
    "daily_kpi_orders",
    build_schema("order_id", order_day=DATE, lines=BIGINT, revision=BIGINT),
    partition_by=key_range_partitioning("order_id"),
)
ORDER_DAY_KEY = ["order_id", "order_day"]

LATE_WINDOWS = Table(
    "late_windows",
    build_schema(
        "shipping_mode", window_start=DATE, line_count=BIGINT, late_lines=BIGINT
    ),
)
LATE_WINDOW_LINES = Table(
    "late_window_lines",
    build_schema(
        "order_item_id", "row_id", "shipping_mode", "is_late_delivery", ship_day=DATE
    ),
    Rules("order_item_id"),
    key_range_partitioning("order_item_id"),
)
LATE_WINDOW_MODES = Table("late_window_modes", NAME_SPELLINGS.schema)


def stream_daily_kpis(
    staged: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> StreamingQuery:
    """Maintain line counts, exact distinct order counts, sales, profit and late lines per order day."""

    def process_batch(update: Update, batch: DataFrame) -> None:
        deltas = _merge_line_deltas(
            update, DAILY_KPI_LINES, filter_valid_rows(batch, calendar)
        )
        order_state = prune_by_batch_keys(
            update, DAILY_KPI_ORDERS.name, deltas, "order_id"
        )
        orders = checkpoint(_aggregate_order_deltas(deltas, order_state))
        daily_deltas = orders.drop("order_id", "lines", "revision")
        totals = _apply_deltas(
            update.read(DAILY_KPIS.name), daily_deltas, ["order_day"]
        )
        sums = {
            name: F.when(F.col(count) > 0, F.col(name))
            for name, count in VALUE_COUNTS.items()
        }
        run_concurrently(
            update.spark,
            lambda: update.replace(DAILY_KPIS.name, totals.withColumns(sums)),
            lambda: merge(
                update, DAILY_KPI_ORDERS.name, orders, ORDER_DAY_KEY, -F.col("revision")
            ),
        )

    tables = [DAILY_KPIS, DAILY_KPI_LINES, DAILY_KPI_ORDERS]
    return write_stream(
        staged.select(*MONITORED_COLUMNS), warehouse, tables, process_batch, interval
    )


def daily_kpis(snapshot: Snapshot) -> DataFrame:
    """Return the current KPIs for each order day."""
    return snapshot.read(DAILY_KPIS.name).drop(*VALUE_COUNTS.values())


def _aggregate_order_deltas(deltas: DataFrame, order_state: DataFrame) -> DataFrame:
    """Sum signed line deltas per order and day, and derive the change in the daily order count.

    An order counts toward a day while it has at least one line on that day. To track this, each
    row also carries the updated line count in ``lines`` and an incremented ``revision``.
    """
    sign = F.col("sign")
    agg_exprs = [F.sum(sign).alias("line_count")]
    for total, column in DAILY_SUMS.items():
        agg_exprs.append(F.sum(sign * F.col(column)).alias(total))
        agg_exprs.append(
            F.sum(F.when(F.isnotnull(column), sign)).alias(VALUE_COUNTS[total])
        )
    orders = (
        deltas.groupBy(*ORDER_DAY_KEY)
        .agg(*agg_exprs)
        .join(order_state, ORDER_DAY_KEY, "left")
    )
    old_count = zero_if_null("lines")
    new_count = zero_if_null("lines") + F.col("line_count")
    order_count_delta = (new_count > 0).cast("long") - (old_count > 0).cast("long")
    return orders.withColumns(
        {
            "order_count": order_count_delta,
            "lines": new_count,
            "revision": zero_if_null("revision") + 1,
        }
    )


def stream_late_delivery_windows(
    staged: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> StreamingQuery:
    """Maintain total and late line counts per shipping mode over ship date windows that slide daily."""

    def update_window_counts(update: Update, batch: DataFrame) -> None:
        valid_df = with_match_keys(
            filter_valid_rows(batch, calendar), ["shipping_mode"]
        )
        late_delta = F.when(F.col("is_late_delivery") == 1, F.col("sign")).otherwise(0)
        window_starts = F.sequence(F.date_sub("ship_day", WINDOW_DAYS - 1), "ship_day")
        deltas = (
            _merge_line_deltas(update, LATE_WINDOW_LINES, valid_df)
            .groupBy("shipping_mode", "ship_day")
            .agg(
                F.sum("sign").alias("line_count"), F.sum(late_delta).alias("late_lines")
            )
            .withColumn("window_start", F.explode(window_starts))
            .drop("ship_day")
        )
        stored_totals = update.read(LATE_WINDOWS.name)
        totals = _apply_deltas(stored_totals, deltas, ["shipping_mode", "window_start"])
        update.replace(LATE_WINDOWS.name, totals)

    def process_batch(update: Update, batch: DataFrame) -> None:
        modes = get_first_spellings(batch, ["shipping_mode"])
        run_concurrently(
            update.spark,
            lambda: update_window_counts(update, batch),
            lambda: merge(
                update, LATE_WINDOW_MODES.name, modes, SPELLING_KEY, F.col("row_id")
            ),
        )

    tables = [LATE_WINDOWS, LATE_WINDOW_LINES, LATE_WINDOW_MODES]
    return write_stream(
        staged.select(*MONITORED_COLUMNS), warehouse, tables, process_batch, interval
    )


def late_delivery_windows(snapshot: Snapshot) -> DataFrame:
    """Return the current late delivery rate per window and shipping mode."""
    windows = snapshot.read(LATE_WINDOWS.name)
    modes = snapshot.read(LATE_WINDOW_MODES.name)
    return spelled(windows, modes, ["shipping_mode"]).select(
        "window_start",
        "shipping_mode",
        "line_count",
        "late_lines",
        percentage("late_lines", "line_count").alias("late_delivery_pct"),
    )


def _merge_line_deltas(
    update: Update, state_table: Table, valid_df: DataFrame
) -> DataFrame:
    return merge(update, state_table.name, valid_df, LINE_KEY, F.col("row_id")).signed()


def _apply_deltas(
    totals: DataFrame, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add signed deltas to the stored totals and drop groups with no remaining lines."""
    agg_exprs = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in totals.schema
        if field.name not in keys
    ]
    return (
        totals.unionByName(deltas)
        .groupBy(*keys)
        .agg(*agg_exprs)
        .filter("line_count > 0")
    )
