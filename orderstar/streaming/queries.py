"""Backfill each streaming job from a folder of input tables into a new warehouse.

The input is replayed in several micro-batches, and the result is the final state of the stored tables.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderstar.schema import INPUT_SCHEMAS, NON_PII_COLUMNS, build_schema
from orderstar.sources.inputs import input_path
from orderstar.sources.warehouse import Snapshot, Warehouse
from orderstar.streaming import loads, monitors, stock
from orderstar.streaming.arrivals import replay


def _replay_input(
    spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    schema = build_schema(*columns) if columns else INPUT_SCHEMAS[name]
    return replay(spark, input_path(folder, name), schema)


def _run_backfill(
    job: Callable[[DataFrame, Warehouse], StreamingQuery], stream: DataFrame
) -> Snapshot:
    warehouse = Warehouse.scratch(stream.sparkSession)
    job(stream, warehouse).awaitTermination()
    return warehouse.snapshot()


def stream_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the pending order files and return each file's line counts and accepted sales."""
    lines = _replay_input(spark, folder, "order_file_lines")
    return loads.file_accounts(_run_backfill(loads.stream_file_ingest, lines))


def stream_fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream staging into a star schema and return the keys and sales of each order line."""
    staging = _replay_input(spark, folder, "staging_orders", NON_PII_COLUMNS)
    fact = _run_backfill(loads.stream_fact_load, staging).read("fact_orders")
    return fact.select(
        "order_item_id",
        "row_id",
        "order_id",
        "customer_id",
        "product_card_id",
        "order_date_key",
        "ship_date_key",
        "region_key",
        "shipping_mode_key",
        "sales",
    )


def stream_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Replay staging and return daily totals of lines, orders, sales, profit and late lines."""
    staging = _replay_input(spark, folder, "staging_orders", monitors.MONITORED_COLUMNS)
    return monitors.daily_kpis(_run_backfill(monitors.stream_daily_kpis, staging))


def stream_late_delivery_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Replay staging and return each mode's late delivery rate over sliding seven-day windows."""
    staging = _replay_input(spark, folder, "staging_orders", monitors.MONITORED_COLUMNS)
    return monitors.late_delivery_windows(
        _run_backfill(monitors.stream_late_delivery_windows, staging)
    )


def stream_inventory_status(spark: SparkSession, folder: str) -> DataFrame:
    """Replay stock snapshots and return current stock per product and location."""
    snapshots = _replay_input(spark, folder, "stock_snapshots")
    return stock.live_stock(_run_backfill(stock.stream_inventory_status, snapshots))
