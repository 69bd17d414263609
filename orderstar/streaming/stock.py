"""Maintain current inventory levels from a stream of stock snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderstar.operators.joins import lookup_join
from orderstar.plans.merge import merge
from orderstar.reports.inventory import (
    LOW_STOCK_UNITS,
    STOCK_KEY,
    stock_snapshot_rank,
    stock_status,
    clean_stock_snapshots,
)
from orderstar.schema import INPUT_SCHEMAS, Table, key_range_partitioning
from orderstar.sources.warehouse import Snapshot, Update, Warehouse
from orderstar.streaming.sink import write_stream

CURRENT_STOCK = Table(
    "current_stock",
    INPUT_SCHEMAS["stock_snapshots"],
    partition_by=key_range_partitioning(STOCK_KEY[0]),
)


def stream_inventory_status(
    snapshots: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest snapshot per product and location, ignoring older ones that arrive late."""

    def upsert_batch(update: Update, batch: DataFrame) -> None:
        merge(update, CURRENT_STOCK.name, batch, STOCK_KEY, stock_snapshot_rank())

    return write_stream(
        clean_stock_snapshots(snapshots),
        warehouse,
        [CURRENT_STOCK],
        upsert_batch,
        interval,
    )


def live_stock(snapshot: Snapshot, low: int = LOW_STOCK_UNITS) -> DataFrame:
    """Return stock per product and location, with the product's units and status across locations."""
    stock_df = snapshot.read(CURRENT_STOCK.name)
    product_totals = stock_df.groupBy("product_card_id").agg(
        F.sum("on_hand").alias("product_units")
    )
    return lookup_join(stock_df, product_totals, ["product_card_id"]).select(
        "*", stock_status("product_units", low)
    )
