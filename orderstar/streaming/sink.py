"""A ``foreachBatch`` sink that applies each micro-batch to a warehouse exactly once.

Rows may arrive months late and must still be counted, so the streams use no watermark. Without
one, Spark's state store would grow unbounded, so state is kept in warehouse tables instead.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderstar.plans.tables import compact_table
from orderstar.schema import Table
from orderstar.sources.warehouse import Update, Warehouse

# Every batch adds a folder to each table it appends to, so compact them periodically.
BATCHES_PER_COMPACTION = 30


def write_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    tables: Sequence[Table],
    apply_batch: Callable[[Update, DataFrame], None],
    interval: str | None = None,
    appended: Sequence[Table] = (),
) -> StreamingQuery:
    """Start a streaming query that maintains ``tables``, creating them if they don't exist.

    It triggers every ``interval``, such as '1 minute', or if unset, processes available data and stops.
    The batch id is committed atomically with the batch's changes, in the first table's metadata. A
    batch that Spark replays after a restart was therefore either never committed, or is skipped.
    Data that the batches add to the ``appended`` tables is compacted periodically.
    """
    name = tables[0].name
    with warehouse.update() as update:
        update.create_missing(*tables, *appended)
        if "stream_checkpoint" not in update.notes(name):
            folder_counts = _count_folders(update, appended)
            update.note(
                name,
                stream_checkpoint=update.new_path("_streams"),
                settled=folder_counts,
            )
    checkpoint_dir = update.notes(name)["stream_checkpoint"]

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with warehouse.update() as update:
            metadata = update.notes(name)
            if metadata.get("stream_checkpoint") != checkpoint_dir:
                raise RuntimeError(f"{name} was reset while a stream was writing to it")
            if metadata.get("stream_id", query_id) != query_id:
                raise RuntimeError(
                    f"the checkpoint {checkpoint_dir} of the stream into {name} was lost"
                )
            if batch_id > metadata.get("stream_batch", -1):
                apply_batch(update, batch)
                if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
                    for table, folder_offset in metadata["settled"].items():
                        compact_table(update, table, folder_offset)
                    update.note(name, settled=_count_folders(update, appended))
                update.note(name, stream_id=query_id, stream_batch=batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", f"{warehouse.root}/{checkpoint_dir}")
        .trigger(**trigger)
        .start()
    )


def _count_folders(update: Update, tables: Sequence[Table]) -> dict[str, int]:
    return {table.name: len(update.folders(table.name)) for table in tables}
