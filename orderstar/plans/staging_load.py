"""Load order files into the staging table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.schema import MALFORMED_LINES, STAGING
from orderstar.sources.order_files import parse_lines, read_order_lines
from orderstar.sources.warehouse import Snapshot, Update


def load_staging_csv(
    update: Update, path: str, loaded_at: datetime | None = None
) -> None:
    """Append an order file, or a folder of order files, to staging.

    Lines that don't match the schema are written to ``malformed_lines`` with their source file,
    raw bytes and rejection reason.
    """
    lines = read_order_lines(update.spark, path, next_row_id(update))
    stage_lines(update, lines, loaded_at)


def stage_lines(
    update: Update, lines: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Parse numbered lines and route them to staging or quarantine in a single pass.

    Returns the stored output of ``parse_lines``, so callers can report on it without reparsing.
    """
    update.create_missing(STAGING, MALFORMED_LINES)
    is_accepted = F.col("outcome") == "accepted"
    is_rejected = F.col("outcome") == "rejected"
    parsed = (
        _with_load_metadata(parse_lines(lines), loaded_at)
        .withColumn("raw_line", F.when(is_rejected, F.col("raw_line")))
        .withColumnRenamed("problems", "reason")
    )
    target_table = F.when(is_accepted, STAGING.name).when(
        is_rejected, MALFORMED_LINES.name
    )
    return update.append_routed(parsed, target_table)


def to_staging_rows(lines: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Parse order file lines and return the well-formed ones as staging rows."""
    accepted = parse_lines(lines).filter("outcome = 'accepted'")
    return _with_load_metadata(accepted, loaded_at).selectExpr(*STAGING.schema.names)


def consume_new_batches(
    update: Update,
    consumer: str,
    source: Snapshot | None = None,
    table: str = STAGING.name,
) -> DataFrame | None:
    """Read the folders of ``table`` that ``consumer`` hasn't processed, or return None.

    Progress is tracked in the consumer table's metadata, so it is committed together with the
    derived data. Rows compacted since the last call are redelivered. Pass ``source`` if ``table``
    is in another warehouse.
    """
    source, progress_key = source or update, f"had_from_{table}"
    processed_folders = set(update.notes(consumer).get(progress_key, []))
    update.note(consumer, **{progress_key: source.folders(table)})
    new_folders = [
        folder for folder in source.folders(table) if folder not in processed_folders
    ]
    return source.read(table, new_folders) if new_folders else None


def next_row_id(update: Update) -> int:
    """Return an ID greater than any loaded so far, so that IDs preserve arrival order.

    The highest ID is stored as a high-water mark, so each call scans only newly written data.
    """
    update.create_missing(STAGING, MALFORMED_LINES)
    max_id = update.notes(STAGING.name).get("highest_id", 0)
    for table, id_col in ((STAGING, "row_id"), (MALFORMED_LINES, "line_id")):
        if (
            new_rows := consume_new_batches(update, STAGING.name, table=table.name)
        ) is not None:
            max_id = max(max_id, new_rows.agg(F.max(id_col)).first()[0] or 0)
    update.note(STAGING.name, highest_id=max_id)
    return max_id + 1


def _with_load_metadata(parsed: DataFrame, loaded_at: datetime | None) -> DataFrame:
    load_timestamp = F.lit((loaded_at or datetime.now(UTC)).isoformat()).cast(
        "timestamp_ntz"
    )
    return parsed.withColumns({"row_id": F.col("line_id"), "loaded_at": load_timestamp})
