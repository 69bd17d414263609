"""Streaming loads from order files into staging, and from staging into the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderstar.functions.dates import DEFAULT_CALENDAR, Calendar
from orderstar.functions.measures import money_sum
from orderstar.plans.staging_load import next_row_id, stage_lines
from orderstar.plans.star_load import LOADED_TABLES, merge_batch
from orderstar.schema import (
    BIGINT,
    MALFORMED_LINES,
    MONEY_TOTAL,
    NON_PII_COLUMNS,
    STAGING,
    Table,
    build_schema,
)
from orderstar.sources.order_files import number_lines
from orderstar.sources.warehouse import Snapshot, Update, Warehouse
from orderstar.streaming.sink import write_stream

LINE_COUNTS = {
    f"{outcome}_lines": outcome for outcome in ("skipped", "rejected", "accepted")
}
INGEST_LOG = Table(
    "ingest_log",
    build_schema(
        "file_name", **dict.fromkeys(LINE_COUNTS, BIGINT), accepted_sales=MONEY_TOTAL
    ),
)


def stream_file_ingest(
    lines: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append incoming order file lines to staging, quarantining malformed lines.

    ``lines`` is the result of ``read_raw_lines`` on a landing folder, or a stream of lines that
    already have a ``line_id``. Each batch logs line counts per file and outcome.
    """

    def ingest_batch(update: Update, batch: DataFrame) -> None:
        if "line_id" not in batch.columns:
            batch = number_lines(batch, next_row_id(update))
        outcome = F.col("outcome")
        counts = [
            F.count_if(outcome == value).alias(name)
            for name, value in LINE_COUNTS.items()
        ]
        sales = F.sum(F.when(outcome == "accepted", F.col("sales"))).alias(
            "accepted_sales"
        )
        parsed_df = stage_lines(update, batch)
        update.append(
            INGEST_LOG.name, parsed_df.groupBy("file_name").agg(*counts, sales)
        )

    tables = [STAGING, MALFORMED_LINES, INGEST_LOG]
    return write_stream(
        lines, warehouse, tables, ingest_batch, interval, appended=tables
    )


def file_accounts(snapshot: Snapshot) -> DataFrame:
    """Return skipped, rejected and accepted line counts and accepted sales per ingested file."""
    counts = [F.sum(name).alias(name) for name in LINE_COUNTS]
    sales = money_sum("accepted_sales").alias("accepted_sales")
    return snapshot.read(INGEST_LOG.name).groupBy("file_name").agg(*counts, sales)


def stream_fact_load(
    staged: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> StreamingQuery:
    """Upsert incoming staged rows into the fact table and the dimensions it references."""

    def load_batch(update: Update, batch: DataFrame) -> None:
        merge_batch(update, batch, calendar)

    non_pii_df = staged.selectExpr(*NON_PII_COLUMNS)
    return write_stream(
        non_pii_df, warehouse, LOADED_TABLES, load_batch, interval, appended=[STAGING]
    )
