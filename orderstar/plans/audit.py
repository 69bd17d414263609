"""Audit trail of warehouse row counts and sales totals after each batch, for reconciliation."""

from pyspark.sql import functions as F

from orderstar.functions.measures import zero_if_null
from orderstar.plans.totals import table_totals
from orderstar.schema import BIGINT, CORE_TABLES, MONEY_TOTAL, TEXT, Table, build_schema
from orderstar.sources.warehouse import Update

LOAD_AUDIT = Table(
    "load_audit",
    build_schema(
        batch=TEXT,
        table_name=TEXT,
        row_count=BIGINT,
        rows_added=BIGINT,
        total_sales=MONEY_TOTAL,
    ),
)
AUDITED_TABLES = {table.name: table.name for table in CORE_TABLES} | {
    "quarantine": "rejected_rows"
}


def record_audit(update: Update, batch_id: str) -> None:
    """Append each table's row count, sales total and rows added since the previous batch."""
    labels = {name: label for label, name in AUDITED_TABLES.items()}
    is_previous_batch = F.col("batch") == F.lit(
        update.notes(LOAD_AUDIT.name).get("last_batch")
    )
    previous = update.read(LOAD_AUDIT.name).filter(is_previous_batch)
    audit_df = (
        table_totals(update, labels, with_sales=True)
        .replace(labels, subset="table_name")
        .join(
            previous.selectExpr("table_name", "row_count AS rows_before"),
            "table_name",
            "left",
        )
        .withColumn("rows_added", F.col("row_count") - zero_if_null("rows_before"))
    )
    update.append(
        LOAD_AUDIT.name, audit_df.withColumn("batch", F.lit(batch_id)).coalesce(1)
    )
    update.note(LOAD_AUDIT.name, last_batch=batch_id)
