"""Test that table totals match the stored data without rescanning previously counted folders."""

from decimal import Decimal

from orderstar.plans import star_load
from orderstar.plans.audit import LOAD_AUDIT, record_audit
from orderstar.plans.tables import compact_table
from orderstar.schema import STAGING
from tests.support import frame, collect_rows, measure_rows_read, staged


def audit_staging_batch(update, batch_id: str) -> list[tuple]:
    audit_df = update.read("load_audit").filter(
        f"batch = '{batch_id}' AND table_name = 'staging'"
    )
    return collect_rows(audit_df, "row_count", "rows_added", "total_sales")


def test_audit_reads_only_rows_added_since_last_audit(spark, warehouse):
    with warehouse.update() as update:
        update.create_missing(STAGING, *star_load.LOADED_TABLES, LOAD_AUDIT)
        update.append("staging", frame(spark, map(staged, range(500))))
        record_audit(update, "first")
    with warehouse.update() as update:
        update.append("staging", frame(spark, [staged(500, sales="0.01")] * 2))
        assert 0 < measure_rows_read(spark, lambda: record_audit(update, "second")) < 50
    assert audit_staging_batch(update, "second") == [(502, 2, Decimal("5000.02"))]


def test_audit_handles_null_sales_and_table_rewrites(spark, warehouse):
    def append_sales(*amounts):
        update.append(
            "staging", frame(spark, [staged(1, sales=amount) for amount in amounts])
        )

    def replace_first_folder():
        update.replace(
            "staging", frame(spark, [staged(2)]), update.folders("staging")[:1]
        )

    changes = [
        (lambda: append_sales(None, None), (2, 2, None)),
        (lambda: append_sales("1.50", "-1.50"), (4, 2, 0)),
        (lambda: append_sales(None), (5, 1, 0)),
        (replace_first_folder, (4, -1, 10)),
        (lambda: compact_table(update, "staging"), (4, 0, 10)),
        (lambda: update.replace("staging", frame(spark, [])), (0, -4, None)),
    ]
    for batch_id, (apply_change, expected) in enumerate(changes):
        with warehouse.update() as update:
            update.create_missing(STAGING, *star_load.LOADED_TABLES, LOAD_AUDIT)
            apply_change()
            record_audit(update, str(batch_id))
        assert audit_staging_batch(update, str(batch_id)) == [expected]


def test_first_audit_includes_earlier_unaudited_batches(spark, warehouse):
    batches = [(str(batch_id), frame(spark, [staged(batch_id)])) for batch_id in (1, 2)]
    star_load.incremental_star_load(warehouse, batches[:1])
    star_load.incremental_star_load(warehouse, batches, audited=True)
    assert audit_staging_batch(warehouse.snapshot(), "2") == [(2, 2, 20)]
    counts = dict(collect_rows(warehouse.read("star_row_counts")))
    assert counts == {name: warehouse.read(name).count() for name in counts}
