"""Test full and incremental loads of the star schema."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from orderstar import DEFAULT_CALENDAR, Calendar, StoredStar, Warehouse
from orderstar.plans import corrections, gate, star_load, tables
from orderstar.quality.constraints import ConstraintViolation, find_rule_violations
from orderstar.schema import GEOGRAPHY_COLUMNS, PII_COLUMNS, NON_PII_COLUMNS, STAGING
from orderstar.sources.warehouse import SchemaMismatch
from tests.odd_inputs import generate_edge_case_tables
from tests.support import (
    fail_on_call,
    frame,
    collect_rows,
    collect_sorted_rows,
    staged,
    collect_star_content,
)

ROWS = generate_edge_case_tables(seed=2, size=300)["staging_orders"]


@pytest.fixture(scope="module")
def built(spark):
    warehouse = Warehouse.scratch(spark)
    with warehouse.update() as update:
        star_load.build_star(update, frame(spark, ROWS))
    return warehouse


def test_every_distinct_row_is_loaded_or_quarantined(built):
    loaded_ids = collect_rows(built.read("fact_orders"), "row_id")
    rejected_ids = collect_rows(built.read("rejected_rows"), "row_id")
    assert sorted(loaded_ids + rejected_ids) == sorted(
        {(row["row_id"],) for row in ROWS}
    )
    assert built.read("rejected_rows").select("reason").distinct().count() == 6


def test_quarantined_rows_preserve_non_pii_values(built):
    staged_rows = {tuple(row[name] for name in NON_PII_COLUMNS) for row in ROWS}
    assert (
        set(collect_rows(built.read("rejected_rows"), *NON_PII_COLUMNS)) < staged_rows
    )


def test_load_reports_row_counts_and_geo_cardinality(built):
    counts = dict(collect_rows(built.read("star_row_counts")))
    assert counts.pop("staging") == len(ROWS)
    assert len(counts) == 6
    assert counts == {name: built.read(name).count() for name in counts}
    assert collect_rows(built.read("star_geo_cardinality")) == [(4, 3, 2, 3, 5)]


def test_pii_columns_are_not_stored(spark, built):
    for name in built.snapshot().tables:
        for file in built.read(name).inputFiles():
            assert not set(spark.read.parquet(file).columns) & set(PII_COLUMNS)


def test_rebuild_ignores_row_order_and_duplicates(spark, built, warehouse):
    for rows in ([staged(1, market="Elsewhere")], ROWS[::-1] * 2):
        with warehouse.update() as update:
            star_load.build_star(update, frame(spark, rows).repartition(5))
    for table in star_load.LOADED_TABLES:
        assert collect_sorted_rows(warehouse.read(table.name)) == collect_sorted_rows(
            built.read(table.name)
        )


@pytest.mark.parametrize(
    "table, damage, rules",
    [
        (
            "dim_date",
            lambda df: df.limit(3),
            {"foreign key order_date", "foreign key ship_date"},
        ),
        (
            "dim_customer",
            lambda df: df.filter("customer_id != 7"),
            {"foreign key customer"},
        ),
        (
            "dim_product",
            lambda df: df.filter("product_card_id != 7"),
            {"foreign key product"},
        ),
        ("dim_region", lambda df: df.limit(0), {"foreign key region"}),
        ("dim_shipping", lambda df: df.limit(1), {"foreign key shipping"}),
        (
            "dim_shipping",
            lambda df: df.union(
                df.selectExpr("-shipping_mode_key", "upper(shipping_mode)")
            ),
            {"unique shipping_mode"},
        ),
        ("fact_orders", lambda df: df.union(df.limit(1)), {"unique order_item_id"}),
        (
            "fact_orders",
            lambda df: df.replace(7, None, "customer_id"),
            {"not null customer_id"},
        ),
    ],
)
def test_reload_with_constraint_violation_is_not_committed(built, table, damage, rules):
    tables_before = built.snapshot().tables
    with pytest.raises(ConstraintViolation) as exc_info, built.update() as update:
        tables.reload_table(update, table, damage(update.read(table)))
    assert {rule for _, rule in exc_info.value.violations} == rules
    assert built.snapshot().tables == tables_before


@pytest.mark.parametrize(
    "load, table, column",
    [
        (tables.reload_table, "fact_orders", "payment_type"),
        (tables.append_table, "dim_customer", "customer_zipcode"),
    ],
)
def test_star_tables_reject_strings_over_max_length(built, load, table, column):
    tables_before = built.snapshot().tables
    with pytest.raises(SchemaMismatch, match=column), built.update() as update:
        load(update, table, update.read(table).withColumn(column, F.lit("x" * 21)))
    assert built.snapshot().tables == tables_before


def test_merge_with_constraint_violation_is_not_committed(spark, built, monkeypatch):
    tables_before = built.snapshot().tables
    monkeypatch.setattr(star_load, "_merge_members", lambda *_: None)
    batch_df = frame(spark, [staged(10**6, customer_id=10**6, product_card_id=7)])
    with pytest.raises(ConstraintViolation) as exc_info, built.update() as update:
        star_load.merge_batch(update, batch_df)
    assert exc_info.value.violations == {("fact_orders", "foreign key customer"): 1}
    assert built.snapshot().tables == tables_before


def test_interrupted_build_commits_nothing_and_can_be_retried(
    spark, warehouse, monkeypatch
):
    fail_on_call(monkeypatch, star_load, "require_valid", 1)
    staging_df = frame(spark, [staged(1)])
    with pytest.raises(InterruptedError), warehouse.update() as update:
        star_load.build_star(update, staging_df)
    with pytest.raises(LookupError, match="no star"):
        StoredStar(warehouse.snapshot())
    with warehouse.update() as update:
        star_load.build_star(update, staging_df)
    assert warehouse.read("fact_orders").count() == 1


def test_out_of_order_batches_with_restart_match_full_build(
    spark, built, warehouse, monkeypatch
):
    newest_first = sorted(ROWS, key=lambda row: -row["row_id"])
    overlapping_chunks = [newest_first[:120], newest_first[100:230], newest_first[200:]]
    batches = [
        (f"batch {n}", frame(spark, rows)) for n, rows in enumerate(overlapping_chunks)
    ]
    merge_calls = fail_on_call(monkeypatch, star_load, "merge_batch", 2)

    with pytest.raises(InterruptedError):
        star_load.incremental_star_load(warehouse, batches)
    partial_star = StoredStar(warehouse.snapshot())
    star_load.incremental_star_load(warehouse, batches)
    assert len(merge_calls) == 4
    snapshot = warehouse.snapshot()
    assert collect_star_content(snapshot) == collect_star_content(built.snapshot())
    assert find_rule_violations(snapshot, snapshot.tables).isEmpty()

    for key, cols in (
        ("region_key", GEOGRAPHY_COLUMNS),
        ("shipping_mode_key", ["shipping_mode"]),
    ):
        stars = partial_star, StoredStar(snapshot)
        pairs = {row for star in stars for row in collect_rows(star.lines(key, *cols))}
        assert (
            len(pairs)
            == len({row[0] for row in pairs})
            == len({row[1:] for row in pairs})
        )

    star_load.incremental_star_load(warehouse, [("sent again", batches[1][1])])
    for table in star_load.LOADED_TABLES:
        assert collect_sorted_rows(warehouse.read(table.name)) == collect_sorted_rows(
            snapshot.read(table.name)
        )


def test_catch_up_merges_only_appended_rows(spark, built, warehouse, monkeypatch):
    merge_calls = fail_on_call(monkeypatch, star_load, "merge_batch", 2)
    for rows in (ROWS[:200], ROWS[200:], None):
        with warehouse.update() as update:
            update.create_missing(STAGING)
            if rows:
                tables.append_table(update, "staging", frame(spark, rows))
            star_load.catch_up(update, DEFAULT_CALENDAR)
    assert [batch_df.count() for _, batch_df, *_ in merge_calls] == [len(ROWS) - 200]
    for summary in ("star_row_counts", "star_geo_cardinality"):
        assert collect_sorted_rows(warehouse.read(summary)) == collect_sorted_rows(
            built.read(summary)
        )
    assert collect_star_content(warehouse.snapshot()) == collect_star_content(
        built.snapshot()
    )


def test_rows_outside_calendar_are_rejected(spark, warehouse):
    calendar = Calendar(date(2030, 1, 1), date(2030, 1, 31))
    future_row = staged(2, order_date="1/1/2030 0:00", shipping_date="1/31/2030 23:59")
    with warehouse.update() as update:
        star_load.build_star(update, frame(spark, [staged(1), future_row]), calendar)
    star = StoredStar(warehouse.snapshot())
    assert star.calendar == calendar
    assert collect_rows(star.lines("order_day", "ship_day")) == [
        (calendar.start, calendar.end)
    ]
    assert collect_rows(
        warehouse.read("rejected_rows"), "order_date", "product_name", "reason"
    ) == [("1/5/2016 3:07", "Crate", "outside_calendar")]


def test_extend_calendar_backfills_quarantined_rows_and_rejects_later_duplicates(
    spark, warehouse
):
    rows = [
        staged(1, shipping_date="1/9/2024 3:07"),
        staged(2, order_item_id=1, sales="7.00"),
    ]
    staging_df = frame(spark, [*rows, staged(3, order_date="1/5/1970 3:07")])
    with warehouse.update() as update:
        star_load.build_star(update, staging_df)
    with pytest.raises(ValueError, match="must keep"), warehouse.update() as update:
        star_load.extend_calendar(
            update, Calendar(date(2015, 1, 2), date(2024, 12, 31)), staging_df
        )

    extended_calendar = Calendar(date(2014, 1, 1), date(2024, 12, 31))
    table_states = []
    for _ in range(2):
        with warehouse.update() as update:
            star_load.extend_calendar(update, extended_calendar, staging_df)
        table_states.append(warehouse.snapshot().tables)
    assert table_states[0] == table_states[1]
    assert warehouse.read("dim_date").count() == extended_calendar.day_count
    assert collect_rows(warehouse.read("fact_orders"), "row_id", "ship_date_key") == [
        (1, 20240109)
    ]
    assert collect_sorted_rows(
        warehouse.read("rejected_rows"), "sales", "product_name", "reason"
    ) == [
        (7, "Crate", "repeated_id"),
        (10, "Crate", "outside_calendar"),
    ]


def test_upsert_replaces_entire_rows_and_is_idempotent(spark, warehouse):
    initial_rows = [staged(1), staged(2), staged(5, order_item_id=3)]
    resent_rows = [
        staged(6, order_item_id=1, order_status=None),
        staged(7, order_item_id=2, order_status="Held", market=None),
        staged(4, order_item_id=3, order_status="Held"),
        staged(8),
    ]
    updates = []
    for rows in (initial_rows, resent_rows, resent_rows):
        with warehouse.update() as update:
            corrections.upsert_resent_lines(update, frame(spark, rows))
        updates.append(update)
    before_df = updates[0].read("latest_lines")
    after_df = updates[1].read("latest_lines")
    actions_df = corrections.with_merge_action(after_df, before_df)
    assert collect_sorted_rows(
        actions_df, "order_item_id", "row_id", "order_status", "merge_action"
    ) == [
        (1, 6, None, "updated"),
        (2, 2, "Fulfilled", "kept"),
        (3, 5, "Fulfilled", "kept"),
        (8, 8, "Fulfilled", "inserted"),
    ]
    assert updates[2].folders("latest_lines") == updates[1].folders("latest_lines")


def test_quality_gate_publishes_or_quarantines_loads_idempotently(spark, warehouse):
    valid_load_ts = datetime(2016, 1, 10)
    invalid_load_ts = datetime(2016, 1, 11)
    rows = [
        staged(1, loaded_at=valid_load_ts),
        staged(2, loaded_at=valid_load_ts, order_city=None),
        staged(3, loaded_at=invalid_load_ts, order_item_id=1),
        staged(4, loaded_at=invalid_load_ts, order_item_id=1, order_date="soon"),
    ]
    for _ in range(2):
        with warehouse.update() as update:
            gate.gated_load(update, frame(spark, rows))
    assert [row.asDict() for row in warehouse.read("published_rows").collect()] == rows[
        :1
    ]
    reason = "bad_date_rows,repeated_ids"
    quarantined_rows = collect_sorted_rows(
        warehouse.read("held_rows"), "row_id", "reason"
    )
    assert quarantined_rows == [(2, "missing_geography"), (3, reason), (4, reason)]
    assert collect_sorted_rows(
        gate.build_quality_gate_report(warehouse.snapshot())
    ) == [
        (valid_load_ts, 2, 0, 0, 0, True, 1),
        (invalid_load_ts, 2, 0, 1, 1, False, 0),
    ]


@pytest.mark.parametrize("passed_again", [0, 2])
def test_quality_gate_revalidates_load_with_late_arriving_rows(
    spark, warehouse, passed_again
):
    other_ts = datetime(2016, 1, 11)
    initial = [staged(1), staged(2, loaded_at=other_ts)]
    late = [staged(3), staged(4, order_id=None)]
    for rows in (initial, initial[:passed_again] + late):
        with warehouse.update() as update:
            gate.gated_load(update, frame(spark, rows))
    assert collect_rows(warehouse.read("published_rows"), "row_id") == [(2,)]
    assert collect_sorted_rows(warehouse.read("held_rows"), "row_id") == [
        (1,),
        (3,),
        (4,),
    ]
    report_df = gate.build_quality_gate_report(warehouse.snapshot()).drop("loaded_at")
    assert collect_sorted_rows(report_df) == [
        (1, 0, 0, 0, True, 1),
        (3, 1, 0, 0, False, 0),
    ]
