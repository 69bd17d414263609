"""Tests that quarantine and validation reuse merge results and match a full build."""

from datetime import datetime

from orderstar import Warehouse
from orderstar.plans import star_load
from orderstar.plans.merge import compute_key_spans
from tests.support import (
    LARGE_DATA_CONF,
    frame,
    measure_rows_read,
    settings,
    staged,
    collect_star_content,
)

NO_BROADCAST = LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "2"}
BATCH_ROWS, NEXT_RANGE = 2000, 2**24


def test_large_batch_merge_has_bounded_read_amplification(spark, warehouse):
    batch_df = frame(
        spark, [*map(staged, range(2, BATCH_ROWS)), staged(BATCH_ROWS, order_item_id=2)]
    )
    with warehouse.update() as update:
        star_load.merge_batch(update, frame(spark, [staged(0, market=None), staged(1)]))
    with settings(spark, NO_BROADCAST), warehouse.update() as update:
        read_ratio = (
            measure_rows_read(spark, lambda: star_load.merge_batch(update, batch_df))
            / BATCH_ROWS
        )
    assert warehouse.read("fact_orders").count() == BATCH_ROWS - 1
    assert 1 <= read_ratio < 14


def test_merging_edge_case_batches_matches_full_build(spark, warehouse):
    # Synthetic data: null keys and strings, exact duplicates, duplicate keys and an invalid date.
    null_key_row = staged(7, order_item_id=None, customer_id=None)
    later_load_time = datetime(2016, 3, 1)
    initial_batch = [
        staged(5, order_item_id=1),
        staged(6, product_name=None),
        null_key_row,
        null_key_row,
    ]
    resent_batch = [
        *initial_batch,
        staged(8, order_item_id=6),
        staged(9),
        staged(10, order_city=None),
    ]
    superseding_batch = [
        staged(1, loaded_at=later_load_time),
        initial_batch[0],
        staged(11, order_date="2/30/2016 0:00"),
    ]
    next_range_batch = [
        staged(NEXT_RANGE, customer_id=NEXT_RANGE, product_card_id=-1)
    ] * 2
    batches = [initial_batch, resent_batch, [], superseding_batch, next_range_batch]
    for rows in batches:
        with settings(spark, NO_BROADCAST), warehouse.update() as update:
            star_load.merge_batch(update, frame(spark, rows))
    with Warehouse.scratch(spark).update() as full_build:
        star_load.build_star(full_build, frame(spark, sum(batches, [])))
    assert collect_star_content(warehouse.snapshot()) == collect_star_content(
        full_build
    )


def test_key_spans_exclude_null_keys(spark):
    ids_df = spark.sql(f"VALUES (3L), (NULL), (9L), ({NEXT_RANGE}L) AS t(id)")
    affected_ranges, span_predicate = compute_key_spans(ids_df, "id")
    assert affected_ranges == {0, 1}
    assert spark.range(-5, NEXT_RANGE + 5).filter(span_predicate).count() == 8
    assert compute_key_spans(ids_df.filter("id IS NULL"), "id") == (set(), "false")
