"""Tests that loads shuffle full rows only to write them or to resolve duplicate keys."""

import random
from datetime import datetime

import pytest

from orderstar import DEFAULT_CALENDAR
from orderstar.catalog import QUERIES
from orderstar.operators import screening
from orderstar.plain_sql import load_statements
from orderstar.sources.inputs import read_staging
from orderstar.star.lines import rejected_rows
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    settings,
    measure_shuffle_bytes,
    staged,
    write_inputs,
)

ROW_COUNT, PADDING = 400, 10_000
NO_BROADCAST = LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "2"}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write two loads with duplicate keys, exact duplicates, invalid rows and a superseded line."""
    # Pad descriptions with random data so that full rows dominate the shuffle size.
    rng, rows = random.Random(0), []
    for row_id in range(ROW_COUNT):
        description = rng.randbytes(PADDING // 2).hex()
        loaded_at = datetime(2016 + row_id % 2, 1, 10)
        rows.append(
            staged(row_id, loaded_at=loaded_at, product_description=description)
        )
    rows[2]["order_item_id"], rows[-2]["order_item_id"], rows[11]["order_item_id"] = (
        1,
        3,
        10,
    )
    rows[20]["market"], rows[30]["shipping_date"] = None, "1/9/2017 3:07"
    rows[40]["order_item_id"] = 30
    return write_inputs(
        tmp_path_factory.mktemp("wide"), staging_orders=[*rows, *rows[19:21]]
    )


def measure_shuffle_ratio(spark, input_dir: str, query_name: str) -> float:
    """Return shuffle bytes relative to input size, checking the result against any reference SQL."""

    def run_query() -> None:
        result_df = QUERIES[query_name](spark, input_dir)
        if query_name in load_statements():
            assert_matches_sql(result_df, input_dir, load_statements()[query_name])

    with settings(spark, NO_BROADCAST):
        return measure_shuffle_bytes(spark, run_query) / (ROW_COUNT * PADDING)


@pytest.mark.parametrize("words, most", [(screening.MAX_WORDS, 1100), (4, 20_000)])
def test_duplicate_key_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(screening, "MAX_WORDS", words)
    ids_df = spark.range(-10_000, 10_000).selectExpr("nullif(id, 0) AS id")
    duplicates_df = ids_df.filter("id IS NULL OR id % 20 = 0")
    with settings(spark, NO_BROADCAST):
        key_filter = screening.build_duplicate_key_filter(["id"], ids_df, duplicates_df)
    assert duplicates_df.filter(key_filter).count() == 1000
    assert (
        ids_df.filter(key_filter).count()
        == 20_000 - ids_df.filter(~key_filter).count()
        <= most
    )


def test_rejected_lines_does_not_shuffle_loaded_rows(spark, folder):
    assert measure_shuffle_ratio(spark, folder, "rejected_lines") < 0.25


def test_extend_calendar_shuffles_only_rows_that_change_status(spark, folder):
    assert measure_shuffle_ratio(spark, folder, "extend_calendar") < 0.25


def test_dashboard_refresh_does_not_shuffle_full_rows(spark, folder):
    assert measure_shuffle_ratio(spark, folder, "dashboard_refresh") < 0.25


def test_upsert_does_not_reshuffle_retained_rows(spark, folder, monkeypatch):
    monkeypatch.setattr(
        "orderstar.sources.warehouse.SMALL_FILE_BYTES", PADDING, raising=False
    )
    assert measure_shuffle_ratio(spark, folder, "upsert_resent_lines") < 1.25


def test_stream_fact_load_does_not_shuffle_full_rows(spark, folder):
    assert measure_shuffle_ratio(spark, folder, "stream_fact_load") < 0.25


def test_build_star_does_not_shuffle_full_rows(spark, folder):
    assert measure_shuffle_ratio(spark, folder, "build_star") < 0.25


def test_report_publishing_does_not_shuffle_full_rows(spark, folder):
    assert measure_shuffle_ratio(spark, folder, "run_analysis_reports") < 0.25


def test_load_audit_does_not_shuffle_full_loaded_rows(spark, folder):
    assert measure_shuffle_ratio(spark, folder, "load_audit") < 0.25


def test_incremental_load_does_not_shuffle_full_rows(spark, folder):
    assert measure_shuffle_ratio(spark, folder, "incremental_star_load") < 0.25


def test_rejected_rows_broadcasts_conflicting_lines_of_large_fact_table(spark, folder):
    staging_df = read_staging(spark, folder)
    rejected_ids = [2, 11, 20, 40, 398]
    ids_df = spark.range(100_000)
    lines_df = ids_df.filter(~ids_df.id.isin(rejected_ids)).selectExpr(
        "id AS row_id", "id AS order_item_id"
    )

    def check_rejected_rows() -> None:
        bloom_filter = screening.build_bloom_filter(staging_df.select("order_item_id"))
        rejected = rejected_rows(
            staging_df, DEFAULT_CALENDAR, lines_df, bloom_filter
        ).collect()
        assert sorted(row.row_id for row in rejected) == rejected_ids

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert (
            measure_shuffle_bytes(spark, check_rejected_rows)
            < 0.25 * ROW_COUNT * PADDING
        )
