"""Test that yearly incremental loads merge each batch without rescanning the source table."""

from datetime import datetime

import pytest

from orderstar.catalog import QUERIES
from orderstar.plain_sql import load_statements
from orderstar.plans import star_load
from orderstar.sources.inputs import read_staging
from tests.support import assert_matches_sql, staged, write_inputs

LATER_LOAD_TIME = datetime(2017, 1, 10)
# Synthetic rows: null keys and strings, an exact duplicate, a duplicate key and a superseded line.
ROWS = [
    staged(5, order_item_id=1, order_city="VARN"),
    *[staged(6, sales=None, product_card_id=2, product_name=None)] * 2,
    staged(7, order_item_id=None, customer_segment=""),
    staged(1, loaded_at=LATER_LOAD_TIME, sales="3.00"),
    staged(8, loaded_at=LATER_LOAD_TIME, order_item_id=6),
    staged(9, loaded_at=LATER_LOAD_TIME, customer_id=None, shipping_mode=None),
]


@pytest.mark.parametrize("name", ["incremental_star_load", "load_audit"])
@pytest.mark.parametrize("rows, years", [(ROWS, 2), ([], 0)])
def test_yearly_merges_use_materialized_batches(
    spark, tmp_path, monkeypatch, name, rows, years
):
    input_dir = write_inputs(tmp_path, staging_orders=rows)
    source_files = set(read_staging(spark, input_dir).inputFiles())
    original_merge_star = star_load._merge_star
    reads_source = []

    def merge_star_spy(update, batch_df, calendar_df):
        reads_source.append(not source_files.isdisjoint(batch_df.inputFiles()))
        return original_merge_star(update, batch_df, calendar_df)

    monkeypatch.setattr(star_load, "_merge_star", merge_star_spy)
    assert_matches_sql(
        QUERIES[name](spark, input_dir), input_dir, load_statements()[name]
    )
    assert reads_source == [False] * years
