"""Tests that approximate aggregates stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderstar import StagedStar
from orderstar.catalog import QUERIES
from orderstar.reports.estimates import approx_distinct, distinct_sketches
from orderstar.schema import SOURCE_COLUMNS, TEXT_LIMITS
from tests.odd_inputs import generate_edge_case_tables
from tests.support import (
    in_order,
    collect_rows,
    collect_sorted_rows,
    fetch_sql_rows,
    write_inputs,
)

EXACT_COUNTS = "count(*), count(DISTINCT order_id), count(DISTINCT customer_id)"


@pytest.fixture(scope="module", params=["sf0.1", "odd", "empty"])
def folder(request, data_dir, tmp_path_factory):
    if request.param == "sf0.1":
        return str(data_dir / request.param)
    tables = generate_edge_case_tables(seed=5) if request.param == "odd" else {}
    return write_inputs(tmp_path_factory.mktemp(request.param), **tables)


def approx_count(exact_count: int):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def assert_estimates(result_df, exact_rows):
    expected = [
        (*row[:-2], approx_count(row[-2]), approx_count(row[-1]))
        for row in in_order(exact_rows)
    ]
    assert collect_sorted_rows(result_df) == expected


def test_distinct_counts_are_within_tolerance_for_all_grouping_sets(spark, folder):
    exact_sql = (
        f"SELECT year_month, market, {EXACT_COUNTS} FROM lines GROUP BY CUBE (1, 2)"
    )
    result_df = QUERIES["approx_distinct_rollup"](spark, folder)
    assert_estimates(
        result_df, fetch_sql_rows(folder, f"{exact_sql} HAVING count(*) > 0")
    )


def test_sketches_support_custom_groupings(spark, folder):
    sketches = distinct_sketches(StagedStar.read(spark, folder))
    exact_rows = fetch_sql_rows(
        folder, f"SELECT order_year::TEXT, {EXACT_COUNTS} FROM lines GROUP BY 1"
    )
    assert_estimates(
        approx_distinct(sketches, [F.substring("year_month", 1, 4)]), exact_rows
    )


def test_order_value_quantiles_are_within_rank_error_bounds(spark, folder):
    order_values_sql = """
        SELECT market, order_year, list(value ORDER BY value)
        FROM (SELECT market, order_year, order_id, coalesce(sum(sales), 0) AS value
              FROM lines GROUP BY ALL)
        GROUP BY ALL"""
    values_by_group = {
        (market, year): values
        for market, year, values in fetch_sql_rows(folder, order_values_sql)
    }
    rows = collect_rows(QUERIES["approx_order_value_quantiles"](spark, folder))
    assert sorted(row[:2] for row in rows) == sorted(values_by_group)
    for market, year, count, *estimates in rows:
        values = values_by_group[market, year]
        assert count == len(values)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in values
            assert bisect_right(values, estimate) >= (quantile - 0.005) * count - 1
            assert bisect_left(values, estimate) <= (quantile + 0.005) * count + 1


def test_profiles_every_source_column(spark, folder):
    table = pq.read_table(f"{folder}/staging_orders.parquet")
    expected = []
    for name in SOURCE_COLUMNS:
        values = table[name].drop_null().unique().to_pylist()
        max_length = (
            max(map(len, values), default=None) if name in TEXT_LIMITS else None
        )
        distinct_count = approx_count(len(values)) if values else 0
        expected.append((name, table[name].null_count, distinct_count, max_length))
    assert collect_rows(QUERIES["approx_staging_profile"](spark, folder)) == expected
