"""Tests that every query with a reference SQL statement matches its columns, types and rows."""

import pytest

from orderstar import plain_sql
from orderstar.catalog import QUERIES
from tests.odd_inputs import generate_edge_case_tables
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    settings,
    run_cases_concurrently,
    write_inputs,
)

STATEMENTS = plain_sql.load_statements()
ORDERED_QUERIES = {
    "monthly_sales",
    "late_deliveries",
    "shipping_days_by_mode",
    "top_customers",
    "top_products",
    "profit_by_region",
    "sales_by_category",
    "running_sales",
    "sales_growth",
    "product_velocity",
    "profit_margin_trend",
    "supplier_ratings",
    "files_to_reports",
    "discount_impact",
    "order_fulfilment",
    "sales_by_segment",
}
parametrize_queries = pytest.mark.parametrize("name", STATEMENTS)


def compare_all(request, spark, input_dir):
    def compare_query(name):
        result_df = QUERIES[name](spark, str(input_dir))
        assert_matches_sql(
            result_df, input_dir, STATEMENTS[name], ordered=name in ORDERED_QUERIES
        )

    return run_cases_concurrently(request, compare_query)


@pytest.fixture(scope="module")
def on_samples(request, spark, data_dir):
    return compare_all(request, spark, data_dir / "sf0.01")


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, tmp_path_factory):
    input_dir = write_inputs(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )
    with settings(
        spark, {**LARGE_DATA_CONF, "spark.sql.session.timeZone": "America/Sao_Paulo"}
    ):
        return compare_all(request, spark, input_dir)


@pytest.fixture(scope="module")
def on_nothing(request, spark, tmp_path_factory):
    return compare_all(request, spark, write_inputs(tmp_path_factory.mktemp("empty")))


@parametrize_queries
def test_matches_sql_on_sample_tables(on_samples, name):
    on_samples[name].result()


@parametrize_queries
def test_matches_sql_on_edge_cases_without_broadcast_in_non_utc_time_zone(
    on_odd_rows, name
):
    on_odd_rows[name].result()


@parametrize_queries
def test_matches_sql_on_empty_tables(on_nothing, name):
    on_nothing[name].result()
