"""Tests for the physical plan properties that queries need to scale to large inputs."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from orderstar import DEFAULT_CALENDAR, StagedStar, StoredStar, slice_star
from orderstar.catalog import QUERIES
from orderstar.plans.star_load import build_star
from orderstar.quality.constraints import check_foreign_keys
from orderstar.quality.profiling import member_counts
from orderstar.reports.orders import order_details
from orderstar.reports.sales import monthly_sales
from orderstar.schema import REQUIRED_COLUMNS
from orderstar.sources.inputs import read_staging
from tests.support import (
    LARGE_DATA_CONF,
    frame,
    get_physical_plan,
    settings,
    run_cases_concurrently,
    staged,
)

READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in ("reports", "star", "quality")
]
# These queries use a single-partition window, but with only one row per calendar month.
MONTH_WINDOW_QUERIES = {"running_sales", "sales_growth"}
# Matches a global aggregate's step before its final shuffle: partial, or merge for distinct counts.
PARTIAL_GLOBAL_AGG_PATTERN = r"Aggregate\(keys?=\[\], functions=\[(partial|merge)_"


def get_scanned_columns(plan: str) -> list[set[str]]:
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    return [set(re.findall(r"(\w+)#", scan)) for scan in scans]


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def large_plans(request, spark, folder):
    with settings(spark, LARGE_DATA_CONF):
        return run_cases_concurrently(
            request, lambda name: get_physical_plan(QUERIES[name](spark, folder))
        )


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_avoids_udfs_cross_joins_forced_broadcasts_and_single_task_bottlenecks(
    large_plans, name
):
    plan = large_plans[name].result()
    assert not re.search("Python|Pandas|Cartesian|Broadcast", plan)
    if name not in MONTH_WINDOW_QUERIES:
        for child_node in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
            assert re.search(PARTIAL_GLOBAL_AGG_PATTERN, child_node)


def test_report_scan_prunes_unused_columns(spark, folder):
    expected_columns = {"row_id", *REQUIRED_COLUMNS, "sales", "order_profit_per_order"}
    plan = get_physical_plan(QUERIES["monthly_sales"](spark, folder))
    assert get_scanned_columns(plan) == [expected_columns]
    assert plan.count("RLIKE") == 2


@pytest.mark.parametrize(
    "name, key", [("top_customers", "customer_id"), ("top_products", "product_card_id")]
)
def test_top_n_report_pushes_down_member_key_filter(spark, folder, name, key):
    assert re.search(
        rf"PushedFilters: \[.*In\({key}",
        get_physical_plan(QUERIES[name](spark, folder)),
    )


@pytest.mark.parametrize(
    "name, scans",
    [
        ("profit_by_region", 2),
        ("slicer_cube", 2),
        ("daily_sales_to_date", 2),
        ("top_products_by_region", 3),
        ("check_column_domains", 1),
        ("approx_staging_profile", 1),
    ],
)
def test_query_has_no_redundant_scans(spark, folder, name, scans):
    result_df = QUERIES[name](spark, folder)
    result_df.collect()
    assert len(get_scanned_columns(get_physical_plan(result_df))) == scans


def test_stored_star_date_slice_uses_single_filtered_scan(spark, folder, warehouse):
    with warehouse.update() as update:
        build_star(update, read_staging(spark, folder))
    year_slice = slice_star(
        StoredStar(update), first_day=date(2016, 1, 1), last_day=date(2016, 12, 31)
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "500"}):
        plan = get_physical_plan(monthly_sales(year_slice))
    assert get_scanned_columns(plan) == [
        {"order_date_key", "order_id", "sales", "order_profit_per_order"}
    ]
    assert "GreaterThanOrEqual(order_date_key,20160101)" in plan
    assert "Join" not in plan

    march_slice = slice_star(
        StoredStar(update), first_day=date(2016, 3, 5), last_day=date(2016, 3, 9)
    )
    scanned_df = spark.read.parquet(*march_slice.lines("sales").inputFiles())
    assert scanned_df.selectExpr("order_date_key DIV 100").distinct().collect() == [
        (201603,)
    ]


@pytest.mark.parametrize(
    "job, most",
    [
        (build_star, 5),
        (lambda _, df: order_details(StagedStar(df)).collect(), 5),
        (lambda _, df: check_foreign_keys(df, df, DEFAULT_CALENDAR).collect(), 4),
        (lambda _, df: member_counts(df).collect(), 1),
    ],
    ids=["build_star", "order_details", "check_foreign_keys", "member_counts"],
)
def test_staging_scan_count_is_bounded_across_query_jobs(spark, warehouse, job, most):
    scan_count = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def record_scan(street):
        scan_count.add(street == "counted")
        return True

    staging_df = frame(
        spark, [staged(1, customer_street="counted"), *map(staged, range(2, 40))]
    )
    with settings(spark, LARGE_DATA_CONF), warehouse.update() as update:
        job(update, staging_df.where(record_scan("customer_street")))
    assert 0 < scan_count.value <= most
