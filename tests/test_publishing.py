"""Tests for report publishing and the end-to-end pipeline from files to reports."""

from functools import partial

import pytest

from orderstar import DEFAULT_CALENDAR, Feeds, StoredStar, Warehouse, plain_sql
from orderstar.plans import end_to_end, publishing
from orderstar.plans.star_load import build_star
from orderstar.reports.by_name import REPORTS, run_report
from orderstar.reports.inventory import market_stock_cover
from orderstar.reports.queries import LAST_ORDER_DAY
from orderstar.reports.sales import monthly_sales
from orderstar.sources.inputs import read_staging
from tests.odd_inputs import generate_edge_case_tables
from tests.support import (
    HEADER,
    assert_matches_sql,
    fail_on_call,
    file_line,
    collect_rows,
    run_cases_concurrently,
    collect_sorted_rows,
    fetch_sql_rows,
    write_inputs,
)

STATEMENTS = plain_sql.load_statements()
DASHBOARD_REPORTS = {
    name
    for page_reports in publishing.DASHBOARD_PAGES.values()
    for name in page_reports
}
OTHER_REPORTS = sorted(
    REPORTS.keys() & STATEMENTS.keys() - {*DASHBOARD_REPORTS, "market_stock_cover"}
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("inputs"), **generate_edge_case_tables(seed=4)
    )


@pytest.fixture(scope="module")
def built(spark, folder):
    warehouse = Warehouse.scratch(spark)
    with warehouse.update() as update:
        build_star(update, read_staging(spark, folder))
    return warehouse


@pytest.fixture(scope="module")
def from_stored_star(request, spark, folder, built):
    star = StoredStar(built.snapshot())
    feeds = Feeds.read(spark, folder)

    def assert_report_matches_sql(name):
        assert_matches_sql(run_report(name, star, feeds), folder, STATEMENTS[name])

    return run_cases_concurrently(request, assert_report_matches_sql)


@pytest.mark.parametrize("name", OTHER_REPORTS)
def test_non_dashboard_reports_from_stored_star_match_sql(from_stored_star, name):
    from_stored_star[name].result()


def test_stock_cover_uses_given_date_or_defaults_to_last_order_date(
    spark, folder, built
):
    star = StoredStar(built.snapshot())
    feeds = Feeds.read(spark, folder)
    stock_cover_as_of = partial(
        market_stock_cover, star, feeds.stock_snapshots, feeds.stock_locations
    )
    assert_matches_sql(
        stock_cover_as_of(LAST_ORDER_DAY), folder, STATEMENTS["market_stock_cover"]
    )
    [(last_day,)] = fetch_sql_rows(folder, "SELECT max(order_day) FROM lines")
    default_df = run_report("market_stock_cover", star, feeds)
    assert collect_sorted_rows(default_df) == collect_sorted_rows(
        stock_cover_as_of(last_day)
    )


def test_dashboard_reports_from_stored_star_match_sql(spark, folder, built):
    with built.update() as update:
        publishing.dashboard_refresh(update, Feeds.read(spark, folder))
    index_rows = built.read("dashboard_index").collect()
    assert len({row.page for row in index_rows}) == 5
    for row in index_rows:
        report_df = built.read(f"dashboard_{row.report_name}")
        if row.report_name == "market_stock_cover":
            expected_df = run_report(
                row.report_name, StoredStar(update), Feeds.read(spark, folder)
            )
            assert collect_sorted_rows(report_df) == collect_sorted_rows(expected_df)
        else:
            assert_matches_sql(report_df, folder, STATEMENTS[row.report_name])
        assert report_df.count() == row.row_count > 0


def test_rerun_overwrites_reports(built):
    totals = []
    for _ in range(2):
        with built.update() as update:
            publishing.run_analysis_reports(update)
        totals.append(collect_sorted_rows(built.read("report_totals")))
    assert len(totals[0]) == 10
    assert totals[0] == totals[1]


def test_reports_with_mismatched_totals_are_not_published(built, monkeypatch):
    monkeypatch.setitem(
        REPORTS, "monthly_sales", lambda star: monthly_sales(star).limit(1)
    )
    tables_before = built.snapshot().tables
    with pytest.raises(publishing.TotalsMismatchError), built.update() as update:
        publishing.run_analysis_reports(update)
    assert built.snapshot().tables == tables_before


def test_files_to_reports_resumes_after_failure_in_each_stage(
    warehouse, tmp_path, monkeypatch
):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    lines = [
        HEADER,
        file_line(1),
        file_line(1),
        file_line(2, market=None),
        b"cut",
        file_line(3),
    ]
    (input_dir / "a.csv").write_bytes(b"\n".join(lines))
    steps = ["create_warehouse", "load_staging_csv", "catch_up", "run_analysis_reports"]
    calls_per_step = [fail_on_call(monkeypatch, end_to_end, step, 1) for step in steps]
    run_pipeline = partial(
        end_to_end.files_to_reports, str(input_dir), warehouse, DEFAULT_CALENDAR
    )

    for _ in steps:
        with pytest.raises(InterruptedError):
            run_pipeline()
    stage_results = run_pipeline()
    assert run_pipeline() == stage_results
    assert [len(calls) for calls in calls_per_step] == [2, 2, 2, 2]
    assert stage_results["load"] == {"staging": 4, "malformed_lines": 1}
    assert (
        stage_results["build"]["fact_orders"],
        stage_results["build"]["rejected_rows"],
    ) == (2, 2)
    assert len(stage_results["report"]) == 10
    assert collect_rows(warehouse.read("report_monthly_sales")) == [
        ("2016-01", 20, 4, 1)
    ]

    (input_dir / "b.csv").write_bytes(b"\n".join([HEADER, file_line(4, order_id=2)]))
    published_tables = warehouse.snapshot().tables
    fail_on_call(monkeypatch, end_to_end, "load_staging_csv", 1)
    with pytest.raises(InterruptedError):
        run_pipeline()
    assert warehouse.snapshot().tables == published_tables
    run_pipeline()
    assert collect_rows(warehouse.read("report_monthly_sales")) == [
        ("2016-01", 30, 6, 2)
    ]
