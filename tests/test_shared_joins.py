"""Test that reports on a stored star reuse joins and look up dimension names after joining."""

from decimal import Decimal

import pytest

from orderstar import StoredStar, Warehouse
from orderstar.plans import publishing
from orderstar.plans.star_load import build_star
from orderstar.reports import logistics, suppliers
from orderstar.sources.inputs import Feeds
from tests.support import fail_on_call, frame, collect_sorted_rows, staged, write_inputs


@pytest.fixture(scope="module")
def built(spark):
    warehouse = Warehouse.scratch(spark)
    with warehouse.update() as update:
        build_star(
            update, frame(spark, [staged(1), staged(2, market="NORVALIA"), staged(3)])
        )
    return warehouse


def test_dashboard_refresh_joins_each_feed_once(spark, built, tmp_path, monkeypatch):
    mappings = [(1, 7, "Kel"), (1, 7, "Kel"), (1, 8, "Varn"), (2, 7, "Kel")]
    charges = [(1, Decimal(2)), (1, Decimal(2)), (1, Decimal(3)), (2, None)]
    feeds = Feeds.read(
        spark, write_inputs(tmp_path, line_supplier=mappings, line_freight=charges)
    )
    pages = {"logistics": publishing.DASHBOARD_PAGES["logistics"]}
    monkeypatch.setattr(publishing, "DASHBOARD_PAGES", pages)
    supplier_join_calls = fail_on_call(monkeypatch, suppliers, "supplied_lines", 2)
    freight_join_calls = fail_on_call(monkeypatch, logistics, "line_costs", 2)
    with built.update() as update:
        publishing.dashboard_refresh(update, feeds)

    def collect_report(report: str, *columns: str) -> list[tuple]:
        return collect_sorted_rows(update.read(f"dashboard_{report}"), *columns)

    assert len(supplier_join_calls) == len(freight_join_calls) == 1
    assert collect_report("supplier_performance", "supplier_id", "line_count") == [
        (7, 2),
        (8, 1),
    ]
    assert collect_report("shipping_costs", "billed_lines", "total_cost") == [(1, 5)]
    assert collect_report(
        "shipping_mode_efficiency", "line_count", "cost_per_line"
    ) == [(3, 5.0)]


def test_dimension_names_are_added_after_join(built):
    def join(lines_df):
        assert "market" not in lines_df.columns
        return lines_df.filter("order_item_id > 1")

    df = StoredStar(built.snapshot()).joined_lines(
        join, "order_item_id", "market", named=True
    )
    assert collect_sorted_rows(df) == [(2, "Norvalia"), (3, "Norvalia")]
