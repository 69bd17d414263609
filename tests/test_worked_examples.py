"""Test queries on small synthetic datasets against manually calculated results."""

from datetime import date, datetime

import pytest

from orderstar.catalog import QUERIES
from tests.support import (
    HEADER,
    assert_same_rows,
    file_line,
    in_order,
    run_cases_concurrently,
    collect_sorted_rows,
    staged,
    write_inputs,
)

EXAMPLES = {}
LATER_LOAD_TIME = datetime(2017, 3, 1)
LOCATIONS = [(1, "North", "NORVALIA"), (2, "Nowhere", None)]


def example(query_name, staging_rows, expected_rows, where="true", columns=(), **feeds):
    """Register a test case with the rows expected after applying ``where`` and ``columns``."""
    EXAMPLES[query_name] = (
        {"staging_orders": staging_rows, **feeds},
        where,
        columns,
        expected_rows,
    )


def ordered(row_id: int, order_date: str, **overrides) -> dict:
    return staged(row_id, order_date=f"{order_date} 9:00", **overrides)


def jan(day: int) -> date:
    return date(2016, 1, day)


example(
    "check_unique",
    [
        *[staged(1), staged(1), staged(2, order_item_id=1, loaded_at=LATER_LOAD_TIME)],
        *[
            staged(3, order_state=""),
            staged(4, order_item_id=3, order_state=None),
            staged(5),
        ],
        *[staged(6, order_item_id=None), staged(7, order_item_id=None)],
    ],
    [(1, 3, 1), (3, 2, 2)],
)
example(
    "check_not_null",
    [
        staged(1, market=None),
        staged(1, market=None),
        staged(2, order_date="", order_id=None),
    ],
    [("market", 2, 3), ("order_id", 1, 3)],
    where="null_count > 0",
)
example(
    "check_foreign_keys",
    [
        staged(1, shipping_date="3/1/2018 0:00"),
        staged(2, order_city="Lund", order_state="Ost"),
        staged(
            3,
            loaded_at=LATER_LOAD_TIME,
            shipping_mode="GRÖUND",
            customer_id=None,
            order_date="never",
        ),
        *[staged(4, loaded_at=LATER_LOAD_TIME, shipping_mode="Ground ", customer_id=2)]
        * 2,
        staged(5, loaded_at=LATER_LOAD_TIME, order_city="Lund", product_card_id=2),
        staged(
            6,
            loaded_at=LATER_LOAD_TIME,
            order_city="New",
            market=None,
            order_date="12/31/2014 0:00",
        ),
    ],
    [
        *[(1, "ship_date", 1), (4, "customer", 4), (4, "shipping", 4)],
        *[(5, "product", 5), (5, "region", 5), (6, "order_date", 6)],
    ],
)
example(
    "check_column_domains",
    [],
    [
        (3, "late_delivery_risk", "a", "out_of_range"),
        (3, "payment_type", "a", "too_long"),
        (3, "sales", "a", "not_a_number"),
        (4, "*", "a", "bad_layout"),
    ],
    order_file_lines=[
        (1, "a", 1, HEADER),
        (2, "a", 2, file_line(payment_type="x" * 20, late_delivery_risk=127, sales="")),
        (
            3,
            "a",
            3,
            file_line(payment_type="x" * 21, late_delivery_risk=128, sales="1e3"),
        ),
        (4, "a", 4, file_line() + b",one more"),
    ],
)
example(
    "check_line_consistency",
    [
        staged(1, sales="10.01"),
        staged(2, sales="10.02", order_customer_id=2),
        staged(3, days_for_shipping_real=5, delivery_status=None),
        staged(
            4,
            late_delivery_risk=1,
            delivery_status="CANCELÉD",
            order_item_cardprod_id=2,
        ),
        staged(5, sales=None, days_for_shipping_real=None),
    ],
    [
        *[(2, "customer_copy"), (2, "sales"), (2, "total")],
        *[(3, "late_flag"), (3, "shipping_days"), (4, "product_copy")],
    ],
)
example(
    "check_feed_links",
    [staged(1), staged(2), staged(3, market=None)],
    [
        ("line_freight", 0, 0, 0, 0, 2),
        ("line_supplier", 5, 1, 2, 1, 1),
        ("stock_snapshots", 1, 0, 0, 1, 0),
    ],
    line_supplier=[(1, 5, "A"), (1, 6, "B"), (3, 5, "A"), (3, 5, "A"), (None, 5, "A")],
    stock_snapshots=[(1, None, None, None)],
)
example(
    "check_star_text_limits",
    [
        staged(1, payment_type="é" * 20, customer_zipcode=None),
        staged(2, payment_type="x" * 21, customer_zipcode="9" * 30),
        staged(3, order_item_id=1, payment_type="x" * 99),
    ],
    [
        ("dim_customer", "customer_zipcode", 20, 0, None, 0, 0),
        ("dim_date", "weekday_name", 10, 1155, 9, 0, 0),
        ("fact_orders", "payment_type", 20, 2, 21, 1, 1),
    ],
    where="column_name IN ('payment_type', 'customer_zipcode', 'weekday_name')",
)
example(
    "dimension_conflicts",
    [
        *[staged(1), staged(1), staged(2, product_price=None)],
        staged(3, order_item_id=None, customer_city="VARN"),
    ],
    [("customer", 1, "customer_city", 2, 2), ("product", 1, "product_price", 2, 1)],
)
example(
    "spelling_variants",
    [staged(1, market="Nórvalia"), staged(2), staged(2), staged(3, market="Norvalia ")],
    [("market", "Norvalia", "Nórvalia", 2), ("market", "Nórvalia", "Nórvalia", 1)],
)
example(
    "date_coverage",
    [
        *[ordered(1, "9/30/2015"), ordered(2, "1/31/2019"), ordered(3, "2/30/2016")],
        *[staged(4, order_date=""), staged(5, order_date=None)],
    ],
    [
        ("order_date", date(2015, 9, 30), date(2019, 1, 31), 2, 1, 2, 1),
        ("shipping_date", jan(9), jan(9), 5, 0, 0, 0),
    ],
)
example(
    "parse_date_keys",
    [
        ordered(1, "02/29/2040"),
        ordered(1, "02/29/2040"),
        staged(2, shipping_date="1/9/16 3:07"),
    ],
    [(1, 20400229, 20160109), (2, 20160105, None)],
)
example(
    "rejected_lines",
    [
        staged(1, order_id=None, shipping_mode=None),
        staged(2, shipping_mode=None, market=None),
        staged(3, order_city=None, order_date=None),
        ordered(4, "1/1/2030", shipping_date=""),
        ordered(5, "1/1/2030"),
        staged(6, order_item_id=5, order_state=""),
        *[staged(7, order_item_id=5)] * 2,
    ],
    [
        *[(1, 1, "missing_id"), (2, 2, "missing_mode"), (3, 3, "missing_geography")],
        *[(4, 4, "bad_date"), (5, 5, "outside_calendar"), (7, 5, "repeated_id")],
    ],
)
example(
    "load_audit",
    [
        staged(5),
        staged(5),
        staged(1, order_item_id=5, loaded_at=LATER_LOAD_TIME, sales=3, customer_id=2),
    ],
    [
        *[(2016, "dim_customer", 1, 1, None), (2017, "dim_customer", 2, 1, None)],
        *[(2016, "fact_orders", 1, 1, 10), (2017, "fact_orders", 1, 0, 3)],
        *[(2016, "quarantine", 0, 0, None), (2017, "quarantine", 1, 1, 10)],
        *[(2016, "staging", 2, 2, 20), (2017, "staging", 3, 1, 23)],
    ],
    where="table_name NOT RLIKE 'dim_[^c]'",
)
example(
    "product_history",
    [
        ordered(1, "1/1/2016"),
        ordered(2, "1/2/2016", product_name="CRÁTE"),
        staged(3, order_date="1/3/2016 10:00", product_price="12.00"),
        ordered(4, "1/3/2016", product_price="11.00"),
        ordered(5, "1/4/2016", product_price=None),
        *[
            ordered(6, "1/8/2016", product_price="13.00"),
            ordered(7, "1/8/2016", market=None),
        ],
    ],
    [
        (1, 10, jan(1), jan(3), False),
        (2, 12, jan(3), jan(8), False),
        (3, 10, jan(8), None, True),
    ],
    columns=("version_no", "product_price", "valid_from", "valid_to", "is_current"),
)

# Fifteen months from January 2015 with sales of 10, 20 and so on, but none in March 2015.
ROWS_WITH_MONTH_GAP = [
    ordered(n, f"{n % 12 + 1}/1/{2015 + n // 12}", sales=10 * n + 10)
    for n in range(15)
    if n != 2
]
example(
    "sales_growth",
    ROWS_WITH_MONTH_GAP,
    [
        ("2015-04", 40, 20, None, 100.0, None),
        ("2016-01", 130, 120, None, 100 / 12, None),
        ("2016-02", 140, 130, 10, 100 / 13, 1300.0),
        ("2016-03", 150, 140, 20, 100 / 14, 650.0),
    ],
    where="year_month IN ('2015-03', '2015-04') OR year_month > '2016'",
)
example(
    "calendar_growth",
    [*ROWS_WITH_MONTH_GAP, ordered(20, "2/1/2016", product_card_id=2, sales=None)],
    [
        (None, "2015-03", 0, 20, None, -100.0, None),
        (None, "2015-04", 40, 0, None, None, None),
        (None, "2016-02", 140, 130, 20, 100 / 13, 600.0),
        (None, "2016-03", 150, 140, 0, 100 / 14, None),
        *[
            (2, "2016-02", 0, None, None, None, None),
            (2, "2016-03", 0, 0, None, None, None),
        ],
    ],
    where="NOT product_card_id <=> 1 AND year_month RLIKE '2015-0[34]|2016-0[23]'",
)
example(
    "daily_sales_to_date",
    [
        *[ordered(1, "2/28/2015", sales=1), ordered(2, "3/1/2015", sales=2)],
        *[ordered(3, "2/2/2016", sales=4), ordered(4, "2/29/2016", sales=8)],
    ],
    [
        ("Norvalia", date(2015, 3, 1), 2, 2, 3, 3, None),
        ("Norvalia", date(2016, 2, 28), 0, 4, 4, 4, 1),
        ("Norvalia", date(2016, 2, 29), 8, 12, 12, 12, 1),
        ("Norvalia", date(2016, 3, 1), 0, 0, 12, 8, 2),
        ("Norvalia", date(2017, 3, 1), 0, 0, 0, 0, 0),
    ],
    where="string(full_date) RLIKE '03-01|2016-02-2[89]'",
)
example(
    "profit_margin_trend",
    [staged(1), staged(2, sales=None), ordered(3, "2/1/2016", sales=0)],
    [("2016-01", 10, 4, 40.0), ("2016-02", 0, 2, None)],
)
example(
    "slicer_cube",
    [staged(1), staged(2, shipping_mode="Air"), ordered(3, "1/1/2015", order_id=2)],
    [
        *[(None, None, 3, 2, 1), (None, "Air", 1, 1, 1), (None, "Ground", 2, 2, 1)],
        *[(2015, None, 1, 1, 1), (2015, "Ground", 1, 1, 1)],
        *[(2016, None, 2, 1, 1), (2016, "Air", 1, 1, 1), (2016, "Ground", 1, 1, 1)],
    ],
    where="market IS NULL",
    columns=(
        "order_year",
        "shipping_mode",
        "line_count",
        "order_count",
        "customer_count",
    ),
)
example(
    "geo_drilldown",
    [
        staged(1),
        staged(2, order_city="Lund", sales=30),
        staged(3, market="Oravesk", sales=60),
    ],
    [
        *[
            (0, None, None, 1, None),
            (1, "Norvalia", None, 1, 40.0),
            (1, "Oravesk", None, 1, 60.0),
        ],
        *[(5, "Norvalia", "Lund", 1, 75.0), (5, "Norvalia", "Varn", 1, 25.0)],
        (5, "Oravesk", "Varn", 1, 100.0),
    ],
    where="geo_level IN (0, 1, 5)",
    columns=("geo_level", "market", "order_city", "order_count", "parent_share_pct"),
)
example(
    "top_products_by_region",
    [
        *(staged(n, product_card_id=n) for n in range(1, 26)),
        staged(26, order_region="Hills"),
    ],
    [("Coast", 1, 1, 4.0), ("Coast", 20, 20, 4.0), ("Hills", 1, 1, 100.0)],
    where="sales_row_num NOT BETWEEN 2 AND 19",
    columns=("order_region", "product_card_id", "sales_row_num", "region_share_pct"),
)
example(
    "product_performance",
    [
        staged(1),
        staged(2, sales=30, product_name="Box"),
        staged(3, product_card_id=2, sales=0),
    ],
    [
        (1, "Crate", "Storage", 40, 4, 2, 1, 10.0),
        (2, "Crate", "Storage", 0, 2, 1, 1, None),
    ],
)
example(
    "customer_rfm_scores",
    [
        *(
            ordered(n, f"1/{n}/2016", customer_id=n, order_id=n, sales=60 - n)
            for n in range(1, 6)
        ),
        ordered(6, "1/1/2016", customer_id=4, order_id=6, sales=None),
    ],
    [(1, "411"), (2, "321"), (3, "232"), (4, "113"), (5, "144")],
    columns=("customer_id", "rfm_code"),
)
example(
    "sales_by_segment",
    [
        staged(1),
        staged(2, customer_segment="Business"),
        staged(3, customer_id=2, sales=5),
    ],
    [("Household", 25)],
    columns=("customer_segment", "total_sales"),
)
example(
    "order_status_breakdown",
    [
        staged(1),
        staged(2, order_status="FULFILLED"),
        staged(3, order_status=None, sales=None),
    ],
    [(None, 1, 1, None), ("Fulfilled", 1, 2, 20)],
)
example(
    "order_details",
    [
        staged(
            1,
            order_id=None,
            order_city="VÄRN",
            customer_fname="Anna",
            product_name="Box",
        ),
        *[
            staged(2),
            staged(3, customer_id=2, customer_lname=None, shipping_mode="ground"),
        ],
    ],
    [
        (2, jan(9), "Anna Ruiz", "Box", "VÄRN", "Ground"),
        (3, jan(9), None, "Box", "VÄRN", "Ground"),
    ],
    columns="order_item_id ship_day customer_name product_name order_city shipping_mode".split(),
)
example(
    "delivery_days",
    [staged(1, days_for_shipping_real=9), staged(2, days_for_shipping_real=None)],
    [(1, 9), (2, None)],
    columns=("order_item_id", "delivery_days"),
)
example(
    "delivery_time_trend",
    [
        staged(1),
        ordered(2, "12/30/2015", days_for_shipping_real=10, late_delivery_risk=1),
    ],
    [
        *[
            ("order", "2015-12", 1, 10.0, 4.0, 100.0),
            ("order", "2016-01", 1, 4.0, 4.0, 0.0),
        ],
        ("ship", "2016-01", 2, 7.0, 4.0, 50.0),
    ],
)
example(
    "unshipped_backlog",
    [
        staged(1, days_for_shipment_scheduled=2, order_item_quantity=3),
        ordered(
            2, "1/8/2016", days_for_shipment_scheduled=None, order_item_quantity=None
        ),
        *[ordered(3, "1/9/2016"), ordered(4, "1/20/2016")],
    ],
    [(jan(5), 1, 3, 0), (jan(6), 1, 3, 0), (jan(7), 1, 3, 1), (jan(8), 2, 3, 1)],
    where="open_lines != 0 OR open_units != 0 OR overdue_lines != 0",
    columns=("full_date", "open_lines", "open_units", "overdue_lines"),
)
example(
    "shipping_costs",
    [staged(1), staged(2), staged(3), staged(4, shipping_mode="Air")],
    [("Ground", 2, 5, 20, 2.5, 25.0)],
    line_freight=[(1, 4), (1, 4), (1, -1), (2, 2), (3, None), (9, 7)],
)
example(
    "supplier_lead_times",
    [
        staged(n, days_for_shipping_real=days)
        for n, days in enumerate([1, 1, 1, 5, None], 1)
    ],
    [(5, 2016, 4, 1, 5, 5, 2.0), (6, 2016, 1, 5, 5, 5, None)],
    line_supplier=[*((n, 5, "A") for n in (1, 2, 3, 4, 4, 5)), (4, 6, "B")],
)
example(
    "supplier_ratings",
    [staged(1), staged(2, late_delivery_risk=1), staged(3, delivery_status="canceled")],
    [(5, "Alder", 2, 75.0, 1), (6, None, 2, 75.0, 1), (7, "Cole", 1, 50.0, 3)],
    line_supplier=[
        (1, 5, "alder"),
        (2, 5, "Alder"),
        (1, 6, None),
        (3, 6, None),
        (3, 7, "Cole"),
    ],
)
example(
    "stockout_spells",
    [],
    [(1, 1, jan(2), 2, jan(9), 7), (1, 1, jan(20), 1, None, None)],
    stock_snapshots=[
        (1, 1, jan(day), units)
        for day, units in [(1, 4), (2, 3), (2, 0), (4, None), (5, -2), (9, 1), (20, 0)]
    ],
)
example(
    "low_stock_products",
    [
        staged(1, order_item_quantity=2),
        staged(2, product_card_id=2, order_item_quantity=9),
    ],
    [(1, 20, "low", 2, "Moderate"), (3, 0, "out of stock", None, None)],
    stock_snapshots=[
        (1, 1, jan(1), 15),
        (1, 2, jan(1), 5),
        (2, 1, jan(1), 21),
        (3, 1, jan(1), -1),
    ],
)
example(
    "inventory_distribution",
    [staged(1), staged(2, product_card_id=2, category_name="STORAGE")],
    [(1, "Storage", "North", 6, 2, 1, 75.0), (9, None, None, 2, 1, 0, 25.0)],
    stock_snapshots=[
        (1, 1, jan(1), 50),
        (1, 1, jan(2), 6),
        (2, 1, jan(1), 0),
        (3, 9, jan(1), 2),
    ],
    stock_locations=LOCATIONS,
)
example(
    "market_stock_cover",
    [ordered(1, "11/2/2017"), ordered(2, "11/3/2017"), ordered(3, "1/31/2018")],
    [(1, "Norvalia", 2, 5, 225.0)],
    stock_snapshots=[(1, 1, jan(1), 5), (1, 2, jan(1), 70), (1, 9, jan(1), 80)],
    stock_locations=LOCATIONS,
)
example(
    "inventory_turnover",
    [staged(1), ordered(2, "1/22/2016", order_item_quantity=6), ordered(3, "2/3/2016")],
    [
        (1, "2016-01", 10, 3.0, 0, 50.0, 6, 2.0),
        (1, "2016-02", 29, 0.0, 0, 0.0, 1, None),
    ],
    where="year_month < '2016-03'",
    stock_snapshots=[
        *[(1, 1, jan(22), 4), (1, 1, jan(27), 0)],
        *[(1, 2, jan(26), 10), (1, 2, jan(27), 0)],
    ],
)
example(
    "reorder_points",
    [
        staged(1, order_item_quantity=4),
        ordered(2, "1/6/2016", order_item_quantity=-1, days_for_shipping_real=-3),
    ],
    [(1, 2.0, 2.0, 4.0, 6.6, 14.6, 7)],
    stock_snapshots=[(1, 1, jan(1), 7)],
)
example(
    "product_demand_smoothing",
    [staged(1, order_item_quantity=8), ordered(2, "3/1/2016", order_item_quantity=5)],
    [(1, 3, 4.0, -0.75, 3.25)],
)


@pytest.fixture(scope="module")
def answers(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("examples")

    def run_query(name):
        tables, where, columns, _ = EXAMPLES[name]
        result_df = QUERIES[name](spark, write_inputs(base_dir / name, **tables))
        return collect_sorted_rows(result_df.filter(where), *columns)

    return run_cases_concurrently(request, run_query)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(answers, name):
    assert_same_rows(answers[name].result(), in_order(EXAMPLES[name][-1]))
