"""Test reports against hand-calculated results for a small set of synthetic order lines."""

from datetime import date, timedelta

import pytest

from orderstar import StagedStar, StoredStar, Warehouse, slice_star
from orderstar.plans.star_load import build_star
from orderstar.reports import (
    customers,
    inventory,
    logistics,
    orders,
    products,
    regions,
    sales,
    suppliers,
)
from tests.support import (
    assert_same_rows,
    frame,
    collect_rows,
    collect_sorted_rows,
    staged,
)

GEOGRAPHIES = {
    "a": ("Americas", "Central", "México", "Jalisco", "Zapopan"),
    "A": ("Americas", "Central", "MEXICO", "Jalisco", "zapopan"),
    "b": ("Europe", "West", "France", "Rhône", "Lyon"),
    "c": ("Asia", "East", "Japan", "Osaka", "Sakai"),
    "d": ("Europe", "West", "France", None, "Paris"),
}
# order, date, customer, names, product, geo, mode, days, scheduled, status, units, sales, profit
LINES = [
    (
        100,
        "1/5/2015 3:07",
        1,
        "Ana",
        "Ruiz",
        10,
        "a",
        "Ground",
        5,
        4,
        "Late",
        2,
        "100",
        "20",
    ),
    (
        100,
        "1/5/2015 3:07",
        1,
        "Ana",
        "Ruiz",
        11,
        "a",
        "Ground",
        5,
        4,
        "Late",
        1,
        "50",
        "-10",
    ),
    (
        101,
        "2/28/2015 23:59",
        2,
        "Bo",
        None,
        12,
        "b",
        "Air",
        1,
        2,
        "Early",
        3,
        "120",
        "30",
    ),
    (
        102,
        "4/1/2015 0:00",
        3,
        "Cy",
        "Dunn",
        13,
        "c",
        "Air",
        2,
        2,
        "On time",
        1,
        "0",
        "-5",
    ),
    (
        103,
        "10/10/2015 12:30",
        1,
        "Anna",
        "Ruiz",
        14,
        "A",
        "Ground",
        4,
        4,
        "On time",
        5,
        "50",
        "5",
    ),
    (
        104,
        "1/5/2016 9:00",
        2,
        "Bo",
        None,
        15,
        "b",
        "Air",
        3,
        2,
        "Late",
        4,
        "80",
        "12.5",
    ),
    (
        105,
        "1/6/2016 9:00",
        4,
        "Di",
        "Eng",
        10,
        "d",
        "Ground",
        4,
        4,
        "On time",
        1,
        "70",
        "7",
    ),
]


def line(
    row_id,
    order,
    day,
    customer,
    fname,
    lname,
    product,
    geo,
    mode,
    days,
    scheduled,
    *rest
):
    status, units, amount, profit = rest
    market, region, country, state, city = GEOGRAPHIES[geo]
    return staged(
        row_id,
        order_id=order,
        order_date=day,
        customer_id=customer,
        customer_fname=fname,
        customer_lname=lname,
        product_card_id=product,
        category_name="Tools" if product < 13 else "Toys",
        market=market,
        order_region=region,
        order_country=country,
        order_state=state,
        order_city=city,
        shipping_mode=mode,
        days_for_shipping_real=days,
        days_for_shipment_scheduled=scheduled,
        late_delivery_risk=int(days > scheduled),
        delivery_status=status,
        order_item_quantity=units,
        sales=amount,
        order_profit_per_order=profit,
    )


@pytest.fixture(scope="module", params=["staged", "stored"])
def star(request, spark):
    staging_df = frame(
        spark, [line(row_id, *values) for row_id, values in enumerate(LINES, 1)]
    )
    if request.param == "staged":
        return StagedStar(staging_df)
    with Warehouse.scratch(spark).update() as update:
        build_star(update, staging_df)
    return StoredStar(update)


def test_executive_kpis(star):
    assert_same_rows(
        collect_rows(sales.executive_kpis(star)), [(400, 52.5, 5, 20 / 6, 50)]
    )


def test_monthly_sales_and_running_total(star):
    assert collect_rows(sales.monthly_sales(star)) == [
        ("2015-01", 150, 10, 1),
        ("2015-02", 120, 30, 1),
        ("2015-04", 0, -5, 1),
        ("2015-10", 50, 5, 1),
        ("2016-01", 80, 12.5, 1),
    ]
    running_totals = collect_rows(sales.running_sales(star), "running_total_sales")
    assert running_totals == [(150,), (270,), (270,), (320,), (400,)]


def test_sales_growth_lags_by_row_and_is_null_after_zero_sales(star):
    growth = collect_rows(sales.sales_growth(star), "mom_growth_pct", "yoy_growth_pct")
    assert growth == [(mom_pct, None) for mom_pct in (None, -20, -100, None, 60)]


def test_late_deliveries_and_shipping_days_by_mode(star):
    assert collect_rows(logistics.late_deliveries(star)) == [
        ("Late", 3, 3, 100),
        ("On time", 2, 0, 0),
        ("Early", 1, 0, 0),
    ]
    days_by_mode = collect_rows(logistics.shipping_days_by_mode(star))
    assert_same_rows(days_by_mode, [("Ground", 14 / 3, 4, 2 / 3), ("Air", 2, 2, 0)])


def test_top_customers_ties_share_rank_without_exceeding_limit(star):
    rows = collect_rows(
        customers.top_customers(star), "customer_id", "customer_name", "sales_rank"
    )
    assert rows == [(1, "Ana Ruiz", 1), (2, None, 1), (3, "Cy Dunn", 3)]
    assert collect_rows(customers.top_customers(star, n=1), "customer_id") == [(1,)]


def test_cohort_month_offset_starts_at_first_order(star):
    assert collect_sorted_rows(customers.customer_cohorts(star)) == [
        ("2015-01", 0, 1, 150, 100),
        ("2015-01", 9, 1, 50, 100),
        ("2015-02", 0, 1, 120, 100),
        ("2015-02", 11, 1, 80, 100),
        ("2015-04", 0, 1, 0, 100),
    ]


def test_late_or_canceled_line_fails_fulfilment_for_entire_order(spark):
    overrides = [{}, {"late_delivery_risk": 1}, {"late_delivery_risk": None}]
    overrides.append({"delivery_status": "CANCELED"})
    rows = [
        staged(order, order_id=order, **override)
        for order, override in enumerate(overrides)
    ]
    rows += [
        staged(10 + order, order_id=order, order_date="2/1/2016 9:00")
        for order in range(4)
    ]
    fulfilment_df = orders.order_fulfilment(StagedStar(frame(spark, rows)))
    assert collect_rows(fulfilment_df) == [("2016-01", 4, 50, 75, 25)]


def test_discount_band_upper_bound_is_inclusive(spark):
    rates = [None, "0", "0.0001", "0.05", "0.0501"]
    rows = [
        staged(row_id, order_item_discount_rate=rate)
        for row_id, rate in enumerate(rates)
    ]
    impact_df = sales.discount_impact(StagedStar(frame(spark, rows)))
    bands = collect_rows(impact_df, "discount_up_to_pct", "line_count")
    assert bands == [(None, 1), (0, 1), (5, 2), (10, 1)]


def test_ranks_products_by_sales_and_velocity(star):
    ranking = collect_rows(
        products.top_products(star), "sales_row_num", "product_card_id"
    )
    assert ranking == list(enumerate([12, 10, 15, 11, 14, 13], 1))
    velocity = collect_rows(
        products.product_velocity(star), "product_card_id", "velocity_quartile"
    )
    assert velocity == [(14, 1), (15, 1), (12, 2), (10, 2), (11, 3), (13, 4)]


def test_profit_by_region_and_sales_by_category(star):
    assert collect_rows(regions.profit_by_region(star)) == [
        ("Europe", "West", 200, 42.5, 2, 21.25),
        ("Americas", "Central", 200, 15, 2, 7.5),
        ("Asia", "East", 0, -5, 1, None),
    ]
    assert collect_rows(products.sales_by_category(star)) == [
        ("Tools", "Home", 270, 40, 6),
        ("Toys", "Home", 130, 12.5, 10),
    ]


@pytest.mark.parametrize(
    "filters, kept",
    [
        ({}, [1, 2, 3, 4, 5, 6]),
        ({"first_day": date(2015, 2, 28), "last_day": date(2015, 4, 1)}, [3, 4]),
        ({"markets": ["EURÓPE", "asia", "Americas "]}, [3, 4, 6]),
        (
            {
                "categories": ["toys"],
                "shipping_modes": ["air"],
                "segments": ["HOUSEHOLD"],
            },
            [4, 6],
        ),
        ({"segments": []}, []),
    ],
)
def test_slice_star_filters_order_lines(star, filters, kept):
    assert collect_sorted_rows(slice_star(star, **filters).lines("order_item_id")) == [
        (n,) for n in kept
    ]


def test_reports_support_nested_slices(star):
    toys_by_air = slice_star(
        slice_star(star, categories=["Toys"]), shipping_modes=["Air"]
    )
    assert collect_rows(
        regions.profit_by_region(toys_by_air), "market", "total_sales"
    ) == [
        ("Europe", 80),
        ("Asia", 0),
    ]
    segments = collect_rows(products.product_velocity(toys_by_air), "velocity_segment")
    assert segments == [("Fast-moving",), ("Moderate",)]
    with pytest.raises(TypeError, match="list of names"):
        slice_star(star, markets="Asia")


def test_abc_class_thresholds_are_exact(spark):
    amounts = {1: "0.70", 2: "0.10", 3: "0.10", 4: "0.05", 5: "0.05", 6: "0", 7: "-9"}
    rows = [staged(n, product_card_id=n, sales=amount) for n, amount in amounts.items()]
    abc_df = products.product_abc_classes(StagedStar(frame(spark, rows)))
    assert collect_sorted_rows(abc_df, "product_card_id", "abc_class") == list(
        enumerate("AABBC", 1)
    )


def test_equal_cost_ratios_share_rank(spark):
    modes = ["Air", "Air", "Air", "Ground", "Courier", "Sea"]
    star = StagedStar(
        frame(spark, [staged(n, shipping_mode=mode) for n, mode in enumerate(modes)])
    )
    freight_df = spark.sql(
        "VALUES (0, 0.1), (1, 0.1), (2, 0.1), (3, 0.1), (3, 0.1), (4, 0.2)"
    )
    freight_df = freight_df.toDF("order_item_id", "shipping_cost")
    ranked_df = logistics.shipping_mode_efficiency(star, freight_df)
    ranks = dict(collect_rows(ranked_df, "shipping_mode", "cost_rank"))
    assert ranks == {"Air": 1, "Ground": 1, "Courier": 3, "Sea": None}


def test_canceled_statuses_are_configurable(spark, star):
    line_supplier_df = frame(spark, [(1, 5, "Acme"), (3, 5, "Acme")], "line_supplier")
    report_df = suppliers.supplier_performance(
        star, line_supplier_df, canceled_statuses=("late",)
    )
    assert collect_rows(report_df) == [(5, "Acme", 2, 50, 50, 3, 5)]


def test_stock_at_order_date_ignores_later_snapshots(spark):
    day = date(2016, 1, 5)
    rows = [staged(1, order_item_quantity=8), staged(2, product_card_id=2)]
    star = StagedStar(frame(spark, rows))
    snapshots = [(1, 1, date(2001, 1, 1), 3), (1, 2, day, 4), (1, 2, day, 9)]
    snapshots += [(product, 1, day + timedelta(1), 50) for product in (1, 2)]
    stock_df = inventory.stock_at_order_date(
        star, frame(spark, snapshots, "stock_snapshots")
    )
    assert collect_sorted_rows(stock_df) == [
        (1, 1, day, 7, True),
        (2, 2, day, None, None),
    ]
