"""Tests that the replenishment plan accounts for all demand and stock at minimum cost."""

import random
from collections import Counter
from datetime import date
from functools import cache

import pytest

from orderstar import StagedStar
from orderstar.catalog import QUERIES
from orderstar.forecasting.replenishment import (
    ReplenishmentPolicy,
    forecast_market_demand,
    plan_replenishment,
    select_preferred_suppliers,
)
from tests.odd_inputs import generate_edge_case_tables
from tests.support import (
    frame,
    collect_rows,
    collect_sorted_rows,
    fetch_sql_rows,
    staged,
    write_inputs,
)

MARKET_BY_LOCATION = {1: "north", 2: "north", 3: "south", 4: "east", 5: None}
FREIGHT = {"north": 1.0, "south": 4.0, "east": 2.5, "island": 6.5}
MEAN_FREIGHT = sum(FREIGHT.values()) / len(FREIGHT)
POLICY = ReplenishmentPolicy(holding_rate=0.1, shortage_rate=0.8)


def assert_balanced(plan, demand: dict, stock: dict):
    planned_demand = Counter()
    allocated_stock = Counter()
    for row in plan:
        assert row.units > 0 and row.cost >= 0
        assert (row.supplier_id is not None) == (row.action == "purchase")
        if row.action != "hold":
            planned_demand[row.product_card_id, row.market] += row.units
        if row.action in ("use_stock", "transfer", "hold"):
            allocated_stock[row.product_card_id, row.from_location_id] += row.units
    assert planned_demand == Counter(demand)
    assert allocated_stock == Counter(stock)


def brute_force_min_cost(demand: dict, stock: dict, price: float, has_supplier: bool):
    """Return one product's minimum cost by trying every option for each unit of unmet demand."""
    surplus, unmet_demand = dict(stock), []
    for market, units in demand.items():
        for location in sorted(surplus):
            used = (
                min(units, surplus[location])
                if MARKET_BY_LOCATION[location] == market
                else 0
            )
            surplus[location] -= used
            units -= used
        unmet_demand += [market] * units
    rates = [
        FREIGHT.get(MARKET_BY_LOCATION[location], MEAN_FREIGHT) for location in surplus
    ]

    @cache
    def min_cost(unit_index: int, remaining: tuple[int, ...]) -> float:
        if unit_index == len(unmet_demand):
            return sum(remaining) * price * POLICY.holding_rate
        market = unmet_demand[unit_index]
        options = [price * POLICY.shortage_rate + min_cost(unit_index + 1, remaining)]
        if has_supplier:
            options.append(FREIGHT[market] + min_cost(unit_index + 1, remaining))
        for index, units in enumerate(remaining):
            if units and market in MARKET_BY_LOCATION.values():
                next_remaining = (
                    *remaining[:index],
                    units - 1,
                    *remaining[index + 1 :],
                )
                options.append(
                    (rates[index] + FREIGHT[market]) / 2
                    + min_cost(unit_index + 1, next_remaining)
                )
        return min(options)

    return min_cost(0, tuple(surplus.values()))


def test_plan_cost_matches_brute_force_optimum(spark):
    rng = random.Random(7)
    product_ids = range(150)
    products = [
        (n, rng.choice([0.0, 2.0, 5.0, 30.0]), rng.choice([None, 9]))
        for n in product_ids
    ]
    demand = {
        (n, m): rng.randint(1, 4)
        for n in product_ids
        for m in FREIGHT
        if rng.random() < 0.6
    }
    stock_keys = [(n, location) for n in product_ids for location in MARKET_BY_LOCATION]
    stock = {key: rng.randint(0, 5) for key in stock_keys if rng.random() < 0.5}
    plan = plan_replenishment(
        spark.createDataFrame(
            [(*key, units) for key, units in demand.items()],
            "product_card_id long, market string, demand long",
        ),
        spark.createDataFrame(
            [(*key, MARKET_BY_LOCATION[key[1]], units) for key, units in stock.items()],
            "product_card_id long, location_id long, market string, on_hand int",
        ),
        spark.createDataFrame(
            MARKET_BY_LOCATION.items(), "location_id long, market string"
        ),
        spark.createDataFrame(
            products, "product_card_id long, product_price double, supplier_id long"
        ),
        spark.createDataFrame(FREIGHT.items(), "market string, freight double"),
        POLICY,
    ).collect()

    assert {row.action for row in plan} == {
        "use_stock",
        "transfer",
        "purchase",
        "shortage",
        "hold",
    }
    assert_balanced(plan, demand, stock)
    for product_id, price, supplier_id in products:
        min_cost = brute_force_min_cost(
            {market: units for (n, market), units in demand.items() if n == product_id},
            {
                location: units
                for (n, location), units in stock.items()
                if n == product_id
            },
            price,
            supplier_id is not None,
        )
        planned_cost = sum(
            row.cost for row in plan if row.product_card_id == product_id
        )
        assert planned_cost == pytest.approx(min_cost)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_inventory_optimization_balances_demand_and_stock(
    spark, data_dir, tmp_path, tables
):
    input_dir = str(data_dir / "sf0.01")
    if tables != "sample":
        input_dir = write_inputs(
            tmp_path, **(generate_edge_case_tables(seed=8) if tables == "odd" else {})
        )
    star = StagedStar.read(spark, input_dir)
    demand = collect_rows(star.spelled(forecast_market_demand(star), "market"))
    stock_sql = "SELECT product_card_id, location_id, on_hand FROM current_stock"
    assert_balanced(
        QUERIES["inventory_optimization"](spark, input_dir).collect(),
        {row[:2]: row[2] for row in demand},
        {row[:2]: row[2] for row in fetch_sql_rows(input_dir, stock_sql)},
    )


def test_imputes_missing_price_with_mean_and_holds_stock_at_unknown_location(
    spark, tmp_path
):
    rows = [
        staged(1, product_price="30.00"),
        staged(2, product_card_id=2, product_price=None),
    ]
    input_dir = write_inputs(
        tmp_path,
        staging_orders=rows,
        stock_snapshots=[(2, 99, date(2016, 1, 1), 5)],
        stock_locations=[(1, "Main", "Norvalia")],
    )
    plan_df = QUERIES["inventory_optimization"](spark, input_dir)
    assert collect_sorted_rows(
        plan_df, "product_card_id", "action", "units", "cost", "price_assumed"
    ) == [
        (1, "shortage", 1, 30, False),
        (2, "hold", 5, 3, True),
        (2, "shortage", 1, 30, True),
    ]


def test_supplier_selection_prefers_known_lead_time_and_flags_unknown(spark):
    null_lead_time = {"days_for_shipping_real": None}
    rows = [
        staged(1, **null_lead_time),
        staged(2, late_delivery_risk=1),
        staged(3, product_card_id=2, **null_lead_time),
    ]
    suppliers_df = frame(
        spark, [(1, 5, "A"), (2, 6, "B"), (3, 5, "A")], "line_supplier"
    )
    preferred_df = select_preferred_suppliers(
        StagedStar(frame(spark, rows)), suppliers_df, max_lead_days=30
    )
    assert collect_sorted_rows(preferred_df) == [(1, 6, False), (2, 5, True)]
