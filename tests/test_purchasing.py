"""Tests that the purchase plan accounts for all demand and stock at minimum cost."""

from collections import Counter
from datetime import date
from itertools import product

import numpy as np
import pytest

from orderstar import StagedStar
from orderstar.catalog import QUERIES
from orderstar.forecasting.purchasing import PLANNED_MONTHS, solve_min_cost_flow
from orderstar.forecasting.replenishment import forecast_market_demand
from tests.support import (
    collect_rows,
    collect_sorted_rows,
    fetch_sql_rows,
    staged,
    write_inputs,
)
from tests.test_replenishment import assert_balanced


def test_min_cost_flow_matches_brute_force_optimum():
    rng = np.random.default_rng(3)
    for _ in range(300):
        costs = rng.choice([-3, -1, 0, 1, 2, 5, 8, np.inf], (4, 3))
        costs[-1] = 6
        supplies, demands = [*rng.integers(0, 3, 3), 9], rng.integers(0, 3, 3)
        sinks = np.repeat(range(3), demands)
        min_cost = min(
            costs[list(sources), sinks].sum()
            for sources in product(range(4), repeat=len(sinks))
            if all(sources.count(source) <= supplies[source] for source in range(3))
        )
        flows = solve_min_cost_flow(costs, supplies, demands)
        assert (flows >= 0).all() and (flows.sum(axis=1) <= supplies).all()
        assert flows.sum(axis=0).tolist() == demands.tolist()
        assert costs[flows > 0] @ flows[flows > 0] == min_cost


def test_purchase_plan_matches_hand_calculated_example(spark, tmp_path):
    snapshot_date = date(2016, 1, 1)
    input_dir = write_inputs(
        tmp_path,
        staging_orders=[staged(1, order_item_quantity=4), staged(2, product_card_id=2)],
        stock_locations=[
            (1, "Home", "NORVALIA"),
            (2, "Between", None),
            (3, "Far", "Oravesk"),
        ],
        stock_snapshots=[
            (1, 1, snapshot_date, 2),
            (1, 3, snapshot_date, 3),
            (1, 99, snapshot_date, 5),
        ],
        transfer_rates=[
            (3, 1, 50),
            (3, 2, 2),
            (2, 1, 4),
            (2, 1, 1),
            (2, 1, -9),
            (99, 1, 0),
        ],
        supplier_offers=[(1, 1, 7, 2, 5, 4), (2, 1, 7, 1, 21, 9), (3, 1, 7, 1, 0, 9)],
        inventory_costs=[(1, 1, 20), (1, None, 10)],
    )
    assert collect_sorted_rows(QUERIES["purchase_plan"](spark, input_dir)) == [
        (1, None, 99, None, None, None, "hold", 5, 5, False),
        (1, "Norvalia", None, None, None, None, "shortage", 3, 60, False),
        (1, "Norvalia", 1, 1, None, None, "use_stock", 2, 0, False),
        (1, "Norvalia", 2, 1, 1, 7, "purchase", 4, 24, False),
        (1, "Norvalia", 3, 1, None, None, "transfer", 3, 9, False),
        (2, "Norvalia", None, None, None, None, "shortage", 3, 60, True),
    ]


@pytest.mark.parametrize("tables", ["sample", "empty"])
def test_plan_balances_demand_and_stock_within_offer_limits(
    spark, data_dir, tmp_path, tables
):
    input_dir = (
        str(data_dir / "sf0.01") if tables == "sample" else write_inputs(tmp_path)
    )
    star = StagedStar.read(spark, input_dir)
    demand = collect_rows(
        star.spelled(forecast_market_demand(star, PLANNED_MONTHS), "market")
    )
    stock = fetch_sql_rows(
        input_dir, "SELECT product_card_id, location_id, on_hand FROM current_stock"
    )
    plan = QUERIES["purchase_plan"](spark, input_dir).collect()
    assert_balanced(
        plan, *({row[:2]: row[2] for row in rows} for rows in (demand, stock))
    )

    units_by_offer = Counter()
    for row in plan:
        units_by_offer[row.offer_id] += row.units
    offer_limits = dict(
        fetch_sql_rows(input_dir, "SELECT offer_id, max_units FROM supplier_offers")
    )
    assert all(
        units <= offer_limits[offer]
        for offer, units in units_by_offer.items()
        if offer is not None
    )
