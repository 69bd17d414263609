"""Minimize the cost of meeting a quarter's demand from stock and actual supplier offers.

Each product is an independent transportation problem. The sources are the stock at each location
(free to use, and using it avoids holding costs), each offer up to its maximum quantity, and a dummy
source for unmet demand. The sinks are the markets. Goods ship along the cheapest route to any
location in the destination market. Spark computes source costs and partitions the data by product,
and each product's problem is solved exactly.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from orderstar.forecasting.replenishment import PRODUCT
from orderstar.operators.joins import lookup_join
from orderstar.schema import BIGINT, MONEY_TOTAL, TEXT, build_schema
from orderstar.sources.scratch import materialize_as_parquet

# Pickle the solver by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PLANNED_MONTHS = 3
# Limits the size of the route table, which is serialized with every task.
MAX_LOCATIONS = 1_000
# Fallback holding and shortage costs in cents, used when no product has a rate.
DEFAULT_RATES = {"holding": 100, "shortage": 10_000}
FLOWS = build_schema(
    PRODUCT,
    "market",
    *["from_location_id", "to_location_id", "offer_id", "supplier_id"],
    action=TEXT,
    units=BIGINT,
    cents=BIGINT,
)

# Maps (origin location, market) to (freight per unit in cents, destination location).
Routes = dict[tuple[int, str], tuple[int, int]]


def purchase_plan(
    demand: DataFrame,
    stock: DataFrame,
    offers: DataFrame,
    costs: DataFrame,
    routes: Routes,
) -> DataFrame:
    """Return the planned ``units`` and ``cost`` for each product, action and route.

    The actions use_stock, transfer, purchase and shortage sum to each market's ``demand``;
    use_stock, transfer and hold sum to each location's ``on_hand``. A valid offer needs a supplier
    and a positive price and quantity. If a product has several cost rates, the highest is used.
    Missing rates are imputed with the mean of the other products and flagged as ``costs_assumed``.
    """
    demand = materialize_as_parquet(demand)
    stock = materialize_as_parquet(stock.where("on_hand > 0"))
    rates = materialize_as_parquet(
        _get_unit_costs(demand.select(PRODUCT).union(stock.select(PRODUCT)), costs)
    )
    stock_sources = lookup_join(stock, rates, [PRODUCT]).selectExpr(
        PRODUCT, "location_id", "bigint(on_hand) AS units", "0L AS price", "holding"
    )
    sources = stock_sources.unionByName(
        _prune_offers(offers, demand), allowMissingColumns=True
    )

    def solve_group(group_sources: pa.Table, group_demand: pa.Table) -> pa.Table:
        group_sources = group_sources.sort_by(
            [("location_id", "ascending"), ("offer_id", "ascending")]
        )
        markets = group_demand.sort_by("market").to_pylist()
        rows = _plan_product(group_sources.to_pylist(), markets, routes)
        return pa.Table.from_pylist(rows, to_arrow_schema(FLOWS))

    # Both inputs share lineage, so re-alias their columns to avoid ambiguity in the cogroup.
    cogroup_inputs = sources, lookup_join(demand, rates, [PRODUCT])
    sources, sinks = (df.toDF(*df.columns).groupBy(PRODUCT) for df in cogroup_inputs)
    flows = sources.cogroup(sinks).applyInArrow(solve_group, FLOWS)
    cost = (F.col("cents").cast(MONEY_TOTAL) * F.col("units") / 100).cast(MONEY_TOTAL)
    return flows.join(rates, PRODUCT).select(
        *FLOWS.names[:-1], cost.alias("cost"), "costs_assumed"
    )


def find_cheapest_routes(locations: DataFrame, lanes: DataFrame) -> Routes:
    """Find the cheapest route from each location to each reachable market (Floyd-Warshall).

    If a lane has several rates, the lowest is used. Negative rates and lanes with an endpoint
    missing from ``locations`` are ignored.
    """
    sorted_locations = locations.select("location_id", "market").orderBy("location_id")
    market_by_location = dict(sorted_locations.take(MAX_LOCATIONS + 1))
    if len(market_by_location) > MAX_LOCATIONS:
        raise ValueError(f"routes can be planned for at most {MAX_LOCATIONS} locations")
    node_index = {location: i for i, location in enumerate(market_by_location)}
    endpoints = [F.col("from_location_id"), F.col("to_location_id")]
    valid_lanes = lanes.where(
        endpoints[0].isin(*node_index)
        & endpoints[1].isin(*node_index)
        & (F.col("unit_cost") >= 0)
    )

    freight = np.full((len(node_index), len(node_index)), np.inf)
    for origin, dest, cents in (
        valid_lanes.groupBy(*endpoints).agg(_to_cents(F.min("unit_cost"))).collect()
    ):
        freight[node_index[origin], node_index[dest]] = cents
    np.fill_diagonal(freight, 0)
    for via in node_index.values():
        freight = np.minimum(freight, freight[:, [via]] + freight[via])

    routes = {
        (origin, market): (0, origin) for origin, market in market_by_location.items()
    }
    for origin in node_index:
        for dest, market in market_by_location.items():
            cents = freight[node_index[origin], node_index[dest]]
            if cents < routes.get((origin, market), [np.inf])[0]:
                routes[origin, market] = int(cents), dest
    return routes


def solve_min_cost_flow(
    costs: np.ndarray, supplies: list[int], demands: list[int]
) -> np.ndarray:
    """Return the source-to-sink flow matrix that meets all demands at minimum cost.

    Uses successive shortest paths. Each augmenting path starts at a source with remaining supply
    and may follow reverse residual edges to reroute existing flow to another sink.
    """
    flows = np.zeros(costs.shape, np.int64)
    excess = np.array(supplies)
    deficit = np.array(demands)
    while deficit.any():
        source_dist = np.where(excess > 0, 0, np.inf)
        sink_dist = np.full(len(deficit), np.inf)
        prev_source = np.zeros(len(deficit), int)
        prev_sink = np.full(len(excess), -1)
        for _ in deficit:
            forward_dist = source_dist[:, None] + costs
            prev_source = np.where(
                forward_dist.min(axis=0) < sink_dist,
                forward_dist.argmin(axis=0),
                prev_source,
            )
            sink_dist = forward_dist.min(axis=0)
            reverse_dist = np.where(flows > 0, sink_dist - costs, np.inf)
            prev_sink = np.where(
                reverse_dist.min(axis=1) < source_dist,
                reverse_dist.argmin(axis=1),
                prev_sink,
            )
            source_dist = np.minimum(source_dist, reverse_dist.min(axis=1))

        sink = target_sink = np.where(deficit > 0, sink_dist, np.inf).argmin()
        flow_delta = np.zeros_like(flows)
        while sink >= 0:
            source = prev_source[sink]
            flow_delta[source, sink] += 1
            if (sink := prev_sink[source]) >= 0:
                flow_delta[source, sink] -= 1
        units = min(deficit[target_sink], excess[source], *flows[flow_delta < 0])
        flows += units * flow_delta
        excess[source] -= units
        deficit[target_sink] -= units
    return flows


def _plan_product(sources: list[dict], sinks: list[dict], routes: Routes) -> list[dict]:
    def get_route(source: dict, sink: dict) -> tuple:
        return routes.get((source["location_id"], sink["market"]), (np.inf, None))

    costs = [
        [s["price"] - s["holding"] + get_route(s, sink)[0] for sink in sinks]
        for s in sources
    ]
    costs.append([sink["shortage"] for sink in sinks])
    demands = [sink["demand"] for sink in sinks]
    supplies = [*(source["units"] for source in sources), sum(demands)]
    *flows, shortages = solve_min_cost_flow(
        np.array(costs, float), supplies, demands
    ).tolist()

    rows = [
        sink | {"action": "shortage", "units": units, "cents": sink["shortage"]}
        for sink, units in zip(sinks, shortages)
    ]
    for source, allocations in zip(sources, flows):
        base_row = source | {"from_location_id": source["location_id"]}
        is_stock = source["offer_id"] is None
        for sink, units in zip(sinks, allocations):
            freight, dest = get_route(source, sink)
            stock_action = "use_stock" if dest == source["location_id"] else "transfer"
            action_fields = {
                "action": stock_action if is_stock else "purchase",
                "market": sink["market"],
            }
            cents = source["price"] + freight
            rows.append(
                base_row
                | action_fields
                | {"to_location_id": dest, "units": units, "cents": cents}
            )
        if is_stock:
            remaining_units = source["units"] - sum(allocations)
            rows.append(
                base_row
                | {
                    "action": "hold",
                    "units": remaining_units,
                    "cents": source["holding"],
                }
            )
    return [row for row in rows if row["units"]]


def _prune_offers(offers: DataFrame, demand: DataFrame) -> DataFrame:
    """Keep each valid offer unless cheaper offers at its location already cover total demand."""
    valid_offers = offers.dropna().where("unit_price > 0 AND max_units > 0")
    total_demand = demand.groupBy(PRODUCT).agg(F.sum("demand").alias("wanted"))
    price_window = Window.partitionBy(PRODUCT, "location_id").orderBy(
        "unit_price", "offer_id"
    )
    return (
        lookup_join(valid_offers, total_demand, [PRODUCT], "inner")
        .withColumn(
            "cheaper", F.sum("max_units").over(price_window) - F.col("max_units")
        )
        .where("cheaper < wanted")
        .select(
            *[PRODUCT, "location_id", "offer_id", "supplier_id"],
            F.col("max_units").cast(BIGINT).alias("units"),
            _to_cents(F.col("unit_price")).alias("price"),
            F.lit(0).cast(BIGINT).alias("holding"),
        )
    )


def _get_unit_costs(products: DataFrame, costs: DataFrame) -> DataFrame:
    """Return each product's ``holding`` and ``shortage`` cost per unit, in cents."""
    max_cost_exprs = [
        _to_cents(F.expr(f"max({name}_cost) FILTER (WHERE {name}_cost >= 0)")).alias(
            name
        )
        for name in DEFAULT_RATES
    ]
    product_costs = costs.dropna(subset=PRODUCT).groupBy(PRODUCT).agg(*max_cost_exprs)
    means = product_costs.agg(
        *[F.round(F.avg(name)).cast(BIGINT) for name in DEFAULT_RATES]
    ).first()
    fallbacks = {
        name: mean for name, mean in zip(DEFAULT_RATES, means) if mean is not None
    }
    return (
        products.distinct()
        .join(product_costs, PRODUCT, "left")
        .withColumn("costs_assumed", F.expr("holding IS NULL OR shortage IS NULL"))
        .fillna(DEFAULT_RATES | fallbacks)
    )


def _to_cents(amount: Column) -> Column:
    return (amount * 100).cast(BIGINT)
