"""Plan next month's purchases and transfers to minimize holding, freight and shortage costs.

Each market's demand is first met from stock at its own locations, which leaves a surplus at some
locations and a shortfall in some markets. A unit of shortfall can be

- purchased at its market's freight rate, if the product has a supplier within the lead time limit;
- transferred from a surplus at the mean of both markets' freight rates, saving its holding cost; or
- left unmet, at the cost of a lost sale.

A transfer's cost separates into a source term and a sink term, so greedy matching is optimal: pair
the cheapest surplus with the shortfall that benefits most, while doing so lowers the total cost.
Each product therefore needs two sorted lists rather than a cost for every pair of locations.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.forecasting.demand import product_demand_smoothing
from orderstar.functions import measures as m
from orderstar.operators.dedup import first_per_key
from orderstar.operators.joins import lookup_join, with_size_estimate
from orderstar.operators.spellings import with_match_keys
from orderstar.reports.inventory import get_stock_with_market
from orderstar.reports.logistics import line_costs
from orderstar.reports.suppliers import supplied_lines
from orderstar.session import run_concurrently
from orderstar.sources.inputs import Feeds
from orderstar.sources.scratch import checkpoint, materialize_as_parquet
from orderstar.star.model import Star

PRODUCT = "product_card_id"
# Order line columns used to forecast demand, select suppliers and compute freight rates.
LINE_COLUMNS = (
    "order_item_id",
    PRODUCT,
    "market",
    "order_day",
    "order_item_quantity",
    "is_late_delivery",
    "delivery_status",
    "delivery_days",
)
# A product's per-market series is sparse, so it is smoothed more heavily than its total.
LEVEL_WEIGHT, TREND_WEIGHT = 0.2, 0.05


@dataclass(frozen=True)
class ReplenishmentPolicy:
    """Cost and lead time settings for replenishment planning.

    The monthly holding cost and the shortage cost of a unit are fractions of its list price.
    Missing prices are imputed with the mean known price, or ``default_price`` if none is known.
    """

    holding_rate: float = 0.02
    shortage_rate: float = 1.0
    max_lead_days: float = 30
    default_price: float = 100.0


def inventory_optimization(
    star: Star, feeds: Feeds, policy: ReplenishmentPolicy = ReplenishmentPolicy()
) -> DataFrame:
    """Run ``plan_replenishment`` with demand, suppliers and freight rates from the order history.

    ``lead_time_assumed`` flags purchases from a supplier whose lead time is unknown.
    """
    demand, suppliers, freight = run_concurrently(
        feeds.stock_snapshots.sparkSession,
        lambda: forecast_market_demand(star),
        lambda: materialize_as_parquet(
            select_preferred_suppliers(star, feeds.line_supplier, policy.max_lead_days)
        ),
        lambda: materialize_as_parquet(compute_freight_rates(star, feeds.line_freight)),
    )
    products = star.products("product_price").join(suppliers, PRODUCT, "left")
    stock = get_stock_with_market(feeds.stock_snapshots, feeds.stock_locations)
    locations = with_match_keys(feeds.stock_locations, ["market"])
    plan = plan_replenishment(demand, stock, locations, products, freight, policy)
    flagged_plan = plan.join(suppliers, [PRODUCT, "supplier_id"], "left").select(
        *plan.columns,
        F.coalesce("lead_time_assumed", F.lit(False)).alias("lead_time_assumed"),
    )
    return star.spelled_rows(flagged_plan, "market")


def forecast_market_demand(star: Star, months: int = 1) -> DataFrame:
    """Forecast ``demand`` per product and market: next month's units times ``months``, rounded."""
    smoothed = product_demand_smoothing(
        star, LEVEL_WEIGHT, TREND_WEIGHT, [PRODUCT, "market"]
    )
    demand = F.round(F.col("next_month_units") * months).cast("long").alias("demand")
    return smoothed.select(PRODUCT, "market", demand).filter("demand > 0")


def select_preferred_suppliers(
    star: Star, line_supplier: DataFrame, max_lead_days: float
) -> DataFrame:
    """Select each product's most reliable supplier with a mean lead time within ``max_lead_days``.

    Reliability is the on-time delivery rate, with Laplace smoothing so that a single on-time
    delivery doesn't outrank a long track record. A supplier with no known lead time is assumed to
    take ``max_lead_days``, and is selected only if no supplier is known to meet the limit.
    """
    lines = supplied_lines(
        star,
        line_supplier,
        PRODUCT,
        "is_late_delivery",
        "delivery_status",
        "delivery_days",
    )
    is_on_time = (F.col("is_late_delivery") == 0) & ~m.is_canceled()
    supplier_stats = lines.groupBy(PRODUCT, "supplier_id").agg(
        ((F.count_if(is_on_time) + 1) / (F.count("*") + 2)).alias("reliability"),
        F.coalesce(F.avg("delivery_days"), F.lit(max_lead_days)).alias("lead_days"),
        (F.count("delivery_days") == 0).alias("lead_time_assumed"),
    )
    eligible = supplier_stats.filter(F.col("lead_days") <= max_lead_days).drop(
        "lead_days"
    )
    sort_key = F.struct("lead_time_assumed", -F.col("reliability"), "supplier_id")
    return first_per_key(eligible, [PRODUCT], sort_key).drop("reliability")


def compute_freight_rates(star: Star, line_freight: DataFrame) -> DataFrame:
    """Compute the ``freight`` billed per unit shipped in each market."""
    return (
        star.lines("order_item_id", "market", "order_item_quantity")
        .filter("order_item_quantity > 0")
        .join(line_costs(line_freight), "order_item_id")
        .groupBy("market")
        .agg(m.ratio(F.sum("line_cost"), F.sum("order_item_quantity")).alias("freight"))
    )


def plan_replenishment(
    demand: DataFrame,
    stock: DataFrame,
    locations: DataFrame,
    products: DataFrame,
    freight: DataFrame,
    policy: ReplenishmentPolicy = ReplenishmentPolicy(),
) -> DataFrame:
    """Return the minimum-cost plan to meet demand, with one row per product, action and route.

    Takes ``demand`` per product and market, ``on_hand`` per product, location and market, each
    location's market, each product's ``product_price`` and ``supplier_id``, and each market's
    ``freight`` per unit. Missing freight rates and prices are imputed with the mean of the known
    values. Rows with an imputed price are flagged ``price_assumed``.

    The actions use_stock, transfer, purchase and shortage sum to the demand of their ``market``.
    The actions use_stock, transfer and hold sum to the stock of their ``from_location_id``.
    Goods ship to the market's hub, its location with the lowest id. A market with no location is
    supplied directly and receives no transfers. Surplus at an unlisted location is held.
    """
    hubs = locations.groupBy("market").agg(F.min("location_id").alias("hub_id"))
    positions = checkpoint(_positions(demand, stock))
    products = with_size_estimate(products)
    listed = locations.select("location_id", F.lit(True).alias("is_listed"))
    priced = lookup_join(
        lookup_join(positions, products, [PRODUCT]),
        listed,
        ["location_id"],
        like=positions,
    )
    for market_lookup in (hubs, freight):
        priced = lookup_join(priced, market_lookup, ["market"], like=positions)

    price = F.when(F.col("product_price") >= 0, F.col("product_price").cast("double"))
    is_price_imputed = price.isNull()
    price = F.coalesce(
        price, products.agg(F.avg(price)).scalar(), F.lit(policy.default_price)
    )
    freight_rate = F.greatest(
        F.coalesce("freight", freight.agg(F.avg("freight")).scalar()), F.lit(0.0)
    )
    should_purchase = F.col("supplier_id").isNotNull() & (
        F.col("freight") <= F.col("shortage")
    )
    priced = checkpoint(
        priced.withColumns(
            {
                "freight": freight_rate,
                "price_assumed": is_price_imputed,
                "holding": price * policy.holding_rate,
                "shortage": price * policy.shortage_rate,
            }
        ).withColumns(
            {
                "supplier_id": F.when(should_purchase, F.col("supplier_id")),
                "unaided_cost": F.when(should_purchase, F.col("freight")).otherwise(
                    F.col("shortage")
                ),
            }
        )
    )
    used_stock = priced.select(
        PRODUCT,
        F.inline(
            F.array(
                _action_struct(
                    "use_stock", F.lit(0.0), market="market", source="location_id"
                )
            )
        ),
        F.col("used").alias("units"),
    )
    return (
        used_stock.unionByName(_allocate_surplus_and_shortfall(priced))
        .filter("units > 0 AND action IS NOT NULL")
        .groupBy(
            PRODUCT,
            "action",
            "market",
            "from_location_id",
            "to_location_id",
            "supplier_id",
        )
        .agg(F.sum("units").alias("units"), F.expr("sum(units * unit_cost) AS cost"))
        .join(priced.select(PRODUCT, "price_assumed").distinct(), PRODUCT)
    )


def _positions(demand: DataFrame, stock: DataFrame) -> DataFrame:
    """Compute the ``used`` and ``surplus`` units per location and the ``shortfall`` per market."""
    location_window = Window.partitionBy(PRODUCT, "market").orderBy("location_id")
    on_hand = m.zero_if_null("on_hand").cast("long")
    market_demand = m.zero_if_null("demand")
    remaining_demand = market_demand - F.sum(on_hand).over(location_window)
    used = F.least(on_hand, F.greatest(remaining_demand + on_hand, F.lit(0)))
    is_last = F.lead("location_id").over(location_window).isNull()
    return stock.join(demand, [PRODUCT, "market"], "full").select(
        PRODUCT,
        "market",
        "location_id",
        used.alias("used"),
        (on_hand - used).alias("surplus"),
        F.when(is_last, F.greatest(remaining_demand, F.lit(0)))
        .otherwise(0)
        .alias("shortfall"),
    )


def _allocate_surplus_and_shortfall(priced: DataFrame) -> DataFrame:
    """Assign an action to every unit of surplus and shortfall.

    For each product, compute running totals of surplus (lowest cost first) and shortfall (largest
    saving first). Splitting at every running total gives intervals with at most one source and one
    sink. The interval count is bounded by the number of locations and markets in the warehouse
    network; units that are ineligible for transfer are excluded from the sort.
    """
    half_freight = F.col("freight") / 2
    source = F.struct(
        (half_freight - F.col("holding")).alias("cost"),
        "location_id",
        "freight",
        "holding",
    )
    sink = F.struct(
        (half_freight - F.col("unaided_cost")).alias("cost"),
        "market",
        "hub_id",
        "freight",
        "supplier_id",
        "unaided_cost",
    )

    def accumulate_units(
        df: DataFrame, name: str, endpoint: Column, units_col: str
    ) -> DataFrame:
        running_total = F.sum(units_col).over(Window.partitionBy(PRODUCT).orderBy(name))
        endpoints = df.filter(F.col(units_col) > 0).withColumn(name, endpoint)
        return endpoints.select(PRODUCT, name, running_total.alias("end"))

    boundaries = accumulate_units(
        priced.filter("is_listed"), "source", source, "surplus"
    ).unionByName(
        accumulate_units(
            priced.filter("hub_id IS NOT NULL"), "sink", sink, "shortfall"
        ),
        True,
    )
    desc_window = Window.partitionBy(PRODUCT).orderBy(F.desc("end"))
    intervals = boundaries.select(
        PRODUCT,
        F.last("source", ignorenulls=True).over(desc_window).alias("source"),
        F.last("sink", ignorenulls=True).over(desc_window).alias("sink"),
        (F.col("end") - F.lead("end", 1, 0).over(desc_window)).alias("units"),
    )
    no_hub_shortfall = priced.filter("hub_id IS NULL AND shortfall > 0").select(
        PRODUCT, sink.alias("sink"), F.col("shortfall").alias("units")
    )
    unlisted_surplus = priced.filter("is_listed IS NULL AND surplus > 0").select(
        PRODUCT, source.alias("source"), F.col("surplus").alias("units")
    )
    intervals = intervals.unionByName(no_hub_shortfall, True).unionByName(
        unlisted_surplus, True
    )

    should_transfer = (F.col("source.cost") + F.col("sink.cost") < 0).eqNullSafe(True)
    route_cost = (F.col("source.freight") + F.col("sink.freight")) / 2
    fallback_cost = F.col("sink.unaided_cost")
    hub_route = {"market": "sink.market", "destination": "sink.hub_id"}
    transfer = _action_struct(
        "transfer", route_cost, source="source.location_id", **hub_route
    )
    purchase = _action_struct(
        "purchase", fallback_cost, supplier="sink.supplier_id", **hub_route
    )
    sink_action = (
        F.when(should_transfer, transfer)
        .when(F.isnotnull("sink.supplier_id"), purchase)
        .when(
            F.isnotnull("sink"),
            _action_struct("shortage", fallback_cost, market="sink.market"),
        )
    )
    hold = _action_struct("hold", F.col("source.holding"), source="source.location_id")
    source_action = F.when(~should_transfer & F.isnotnull("source"), hold)
    return intervals.select(
        PRODUCT, F.inline(F.array(sink_action, source_action)), "units"
    )


def _action_struct(
    name: str,
    unit_cost: Column,
    market: str | None = None,
    source: str | None = None,
    destination: str | None = None,
    supplier: str | None = None,
) -> Column:
    """Build the struct for one plan action from the names of its route columns."""
    route = {
        "market": market,
        "from_location_id": source,
        "to_location_id": destination,
        "supplier_id": supplier,
    }
    fields = [F.expr(f"{column or 'NULL'} AS {key}") for key, column in route.items()]
    return F.struct(F.lit(name).alias("action"), *fields, unit_cost.alias("unit_cost"))
