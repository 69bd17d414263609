"""Report registry used by the dashboard and the CLI to run reports by name."""

from pyspark.sql import DataFrame

from orderstar.reports import (
    customers,
    estimates,
    inventory,
    logistics,
    orders,
    products,
    regions,
    sales,
    suppliers,
)
from orderstar.sources.inputs import Feeds
from orderstar.star.model import Star

# Reports grouped by the feed arguments they take after ``star``.
_REPORTS_BY_FEEDS = {
    (): [
        sales.executive_kpis,
        sales.monthly_sales,
        sales.running_sales,
        sales.sales_growth,
        sales.calendar_growth,
        sales.profit_margin_trend,
        sales.daily_sales_to_date,
        sales.discount_impact,
        sales.slicer_cube,
        regions.profit_by_region,
        regions.geo_drilldown,
        regions.top_products_by_region,
        customers.top_customers,
        customers.sales_by_segment,
        customers.customer_cohorts,
        customers.customer_rfm_scores,
        products.top_products,
        products.sales_by_category,
        products.product_performance,
        products.product_velocity,
        products.product_abc_classes,
        orders.order_status_breakdown,
        orders.order_fulfilment,
        orders.order_details,
        logistics.late_deliveries,
        logistics.shipping_days_by_mode,
        logistics.delivery_time_trend,
        logistics.unshipped_backlog,
        estimates.approx_order_value_quantiles,
    ],
    ("line_freight",): [logistics.shipping_costs, logistics.shipping_mode_efficiency],
    ("line_supplier",): [
        suppliers.supplier_performance,
        suppliers.supplier_ratings,
        suppliers.supplier_lead_times,
    ],
    ("stock_snapshots",): [
        inventory.inventory_status,
        inventory.low_stock_products,
        inventory.stock_at_order_date,
        inventory.inventory_turnover,
        inventory.reorder_points,
    ],
    ("stock_snapshots", "stock_locations"): [
        inventory.inventory_distribution,
        inventory.market_stock_cover,
    ],
}
REPORTS = {
    report.__name__: report
    for reports in _REPORTS_BY_FEEDS.values()
    for report in reports
}
FEEDS_BY_REPORT = {
    report.__name__: feeds
    for feeds, reports in _REPORTS_BY_FEEDS.items()
    for report in reports
}


def run_report(name: str, star: Star, feeds: Feeds | None = None) -> DataFrame:
    """Run the named report from ``REPORTS`` with its default parameters."""
    if FEEDS_BY_REPORT[name] and feeds is None:
        raise ValueError(
            f"the report {name} needs the inputs {', '.join(FEEDS_BY_REPORT[name])}"
        )
    return REPORTS[name](
        star, *[getattr(feeds, feed) for feed in FEEDS_BY_REPORT[name]]
    )
