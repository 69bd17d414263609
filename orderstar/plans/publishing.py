"""Publish the ten analysis reports and the dashboard datasets.

All reports in a job read the same snapshot of the star schema, and replace their previous results
atomically.
"""

from collections import defaultdict
from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.reports.by_name import run_report
from orderstar.schema import MONEY_TOTAL
from orderstar.session import run_concurrently
from orderstar.sources.inputs import Feeds
from orderstar.sources.warehouse import Update
from orderstar.star.model import CachedStar

ANALYSIS_REPORTS = (
    "monthly_sales",
    "late_deliveries",
    "shipping_days_by_mode",
    "top_customers",
    "top_products",
    "profit_by_region",
    "sales_by_category",
    "running_sales",
    "sales_growth",
    "product_velocity",
)

# Maps each of the five dashboard pages to the reports its visuals use.
DASHBOARD_PAGES = {
    "executive_overview": (
        "executive_kpis",
        "monthly_sales",
        "running_sales",
        "sales_growth",
        "profit_margin_trend",
        "slicer_cube",
        "profit_by_region",
        "geo_drilldown",
        "inventory_status",
        "supplier_performance",
    ),
    "logistics": (
        "late_deliveries",
        "shipping_days_by_mode",
        "delivery_time_trend",
        "shipping_costs",
        "shipping_mode_efficiency",
        "supplier_performance",
        "supplier_ratings",
        "supplier_lead_times",
    ),
    "customers_and_products": (
        "top_customers",
        "top_products",
        "sales_by_category",
        "product_performance",
    ),
    "inventory_operations": (
        "product_velocity",
        "inventory_status",
        "low_stock_products",
        "inventory_distribution",
        "market_stock_cover",
    ),
    "order_details": ("order_status_breakdown", "order_details"),
}

# A report's control total is the sum of the first of these columns present in the report.
CONTROL_COLUMNS = (
    "total_sales",
    "month_sales",
    "sales",
    "order_line_count",
    "total_units_sold",
)

# These reports count each order line's sales exactly once, so their control totals must match.
TOTAL_SALES_REPORTS = (
    "executive_kpis",
    "monthly_sales",
    "running_sales",
    "sales_growth",
    "profit_margin_trend",
    "profit_by_region",
    "sales_by_category",
    "product_performance",
    "order_status_breakdown",
    "order_details",
)


class TotalsMismatchError(ValueError):
    """Raised when sales control totals do not reconcile across reports."""


def run_analysis_reports(update: Update) -> None:
    """Write the ten reports to ``report_<name>``, and their control totals to ``report_totals``."""
    update.store("report_totals", _publish_reports(update, "report", ANALYSIS_REPORTS))
    require_equal_totals(update.read("report_totals"), TOTAL_SALES_REPORTS)


def dashboard_refresh(update: Update, feeds: Feeds) -> None:
    """Write each page's reports to ``dashboard_<name>``, and list them in ``dashboard_index``.

    A report used on several pages is computed once and listed for each page.
    """
    pages_by_report = defaultdict(list)
    for page, report_names in DASHBOARD_PAGES.items():
        for name in report_names:
            pages_by_report[name].append(page)
    pages_map = F.create_map(
        *[F.lit(value) for pair in pages_by_report.items() for value in pair]
    )
    page = F.explode(pages_map[F.col("report_name")]).alias("page")
    index = _publish_reports(update, "dashboard", pages_by_report, feeds)
    update.store("dashboard_index", index.select(page, "*"))
    require_equal_totals(update.read("dashboard_index"), TOTAL_SALES_REPORTS)


def require_equal_totals(totals: DataFrame, report_names: Collection[str]) -> None:
    """Raise ``TotalsMismatchError`` if the named reports in ``totals`` differ in control total."""
    rows = totals.filter(F.col("report_name").isin(*report_names)).collect()
    control_totals = {row.report_name: row.control_total for row in rows}
    if len(set(control_totals.values())) > 1:
        raise TotalsMismatchError(f"reports disagree on total sales: {control_totals}")


def _publish_reports(
    update: Update,
    prefix: str,
    report_names: Collection[str],
    feeds: Feeds | None = None,
) -> DataFrame:
    """Write the reports and return ``report_name, row_count, control_total`` for each output."""
    star = CachedStar(update)

    def write_report(name: str) -> DataFrame:
        update.store(f"{prefix}_{name}", run_report(name, star, feeds))
        report_df = update.read(f"{prefix}_{name}")
        sums = [
            F.sum(column) for column in CONTROL_COLUMNS if column in report_df.columns
        ]
        return report_df.agg(
            F.lit(name).alias("report_name"),
            F.count("*").alias("row_count"),
            (sums[0] if sums else F.lit(None)).cast(MONEY_TOTAL).alias("control_total"),
        )

    totals = run_concurrently(
        update.spark, *[partial(write_report, name) for name in report_names]
    )
    return reduce(DataFrame.unionByName, totals).coalesce(1)
