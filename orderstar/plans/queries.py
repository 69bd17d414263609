"""Entry points that run each load from an input folder into a scratch warehouse.

The warehouse is created in the checkpoint folder. All results are read back from stored tables.
"""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.functions.dates import (
    DEFAULT_CALENDAR,
    Calendar,
    from_date_key,
    parse_day,
)
from orderstar.functions.measures import zero_if_null
from orderstar.operators.timeseries import aggregate_by_month
from orderstar.plans import (
    corrections,
    end_to_end,
    gate,
    publishing,
    staging_load,
    star_load,
    tables,
)
from orderstar.schema import (
    DIM_SHIPPING,
    REJECTED_ROWS,
    SOURCE_COLUMNS,
    STAGING,
    STAR_TABLES,
)
from orderstar.session import run_concurrently
from orderstar.sources.inputs import (
    LAST_REFRESH,
    Feeds,
    input_path,
    loaded_before,
    read_input,
    read_staging,
)
from orderstar.sources.warehouse import Warehouse
from orderstar.star import dimensions, history
from orderstar.star.fact import fact_orders
from orderstar.star.lines import rejected_rows
from orderstar.star.model import join_fact_to_dimensions

log = logging.getLogger(__name__)

EARLY_YEARS = Calendar(date(2015, 1, 1), date(2016, 12, 31))
ALL_YEARS = Calendar(date(2014, 1, 1), date(2018, 12, 31))


def create_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Create an empty warehouse with the input's staging schema and describe its seven tables."""
    staging_schema = spark.read.parquet(input_path(folder, "staging_orders")).schema
    table_defs = [replace(STAGING, schema=staging_schema), *STAR_TABLES]
    warehouse = Warehouse.scratch(spark)
    with warehouse.update() as update:
        tables.create_warehouse(update, table_defs)
    return tables.describe_tables(
        warehouse.snapshot(), [table.name for table in table_defs]
    )


def load_staging_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the incoming order files and return the typed rows, keyed by ``line_id``."""
    with Warehouse.scratch(spark).update() as update:
        staging_load.load_staging_csv(update, input_path(folder, "order_file_lines"))
    return update.read("staging").selectExpr("row_id AS line_id", *SOURCE_COLUMNS)


def append_table(spark: SparkSession, folder: str) -> DataFrame:
    """Append the incoming order files to staging and return monthly row counts and sales."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.update() as before:
        before.create(STAGING)
        before.append("staging", read_staging(spark, folder))
    with warehouse.update() as after:
        new_rows = staging_load.to_staging_rows(
            read_input(spark, folder, "order_file_lines")
        )
        tables.append_table(after, "staging", new_rows)
    months = _compare_months(
        before.read("staging"), after.read("staging"), parse_day("order_date")
    )
    return months.selectExpr(
        "year_month",
        "rows_before",
        "rows_after - rows_before AS rows_appended",
        "rows_after",
        "sales_after AS total_sales",
    )


def reload_table(
    spark: SparkSession, folder: str, refreshed: str = LAST_REFRESH
) -> DataFrame:
    """Reload a fact table last built at ``refreshed`` and compare old and new monthly totals."""
    staging = read_staging(spark, folder)
    warehouse = Warehouse.scratch(spark)
    with warehouse.update() as before:
        star_load.merge_dimensions(before, staging)
        regions = before.read("dim_region")
        modes = before.read("dim_shipping")
        earlier_rows = staging.filter(loaded_before(refreshed))
        before.replace("fact_orders", fact_orders(earlier_rows, regions, modes))
    with warehouse.update() as after:
        tables.reload_table(after, "fact_orders", fact_orders(staging, regions, modes))
    facts = before.read("fact_orders"), after.read("fact_orders")
    return _compare_months(*facts, from_date_key("order_date_key")).withColumnsRenamed(
        {"rows_before": "lines_before", "rows_after": "lines_after"}
    )


def _compare_months(
    before: DataFrame, after: DataFrame, order_day: Column
) -> DataFrame:
    """Return row counts and sales per order month for two versions of a table."""
    tagged_before, tagged_after = (
        df.select(
            order_day.alias("order_day"), "sales", F.lit(df is after).alias("is_after")
        )
        for df in (before, after)
    )
    is_after = F.col("is_after")
    return aggregate_by_month(
        tagged_before.unionByName(tagged_after),
        F.count_if(~is_after).alias("rows_before"),
        F.count_if(is_after).alias("rows_after"),
        F.sum(F.when(~is_after, F.col("sales"))).alias("sales_before"),
        F.sum(F.when(is_after, F.col("sales"))).alias("sales_after"),
    )


def dim_date(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Load the date dimension and count the staged rows ordered and shipped on each date."""
    with Warehouse.scratch(spark).update() as update:
        star_load.load_calendar(update, calendar)
    dates_by_role = F.posexplode(
        F.array(parse_day("order_date"), parse_day("shipping_date"))
    )
    daily_counts = (
        read_staging(spark, folder)
        .select(dates_by_role.alias("role", "full_date"))
        .groupBy("full_date")
        .agg(
            F.expr("count_if(role = 0) AS ordered"),
            F.expr("count_if(role = 1) AS shipped"),
        )
    )
    date_dim = update.read("dim_date")
    return date_dim.join(daily_counts, "full_date", "left").select(
        *date_dim.columns,
        zero_if_null("ordered").alias("ordered_rows"),
        zero_if_null("shipped").alias("shipped_rows"),
    )


def dim_shipping(spark: SparkSession, folder: str) -> DataFrame:
    """Load the shipping dimension and record rows with a null mode in ``shipping_violations``."""
    staging = read_staging(spark, folder)
    null_mode_rows = staging.filter("shipping_mode IS NULL").select(
        "row_id", "order_item_id"
    )

    def report_violations() -> None:
        update.store("shipping_violations", null_mode_rows)
        if count := update.read("shipping_violations").count():
            log.warning(
                "%d staged rows have no shipping mode; see %s", count, update.root
            )

    with Warehouse.scratch(spark).update() as update:
        update.create(DIM_SHIPPING)
        run_concurrently(
            spark,
            lambda: update.replace("dim_shipping", dimensions.dim_shipping(staging)),
            report_violations,
        )
    return update.read("dim_shipping")


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine staged rows excluded from the fact table and return their rejection reasons."""
    with Warehouse.scratch(spark).update() as update:
        update.create(REJECTED_ROWS)
        update.append(
            "rejected_rows",
            rejected_rows(read_staging(spark, folder), DEFAULT_CALENDAR),
        )
    return update.read("rejected_rows").select("row_id", "order_item_id", "reason")


def _warehouse_with_star(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    with warehouse.update() as update:
        star_load.build_star(update, read_staging(spark, folder))
    return warehouse


def build_star(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star schema and join the fact table to its dimensions on all six foreign keys."""
    lines = join_fact_to_dimensions(
        _warehouse_with_star(spark, folder).snapshot(),
        order_date=["full_date AS order_day"],
        ship_date=["full_date AS ship_day"],
        customer=["customer_segment"],
        product=["product_name"],
        region=["market", "order_city"],
        shipping=["shipping_mode"],
    )
    return lines.select(
        "order_item_id",
        "order_id",
        "order_day",
        "ship_day",
        "customer_segment",
        "product_name",
        "market",
        "order_city",
        "shipping_mode",
        "sales",
    )


def _yearly_batches(staging: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Yield one batch of staged rows per load year, oldest first."""
    years = staging.select(F.year("loaded_at")).distinct().collect()
    for (year,) in sorted(years):
        in_year = ~loaded_before(f"{year:04d}-01-01") & loaded_before(
            f"{year + 1:04d}-01-01"
        )
        yield str(year), staging.filter(in_year)


def _merge_slices(
    warehouse: Warehouse, slices: Iterable[tuple[str, DataFrame]], audited: bool = False
) -> None:
    """Merge slices of a table into the star schema as incremental batches.

    Each read of a slice may scan the full table, so rereading is only cheap with a single slice.
    """
    batches = list(slices)
    is_single_batch = len(batches) == 1
    star_load.incremental_star_load(
        warehouse, batches, audited=audited, rereadable=is_single_batch
    )


def incremental_star_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star schema in yearly batches and return order lines with dimension attributes."""
    warehouse = Warehouse.scratch(spark)
    batches = _yearly_batches(read_staging(spark, folder))
    _merge_slices(warehouse, batches)
    attributes = {
        "customer": ["customer_segment"],
        "product": ["product_name"],
        "region": ["order_city"],
        "shipping": ["shipping_mode"],
    }
    return join_fact_to_dimensions(warehouse.snapshot(), **attributes).select(
        "order_item_id",
        "row_id",
        "order_date_key",
        "sales",
        *sum(attributes.values(), []),
    )


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star schema in yearly batches and return table row counts and sales after each."""
    warehouse = Warehouse.scratch(spark)
    batches = _yearly_batches(read_staging(spark, folder))
    _merge_slices(warehouse, batches, audited=True)
    return warehouse.read("load_audit").selectExpr(
        "int(batch) AS load_year", "* EXCEPT (batch)"
    )


def extend_calendar(
    spark: SparkSession,
    folder: str,
    old: Calendar = EARLY_YEARS,
    new: Calendar = ALL_YEARS,
) -> DataFrame:
    """Build the star schema on the ``old`` calendar, then extend it to ``new``.

    Returns each staged row's load status before and after the extension.
    """
    staging = read_staging(spark, folder)
    warehouse = Warehouse.scratch(spark)
    with warehouse.update() as before:
        star_load.build_star(before, staging, old)
    with warehouse.update() as after:
        star_load.extend_calendar(after, new, staging)

    def union_with_status(
        lines: DataFrame, rejected: DataFrame, status_col: str
    ) -> DataFrame:
        loaded = lines.withColumn(status_col, F.lit("loaded"))
        return loaded.unionByName(
            rejected.withColumnRenamed("reason", status_col), True
        )

    date_columns = {
        "order_date": ["full_date AS order_day"],
        "ship_date": ["full_date AS ship_day"],
    }
    before_df = union_with_status(
        before.read("fact_orders"), before.read("rejected_rows"), "state_before"
    )
    after_df = union_with_status(
        join_fact_to_dimensions(after, **date_columns),
        after.read("rejected_rows"),
        "state_after",
    )
    return after_df.join(before_df.select("row_id", "state_before"), "row_id").select(
        *["row_id", "order_item_id", "order_item_quantity", "sales"],
        *["state_before", "state_after", "order_day", "ship_day"],
    )


def product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store each product's price, name and category history with effective dates."""
    with Warehouse.scratch(spark).update() as update:
        update.store(
            "product_history", history.product_history(read_staging(spark, folder))
        )
    return update.read("product_history")


def upsert_resent_lines(
    spark: SparkSession, folder: str, refreshed: str = LAST_REFRESH
) -> DataFrame:
    """Upsert the rows loaded since ``refreshed`` into the previously stored order lines."""
    staging = read_staging(spark, folder)
    warehouse = Warehouse.scratch(spark)
    with warehouse.update() as before:
        corrections.upsert_resent_lines(
            before, staging.filter(loaded_before(refreshed))
        )
    with warehouse.update() as after:
        corrections.upsert_resent_lines(
            after, staging.filter(~loaded_before(refreshed))
        )
    lines = after.read("latest_lines").select(
        "order_item_id", "row_id", "order_status", "order_item_quantity", "sales"
    )
    return corrections.with_merge_action(lines, before.read("latest_lines"))


def gated_load(spark: SparkSession, folder: str) -> DataFrame:
    """Publish daily loads that pass the quality gate, hold back the rest, and report on each."""
    with Warehouse.scratch(spark).update() as update:
        gate.gated_load(update, read_staging(spark, folder))
    return gate.build_quality_gate_report(update)


def run_analysis_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star schema, publish the ten reports, and return their sizes and control totals."""
    with _warehouse_with_star(spark, folder).update() as update:
        publishing.run_analysis_reports(update)
    return update.read("report_totals")


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star schema, publish data for all five dashboard pages, and return its index."""
    with _warehouse_with_star(spark, folder).update() as update:
        publishing.dashboard_refresh(update, Feeds.read(spark, folder))
    return update.read("dashboard_index")


def files_to_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline on the incoming order files and return the monthly sales report."""
    warehouse = Warehouse.scratch(spark)
    end_to_end.files_to_reports(
        input_path(folder, "order_file_lines"), warehouse, DEFAULT_CALENDAR
    )
    return warehouse.read("report_monthly_sales").orderBy("year_month")
