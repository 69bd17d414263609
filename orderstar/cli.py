"""Load, validate and query an order warehouse."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderstar.catalog import QUERIES
from orderstar.forecasting import jobs
from orderstar.functions.dates import Calendar
from orderstar.plans import corrections, publishing, tables
from orderstar.plans.end_to_end import files_to_reports
from orderstar.plans.gate import build_quality_gate_report, gated_load
from orderstar.plans.staging_load import load_staging_csv, consume_new_batches
from orderstar.plans.star_load import catch_up, has_star
from orderstar.quality.constraints import find_rule_violations
from orderstar.reports.by_name import REPORTS, run_report
from orderstar.schema import INPUT_SCHEMAS
from orderstar.session import build_session
from orderstar.sources.inputs import Feeds
from orderstar.sources.order_files import read_raw_lines
from orderstar.sources.warehouse import Snapshot, Warehouse
from orderstar.star.lines import infer_calendar
from orderstar.star.model import StoredStar, get_stored_calendar
from orderstar.star.slicing import slice_star
from orderstar.streaming import loads, monitors, stock
from orderstar.streaming.arrivals import read_landing_stream

Arguments = argparse.Namespace

# Maps each streaming job name to its function and input table.
STREAMS = {
    "star": (loads.stream_fact_load, "staging_orders"),
    "daily_kpis": (monitors.stream_daily_kpis, "staging_orders"),
    "late_windows": (monitors.stream_late_delivery_windows, "staging_orders"),
    "current_stock": (stock.stream_inventory_status, "stock_snapshots"),
}
MODELS = {
    "sales_forecast": jobs.forecast_quarter,
    "demand_prediction": jobs.predict_demand,
    "late_delivery_prediction": jobs.predict_lateness,
}


def run(args: Arguments) -> None:
    """Rebuild staging, the star schema and reports from order files; resumes interrupted runs."""
    stages = files_to_reports(
        args.files, _open_warehouse(args), _resolve_calendar(args), args.restart
    )
    print(json.dumps(stages, indent=2))


def create(args: Arguments) -> None:
    """Create the warehouse, or reset it to empty staging and star schema tables."""
    with _open_warehouse(args).update() as update:
        tables.create_warehouse(update)


def load(args: Arguments) -> None:
    """Append order files to staging."""
    with _open_warehouse(args).update() as update:
        load_staging_csv(update, args.files)


def ingest(args: Arguments) -> None:
    """Incrementally ingest new files from a directory into staging."""
    warehouse = _open_warehouse(args)
    lines = read_raw_lines(warehouse.spark.readStream, args.files)
    loads.stream_file_ingest(lines, warehouse, args.every).awaitTermination()


def build(args: Arguments) -> None:
    """Build the star schema from staging or merge new rows; wider bounds extend its calendar."""
    with _open_warehouse(args).update() as update:
        source = (
            Warehouse(update.spark, args.staging).snapshot() if args.staging else update
        )
        inferred_calendar = (
            infer_calendar(source.read("staging")) if args.fit_calendar else None
        )
        catch_up(
            update, inferred_calendar or _resolve_calendar(args), args.rebuild, source
        )


def gate(args: Arguments) -> None:
    """Run the quality gate on each new staging batch, publishing all of its rows or none."""
    with _open_warehouse(args).update() as update:
        gated_load(update, update.read("staging"), _resolve_calendar(args))
    _write_or_show(build_quality_gate_report(update).orderBy("loaded_at"), args)


def correct(args: Arguments) -> None:
    """Upsert new staging rows into the table of latest order line versions."""
    with _open_warehouse(args).update() as update:
        update.create_missing(corrections.LATEST_LINES)
        if (
            staged := consume_new_batches(update, corrections.LATEST_LINES.name)
        ) is not None:
            corrections.upsert_resent_lines(update, staged, _resolve_calendar(args))


def stream(args: Arguments) -> None:
    """Run a streaming job that updates tables from Parquet files in a landing directory."""
    warehouse = _open_warehouse(args)
    job, table = STREAMS[args.job]
    stream_df = read_landing_stream(warehouse.spark, args.landing, INPUT_SCHEMAS[table])
    job_kwargs = (
        {"calendar": _resolve_calendar(args)} if table == "staging_orders" else {}
    )
    job(stream_df, warehouse, args.every, **job_kwargs).awaitTermination()


def report(args: Arguments) -> None:
    """Run one report on the star schema, with optional filters."""
    snapshot = _get_snapshot(args)
    star = slice_star(
        StoredStar(snapshot),
        first_day=args.since,
        last_day=args.until,
        markets=args.markets,
        segments=args.segments,
        categories=args.categories,
        shipping_modes=args.modes,
    )
    feeds = Feeds.read(snapshot.spark, args.feeds) if args.feeds else None
    _write_or_show(run_report(args.report, star, feeds), args)


def reports(args: Arguments) -> None:
    """Publish the ten analysis reports."""
    with _open_warehouse(args).update() as update:
        publishing.run_analysis_reports(update)
    _write_or_show(update.read("report_totals"), args)


def dashboard(args: Arguments) -> None:
    """Publish the data for the five dashboard pages."""
    with _open_warehouse(args).update() as update:
        publishing.dashboard_refresh(update, Feeds.read(update.spark, args.inputs))
    _write_or_show(update.read("dashboard_index"), args)


def train(args: Arguments) -> None:
    """Train on orders before the cutoff, save the model and predictions, and show the error."""
    with _open_warehouse(args).update() as update:
        MODELS[args.model](update, StoredStar(update), args.cutoff)
    _write_or_show(update.read(f"{args.model}_error"), args)


def cluster(args: Arguments) -> None:
    """Cluster customers and save the segment assignments and model."""
    with _open_warehouse(args).update() as update:
        jobs.cluster_customers(update, StoredStar(update))


def replenish(args: Arguments) -> None:
    """Save next month's purchase and transfer plan and show its totals."""
    with _open_warehouse(args).update() as update:
        jobs.plan_inventory(
            update, StoredStar(update), Feeds.read(update.spark, args.inputs)
        )
    _write_or_show(
        update.read("inventory_plan").groupBy("action").sum("units", "cost"), args
    )


def describe(args: Arguments) -> None:
    """Show every table with its keys and row count."""
    snapshot = _get_snapshot(args)
    _write_or_show(tables.describe_tables(snapshot, sorted(snapshot.tables)), args)


def paths(args: Arguments) -> None:
    """Print a table's current data directories for external Parquet readers."""
    snapshot = _get_snapshot(args)
    for path in snapshot.folders(args.table):
        print(f"{snapshot.root}/{path}")


def validate(args: Arguments) -> int:
    """Validate all tables against their constraints; exits with status 1 on any violation."""
    snapshot = _get_snapshot(args)
    violations = find_rule_violations(snapshot, snapshot.tables).collect()
    for table, rule, count in violations:
        print(f"{table}: {rule}: {count} violations")
    return 1 if violations else 0


def compact(args: Arguments) -> None:
    """Compact a table's small files into larger ones."""
    with _open_warehouse(args).update() as update:
        tables.compact_table(update, args.table)


def sql(args: Arguments) -> None:
    """Run Spark SQL on the warehouse tables; string comparisons ignore case and accents."""
    snapshot = _get_snapshot(args)
    tables.create_views(snapshot, args.camel_case)
    _write_or_show(snapshot.spark.sql(args.statement), args)


def query(args: Arguments) -> None:
    """Run a built-in query on a directory of input tables."""
    _write_or_show(QUERIES[args.name](_get_spark_session(), args.inputs), args)


def queries(args: Arguments) -> None:
    """List the built-in queries."""
    for name, function in QUERIES.items():
        print(f"{name:30}{_docstring_summary(function)}")


ARGUMENTS = {
    "warehouse": {"help": "the warehouse's folder"},
    "files": {"help": "an order file, or a folder of them"},
    "inputs": {"help": "the folder of the input tables"},
    "table": {"help": "a table's name"},
    "statement": {"help": "a SELECT statement"},
    "name": {
        "help": "see the command 'queries'",
        "choices": QUERIES,
        "metavar": "name",
    },
    "report": {"help": ", ".join(REPORTS), "choices": REPORTS, "metavar": "report"},
    "job": {"choices": STREAMS},
    "landing": {"help": "the folder in which the files land"},
    "model": {"choices": MODELS},
    "cutoff": {"type": date.fromisoformat, "help": "the first day to predict"},
    "--first-day": {
        "type": date.fromisoformat,
        "help": "of the calendar; else the star's",
    },
    "--last-day": {
        "type": date.fromisoformat,
        "help": "of the calendar; else the star's",
    },
    "--fit-calendar": {
        "action": "store_true",
        "help": "span all valid dates in staging",
    },
    "--since": {"type": date.fromisoformat, "help": "the first order day to include"},
    "--until": {"type": date.fromisoformat, "help": "the last order day to include"},
    "--markets": {"nargs": "+"},
    "--segments": {"nargs": "+"},
    "--categories": {"nargs": "+"},
    "--modes": {"nargs": "+"},
    "--feeds": {"help": "the folder of the supplier, freight and stock tables"},
    "--staging": {"help": "the warehouse that holds staging, if another job keeps it"},
    "--camel-case": {
        "action": "store_true",
        "help": "use names like FactOrders.OrderDateKey",
    },
    "--restart": {"action": "store_true", "help": "redo the stages that are finished"},
    "--rebuild": {
        "action": "store_true",
        "help": "build anew, for example on another calendar",
    },
    "--every": {
        "help": "keep running, and look for files at this interval, such as '1 minute'"
    },
    "--output": {"help": "write the whole result to this new Parquet folder"},
    "--rows": {
        "type": int,
        "default": 50,
        "help": "the rows to print without --output",
    },
}
CALENDAR = ("--first-day", "--last-day")
RESULT = ("--output", "--rows")
SLICERS = ("--since", "--until", "--markets", "--segments", "--categories", "--modes")
COMMANDS = {
    run: ("warehouse", "files", *CALENDAR, "--restart"),
    create: ("warehouse",),
    load: ("warehouse", "files"),
    ingest: ("warehouse", "files", "--every"),
    build: ("warehouse", *CALENDAR, "--fit-calendar", "--rebuild", "--staging"),
    gate: ("warehouse", *CALENDAR, *RESULT),
    correct: ("warehouse", *CALENDAR),
    stream: ("warehouse", "job", "landing", *CALENDAR, "--every"),
    report: ("warehouse", "report", *SLICERS, "--feeds", *RESULT),
    reports: ("warehouse", *RESULT),
    dashboard: ("warehouse", "inputs", *RESULT),
    train: ("warehouse", "model", "cutoff", *RESULT),
    cluster: ("warehouse",),
    replenish: ("warehouse", "inputs", *RESULT),
    describe: ("warehouse", *RESULT),
    paths: ("warehouse", "table"),
    validate: ("warehouse",),
    compact: ("warehouse", "table"),
    sql: ("warehouse", "statement", "--camel-case", *RESULT),
    query: ("name", "inputs", *RESULT),
    queries: (),
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderstar", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_names in COMMANDS.items():
        summary = _docstring_summary(handler)
        subparser = subparsers.add_parser(
            handler.__name__, help=summary, description=summary
        )
        subparser.set_defaults(action=handler)
        for name in arg_names:
            subparser.add_argument(name, **ARGUMENTS[name])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("orderstar").setLevel(logging.INFO)
    return args.action(args) or 0


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _open_warehouse(args: Arguments) -> Warehouse:
    return Warehouse(_get_spark_session(), args.warehouse)


def _get_snapshot(args: Arguments) -> Snapshot:
    snapshot = _open_warehouse(args).snapshot()
    if not snapshot.tables:
        raise SystemExit(f"there is no warehouse at {snapshot.root}")
    return snapshot


def _resolve_calendar(args: Arguments) -> Calendar:
    """Return the calendar from the CLI date bounds, falling back to the stored calendar.

    There is no default, because one could silently reject all rows.
    """
    if args.first_day and args.last_day:
        return Calendar(args.first_day, args.last_day)
    snapshot = _open_warehouse(args).snapshot()
    if not has_star(snapshot):
        raise SystemExit(
            "the warehouse has no calendar yet: give --first-day and --last-day"
        )
    stored_calendar = get_stored_calendar(snapshot)
    return Calendar(
        args.first_day or stored_calendar.start, args.last_day or stored_calendar.end
    )


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)
