"""End-to-end tests for the command-line interface."""

import json

import pyarrow.parquet as pq
import pytest

from orderstar.catalog import QUERIES
from orderstar.cli import main
from tests.support import (
    HEADER,
    to_arrow_table,
    file_line,
    collect_rows,
    staged,
    write_inputs,
)

YEAR_ARGS = ("--first-day", "2016-01-01", "--last-day", "2016-12-31")


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, exit_code=0):
        assert main([str(arg) for arg in args]) == exit_code
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def files(tmp_path):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    lines = [
        HEADER,
        file_line(1, market="Télumbra"),
        file_line(2, delivery_status="ON TÍME"),
    ]
    (input_dir / "a.csv").write_bytes(b"\n".join(lines))
    return input_dir


def test_individual_commands_build_query_and_validate_warehouse(
    spark, run, warehouse, files, tmp_path
):
    root = warehouse.root
    run("create", root)
    run("load", root, files)
    run("build", root, *YEAR_ARGS)
    (files / "b.csv").write_bytes(b"\n".join([HEADER, file_line(3, market="TELUMBRA")]))
    run("ingest", root, files)
    run("build", root)
    run("compact", root, "fact_orders")
    assert run("validate", root) == ""
    assert "|dim_date|12|date_key|0|366|" in run("describe", root).replace(" ", "")
    assert spark.read.parquet(*run("paths", root, "fact_orders").split()).count() == 3

    statement = """
        SELECT count_if(market = 'telumbra') AS in_market, count(DISTINCT delivery_status) AS kinds
        FROM fact_orders JOIN dim_region USING (region_key)"""
    run("sql", root, statement, "--output", tmp_path / "answer")
    assert collect_rows(spark.read.parquet(str(tmp_path / "answer"))) == [(2, 1)]

    run("build", root, "--rebuild", "--fit-calendar")
    assert [warehouse.read(name).count() for name in ("dim_date", "fact_orders")] == [
        5,
        3,
    ]

    with warehouse.update() as update:
        update.append("dim_shipping", update.read("dim_shipping"))
    assert "dim_shipping: unique shipping_mode_key" in run(
        "validate", root, exit_code=1
    )


def test_build_reads_external_staging_and_extends_date_range(
    run, warehouse, files, tmp_path
):
    staging_args = ("--staging", tmp_path / "intake")
    run("load", tmp_path / "intake", files)
    run(
        "build",
        warehouse.root,
        *staging_args,
        "--first-day",
        "2016-01-01",
        "--last-day",
        "2016-01-06"
    )
    assert warehouse.read("fact_orders").isEmpty()
    run("build", warehouse.root, *staging_args, "--last-day", "2016-01-31")
    counts = dict(collect_rows(warehouse.read("star_row_counts")))
    assert (counts["staging"], counts["dim_date"], counts["fact_orders"]) == (2, 31, 2)


def test_run_command_executes_full_pipeline(run, warehouse, files):
    with pytest.raises(SystemExit, match="--first-day"):
        run("run", warehouse.root, files)
    stages = json.loads(run("run", warehouse.root, files, *YEAR_ARGS))
    assert list(stages) == ["create", "load", "build", "report"]
    assert "|monthly_sales|1|20.00|" in run("reports", warehouse.root).replace(" ", "")


def test_downstream_commands_run_on_built_warehouse(run, warehouse, files, tmp_path):
    def run_on_warehouse(command, *args):
        return run(command, warehouse.root, *args).replace(" ", "")

    feeds_dir = write_inputs(tmp_path / "feeds", line_supplier=[(1, 5, "Tolmar")])
    run("load", warehouse.root, files)
    run("build", warehouse.root, *YEAR_ARGS)
    assert "|2016-01|10.00|2.00|1|" in run_on_warehouse(
        "report", "monthly_sales", "--markets", "TELUMBRA"
    )
    assert "|5|Tolmar|1|" in run_on_warehouse(
        "report", "supplier_ratings", "--feeds", feeds_dir
    )
    with pytest.raises(ValueError, match="needs the inputs line_supplier"):
        run_on_warehouse("report", "supplier_ratings")

    statement = """
        SELECT max(Year_Num), max(MonthName_Val), sum(OrderItemQuantity)
        FROM FactOrders JOIN DimDate ON DateKey = ShipDateKey WHERE WeekdayName = 'saturday'"""
    assert "|2016|January|2|" in run_on_warehouse("sql", statement, "--camel-case")
    assert "|2|0|0|0|true|2|" in run_on_warehouse("gate")
    assert "|purchase|2|0.0|" in run_on_warehouse("replenish", feeds_dir)
    assert "|184|" in run_on_warehouse("train", "sales_forecast", "2016-02-01")
    run_on_warehouse("correct")
    run_on_warehouse("cluster")
    assert warehouse.read("latest_lines").count() == 2
    assert warehouse.read("customer_clusters").count() == 1


def test_stream_processes_available_files_and_stops(run, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    pq.write_table(
        to_arrow_table("staging_orders", [staged(1), staged(2)]),
        landing_dir / "a.parquet",
    )
    run("stream", warehouse.root, "daily_kpis", landing_dir, *YEAR_ARGS)
    assert collect_rows(warehouse.read("daily_kpis"), "line_count", "order_count") == [
        (2, 1)
    ]
    assert "daily_kpis" in run("describe", warehouse.root)


def test_validate_rejects_missing_warehouse(run, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        run("validate", tmp_path / "elsewhere")


def test_lists_and_runs_catalog_queries(run, data_dir):
    assert [line.split()[0] for line in run("queries").splitlines()] == list(QUERIES)
    assert "fact_orders" in run("query", "create_warehouse", data_dir / "sf0.001")
