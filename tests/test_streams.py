"""Test that streaming results are independent of arrival order, failures and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderstar import DEFAULT_CALENDAR, Warehouse, plain_sql
from orderstar.catalog import QUERIES
from orderstar.plans import merge
from orderstar.plans.star_load import build_star, catch_up
from orderstar.schema import INPUT_SCHEMAS
from orderstar.sources.order_files import read_raw_lines
from orderstar.sources.pointer import Pointer
from orderstar.sources.warehouse import Update
from orderstar.streaming import loads, monitors, sink, stock
from orderstar.streaming.arrivals import read_landing_stream, replay
from tests.odd_inputs import generate_edge_case_tables
from tests.support import (
    HEADER,
    to_arrow_table,
    assert_matches_sql,
    fail_on_call,
    file_line,
    frame,
    in_order,
    collect_rows,
    collect_sorted_rows,
    fetch_sql_rows,
    staged,
    collect_star_content,
    write_inputs,
)

TABLES = generate_edge_case_tables(seed=3, size=300)


class Landing:
    """A landing directory for one input table and the streaming job that consumes it."""

    def __init__(self, landing_dir: Path, table: str, job, warehouse: Warehouse):
        landing_dir.mkdir()
        self.folder = landing_dir
        self.table = table
        self.job = job
        self.warehouse = warehouse

    def deliver(self, rows) -> None:
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            to_arrow_table(self.table, rows), self.folder / f"{file_index}.parquet"
        )

    def run(self) -> None:
        stream_df = read_landing_stream(
            self.warehouse.spark, str(self.folder), INPUT_SCHEMAS[self.table], 1
        )
        self.job(stream_df, self.warehouse).awaitTermination()


def run_stream_with_failures(landing: Landing, monkeypatch) -> None:
    """Stream three batches, restarting after one pre-commit and one post-commit failure."""
    rows = TABLES[landing.table]
    landing.deliver(rows[0::3])
    landing.run()
    for batch_index, target_cls, method_name in (
        (1, Update, "note"),
        (2, Pointer, "move"),
    ):
        landing.deliver(rows[batch_index::3])
        fail_on_call(monkeypatch, target_cls, method_name, 1)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            landing.run()
        landing.run()


@pytest.mark.parametrize(
    "table, job, result",
    [
        ("order_file_lines", loads.stream_file_ingest, loads.file_accounts),
        ("staging_orders", monitors.stream_daily_kpis, monitors.daily_kpis),
        (
            "staging_orders",
            monitors.stream_late_delivery_windows,
            monitors.late_delivery_windows,
        ),
        ("stock_snapshots", stock.stream_inventory_status, stock.live_stock),
    ],
)
def test_streams_process_rows_exactly_once_across_restarts(
    warehouse, tmp_path, monkeypatch, table, job, result
):
    run_stream_with_failures(
        Landing(tmp_path / "landing", table, job, warehouse), monkeypatch
    )
    input_dir = write_inputs(tmp_path / "whole", **TABLES)
    assert_matches_sql(
        result(warehouse.snapshot()),
        input_dir,
        plain_sql.load_statements()[job.__name__],
    )


def test_streaming_star_load_matches_full_build(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(sink, "BATCHES_PER_COMPACTION", 2)
    landing = Landing(
        tmp_path / "landing", "staging_orders", loads.stream_fact_load, warehouse
    )
    run_stream_with_failures(landing, monkeypatch)
    with Warehouse.scratch(spark).update() as full_build:
        build_star(full_build, frame(spark, TABLES["staging_orders"]))
    assert collect_star_content(warehouse.snapshot()) == collect_star_content(
        full_build
    )


def test_streaming_fact_matches_batch_with_one_to_one_surrogate_keys(spark, data_dir):
    input_dir = data_dir / "sf0.001"
    fact_df = QUERIES["stream_fact_load"](spark, str(input_dir))
    surrogate_keys = ["region_key", "shipping_mode_key"]
    columns = [
        name for name in fact_df.columns if name not in surrogate_keys
    ] + surrogate_keys
    batch_sql = f"""
        SELECT {", ".join(columns)} FROM ({plain_sql.load_statements()["fact_orders"]})
        JOIN (SELECT order_item_id, row_id FROM lines) USING (order_item_id)"""
    actual = collect_sorted_rows(fact_df, *columns)
    expected = in_order(fetch_sql_rows(input_dir, batch_sql))
    assert [row[:-2] for row in actual] == [row[:-2] for row in expected]
    for i in (-2, -1):
        key_pairs = {
            (stream_row[i], batch_row[i])
            for stream_row, batch_row in zip(actual, expected)
        }
        assert (
            len(key_pairs)
            == len(dict(key_pairs))
            == len({batch_key for _, batch_key in key_pairs})
        )


def test_superseded_lines_are_retracted_from_daily_kpis(warehouse, tmp_path):
    landing = Landing(
        tmp_path / "landing", "staging_orders", monitors.stream_daily_kpis, warehouse
    )
    unique_date_row = staged(12, order_item_id=2, order_date="1/1/2016 9:00")
    landing.deliver([staged(11, order_item_id=1, order_id=9), unique_date_row])
    landing.run()
    assert monitors.daily_kpis(warehouse.snapshot()).count() == 2
    landing.deliver([staged(1, sales=None), staged(2, sales=None)])
    landing.run()
    kpis_df = monitors.daily_kpis(warehouse.snapshot())
    assert collect_rows(kpis_df, "line_count", "order_count", "total_sales") == [
        (2, 1, None)
    ]


def test_long_running_stream_compacts_small_files(warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(merge, "MAX_FOLDERS", 1)
    landing = Landing(
        tmp_path / "landing", "staging_orders", monitors.stream_daily_kpis, warehouse
    )
    landing.deliver([staged(11)])
    landing.deliver([staged(12)])
    landing.run()
    assert len(warehouse.read("daily_kpi_lines").inputFiles()) == 1
    landing.deliver([staged(1, order_item_id=11), staged(13)])
    landing.run()
    assert collect_sorted_rows(warehouse.read("daily_kpi_lines"), "row_id") == [
        (1,),
        (12,),
        (13,),
    ]
    assert collect_rows(monitors.daily_kpis(warehouse.snapshot()), "line_count") == [
        (3,)
    ]


def test_new_order_files_are_ingested_exactly_once(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "files"
    landing_dir.mkdir()
    lines_by_file = {
        "monday.csv": [
            HEADER,
            file_line(1, order_city="Ülm"),
            b"cut off",
            file_line(2),
        ],
        "friday.csv": [HEADER, b"", file_line(2)],
    }
    for name, lines in lines_by_file.items():
        (landing_dir / name).write_bytes(b"\n".join(lines))
        for _ in range(2):
            stream_df = read_raw_lines(spark.readStream, str(landing_dir))
            loads.stream_file_ingest(stream_df, warehouse).awaitTermination()
    assert collect_sorted_rows(
        warehouse.read("staging"), "row_id", "order_item_id", "order_city"
    ) == [
        (2, 1, "Ülm"),
        (4, 2, "Varn"),
        (7, 2, "Varn"),
    ]
    assert collect_rows(warehouse.read("malformed_lines")) == [
        (3, "monday.csv", 3, b"cut off", "*:bad_layout")
    ]
    assert collect_sorted_rows(loads.file_accounts(warehouse.snapshot())) == [
        ("friday.csv", 2, 0, 1, 10),
        ("monday.csv", 1, 1, 2, 20),
    ]


def test_active_ingest_compacts_staging_between_incremental_star_loads(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(sink, "BATCHES_PER_COMPACTION", 2)
    landing_dir = tmp_path / "files"
    temp_file = tmp_path / "draft"
    landing_dir.mkdir()
    stream_df = read_raw_lines(spark.readStream, str(landing_dir))
    query = loads.stream_file_ingest(stream_df, warehouse, interval="100 milliseconds")
    try:
        for file_number in (1, 2, 3):
            temp_file.write_bytes(
                b"\n".join([HEADER, file_line(file_number), b"cut off"])
            )
            temp_file.rename(landing_dir / f"{file_number}.csv")
            query.processAllAvailable()
            if file_number != 2:
                with warehouse.update() as update:
                    catch_up(update, DEFAULT_CALENDAR)
    finally:
        query.stop()
    assert len(warehouse.read("staging").inputFiles()) == 2
    for table in ("staging", "fact_orders"):
        rows = collect_sorted_rows(warehouse.read(table), "row_id", "order_item_id")
        assert rows == [(2, 1), (5, 2), (8, 3)]
    assert warehouse.read("rejected_rows").isEmpty()


def test_stream_reprocesses_all_input_after_table_reset(warehouse, tmp_path):
    job = stock.stream_inventory_status
    landing = Landing(tmp_path / "landing", "stock_snapshots", job, warehouse)
    landing.deliver(TABLES["stock_snapshots"])
    landing.run()
    rows_before = collect_sorted_rows(warehouse.read("current_stock"))
    with warehouse.update() as update:
        update.create(stock.CURRENT_STOCK)
    landing.run()
    assert collect_sorted_rows(warehouse.read("current_stock")) == rows_before != []


@pytest.mark.parametrize("files", [1, 6])
def test_replay_emits_each_row_once_across_micro_batches(spark, tmp_path, files):
    source_df = spark.range(100, numPartitions=files)
    source_df.write.parquet(str(tmp_path / "table"))
    batches = []
    (
        replay(spark, str(tmp_path / "table"), source_df.schema, batches=3)
        .writeStream.foreachBatch(
            lambda batch_df, _: batches.append(collect_rows(batch_df))
        )
        .option("checkpointLocation", str(tmp_path / "progress"))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    assert len(batches) == 3
    assert sorted(sum(batches, [])) == collect_rows(source_df)
