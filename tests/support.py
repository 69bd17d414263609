"""Helpers for building test inputs and comparing results. All names and values are synthetic."""

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType

from orderstar.plain_sql import with_shared_ctes
from orderstar.plans.star_load import LOADED_TABLES
from orderstar.schema import (
    COLUMN_TYPES,
    GEOGRAPHY_COLUMNS,
    INPUT_SCHEMAS,
    SOURCE_COLUMNS,
)
from orderstar.sources.warehouse import Snapshot
from orderstar.star.model import join_fact_to_dimensions

# A valid, self-consistent order line. The email address and password are fake.
DEFAULT_LINE = {
    "loaded_at": datetime(2016, 1, 10, 4),
    "payment_type": "Card",
    "days_for_shipping_real": 4,
    "days_for_shipment_scheduled": 4,
    "benefit_per_order": "2.00",
    "sales_per_customer": "10.00",
    "delivery_status": "On time",
    "late_delivery_risk": 0,
    "category_id": 1,
    "category_name": "Storage",
    "customer_city": "Varn",
    "customer_country": "Belgriar",
    "customer_email": "nobody@post.example",
    "customer_fname": "Ana",
    "customer_id": 1,
    "customer_lname": "Ruiz",
    "customer_password": "masked",
    "customer_segment": "Household",
    "customer_state": "Kel",
    "customer_street": "1 Quay",
    "customer_zipcode": "00123",
    "department_id": 1,
    "department_name": "Home",
    "latitude": "1.5",
    "longitude": "-2.5",
    "market": "Norvalia",
    "order_city": "Varn",
    "order_country": "Belgriar",
    "order_customer_id": 1,
    "order_date": "1/5/2016 3:07",
    "order_id": 1,
    "order_item_cardprod_id": 1,
    "order_item_discount": "0.00",
    "order_item_discount_rate": "0",
    "order_item_product_price": "10.00",
    "order_item_profit_ratio": "0.2",
    "order_item_quantity": 1,
    "sales": "10.00",
    "order_item_total": "10.00",
    "order_profit_per_order": "2.00",
    "order_region": "Coast",
    "order_state": "Kel",
    "order_status": "Fulfilled",
    "order_zipcode": None,
    "product_card_id": 1,
    "product_category_id": 1,
    "product_description": None,
    "product_image": "https://img.shop.example/1",
    "product_name": "Crate",
    "product_price": "10.00",
    "product_status": 0,
    "shipping_date": "1/9/2016 3:07",
    "shipping_mode": "Ground",
}


def staged(row_id: int, **values) -> dict:
    """Build a staging row from ``DEFAULT_LINE`` with the given overrides."""
    row = {"row_id": row_id, "order_item_id": row_id, **DEFAULT_LINE, **values}
    return {
        name: Decimal(value) if value is not None and _is_decimal(name) else value
        for name, value in row.items()
    }


def _is_decimal(column: str) -> bool:
    return isinstance(COLUMN_TYPES[column], DecimalType)


def file_line(order_item_id: int | str = 1, **fields) -> bytes:
    """Encode ``DEFAULT_LINE`` as a Latin-1 CSV line, writing field overrides verbatim."""
    values = {"order_item_id": order_item_id, **DEFAULT_LINE, **fields}
    csv_fields = [
        r"\N" if values[name] is None else str(values[name]) for name in SOURCE_COLUMNS
    ]
    return ",".join(csv_fields).encode("latin-1")


HEADER = ",".join(SOURCE_COLUMNS).encode()


def to_arrow_table(name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    schema = to_arrow_schema(INPUT_SCHEMAS[name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def frame(
    spark: SparkSession, rows: Iterable[dict | tuple], name="staging_orders"
) -> DataFrame:
    """Create a DataFrame from rows using the named input table's schema."""
    return spark.createDataFrame(to_arrow_table(name, rows), INPUT_SCHEMAS[name])


def write_inputs(input_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all input tables to ``input_dir`` as Parquet. Omitted tables are written empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), input_dir / f"{name}.parquet"
        )
    return str(input_dir)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values, nulls first, using float values as tiebreakers."""

    def sort_key(row: tuple) -> list:
        exact_values = [0 if isinstance(value, float) else value for value in row]
        return [(value is not None, value) for value in (*exact_values, *row)]

    return sorted(rows, key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return in_order(collect_rows(df, *columns))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in order and value, within a small tolerance for floats."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan once ``df`` has been executed."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle bytes written by its jobs."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_write() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    before = get_total_shuffle_write()
    action()
    return get_total_shuffle_write() - before


def measure_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of rows its jobs read from files."""
    context = spark.sparkContext._jsc.sc()
    gateway = spark.sparkContext._gateway

    def get_input_records_by_stage() -> dict[int, int]:
        context.listenerBus().waitUntilEmpty()
        empty_args = (
            gateway.new_array(gateway.jvm.double, 0),
            gateway.jvm.java.util.ArrayList(),
        )
        stage_list = context.statusStore().stageList(None, False, False, *empty_args)
        stages = map(stage_list.apply, range(stage_list.size()))
        return {stage.stageId(): stage.inputRecords() for stage in stages}

    before = get_input_records_by_stage()
    action()
    return sum(
        count
        for stage_id, count in get_input_records_by_stage().items()
        if stage_id not in before
    )


def collect_star_content(snapshot: Snapshot) -> dict[str, list[tuple]]:
    """Collect every table written by a load, replacing surrogate keys with natural keys."""
    tables = {table.name: snapshot.read(table.name) for table in LOADED_TABLES}
    tables["fact_orders"] = join_fact_to_dimensions(
        snapshot, region=GEOGRAPHY_COLUMNS, shipping=["shipping_mode"]
    )
    surrogate_keys = ["region_key", "shipping_mode_key"]
    return {
        name: collect_sorted_rows(df.drop(*surrogate_keys))
        for name, df in tables.items()
    }


def fail_on_call(monkeypatch, target, name: str, call_number: int) -> list[tuple]:
    """Patch a function to raise after its nth call completes, simulating an interrupted job.

    Return the list that records each call's positional arguments.
    """
    original, calls = getattr(target, name), []

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        calls.append(args)
        if len(calls) == call_number:
            raise InterruptedError
        return result

    monkeypatch.setattr(target, name, wrapper)
    return calls


def run_sql(
    input_dir: str | Path, statement: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a statement in DuckDB and return its schema (with Spark type names) and rows."""
    spark_types = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}
    with duckdb.connect() as conn:
        for name in INPUT_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{input_dir}/{name}.parquet')"
            )
        result = conn.sql(statement)
        types = [
            spark_types.get(str(dtype).lower(), str(dtype).lower())
            for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def fetch_sql_rows(input_dir: str | Path, query: str) -> list[tuple]:
    """Return the rows of a query that may reference shared CTEs such as ``lines``."""
    return run_sql(input_dir, with_shared_ctes(query))[1]


def assert_matches_sql(
    df: DataFrame, input_dir: str | Path, statement: str, ordered: bool = False
) -> None:
    """Assert that ``df`` has the same columns, types and rows as the SQL statement's result."""
    columns, rows = run_sql(input_dir, statement)
    assert df.dtypes == columns
    normalize = list if ordered else in_order
    assert_same_rows(normalize(collect_rows(df)), normalize(rows))


def run_cases_concurrently(
    request, run_case: Callable[[str], object]
) -> dict[str, Future]:
    """Call ``run_case`` with the ``name`` of each selected test that uses the calling fixture.

    A query on a few rows uses about one core, so running cases concurrently saves most of the
    runtime. Return futures keyed by name, so each test fails independently on ``result()``.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_case, name) for name in names}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# Disable auto-broadcast joins and partition coalescing so small inputs are planned like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
