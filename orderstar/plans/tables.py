"""Create, append to, reload and compact warehouse tables."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StructField, StructType

from orderstar.quality.constraints import require_valid
from orderstar.schema import CORE_TABLES, SUPPORT_TABLES, TEXT, Table
from orderstar.session import run_concurrently
from orderstar.sources.warehouse import SchemaMismatch, Snapshot, Update

INVALID_VALUE_MESSAGE = "a value doesn't fit the column"

# CamelCase names that keep an underscore.
CAMEL_CASE_OVERRIDES = {
    "staging": "Staging_Orders",
    "year_num": "Year_Num",
    "quarter_num": "Quarter_Num",
    "month_num": "Month_Num",
    "month_name_val": "MonthName_Val",
    "day_num": "Day_Num",
    "weekday_num": "Weekday_Num",
}


def create_warehouse(update: Update, tables: Sequence[Table] = CORE_TABLES) -> None:
    """Reset the warehouse to empty staging, star and quarantine tables with their constraints.

    All other tables are dropped, since they were derived from the old data. An empty Parquet file
    is written for each of ``tables``.
    """
    update.tables.clear()
    update.create_missing(*tables, *SUPPORT_TABLES)
    run_concurrently(
        update.spark, *[partial(update.write_schema, table.name) for table in tables]
    )


def describe_tables(snapshot: Snapshot, table_names: Sequence[str]) -> DataFrame:
    """Summarise each table's columns, keys and row count. Metadata columns aren't counted."""

    def describe(name: str) -> DataFrame:
        table = Table(name, snapshot.schema(name), snapshot.rules(name))
        return snapshot.read(name).agg(
            F.lit(name).alias("table_name"),
            F.lit(len(table.columns)).alias("column_count"),
            F.lit(table.rules.primary_key).cast(TEXT).alias("primary_key"),
            F.lit(len(table.rules.foreign_keys)).alias("foreign_key_count"),
            F.count("*").alias("row_count"),
        )

    return reduce(DataFrame.unionByName, map(describe, table_names))


def create_views(snapshot: Snapshot, camel_case: bool = False) -> None:
    """Register every table as a temp view with case- and accent-insensitive string collation.

    Set ``camel_case`` for SQL that expects names such as FactOrders and OrderDateKey.
    """

    def format_name(name: str) -> str:
        return (
            CAMEL_CASE_OVERRIDES.get(name, name.title().replace("_", ""))
            if camel_case
            else name
        )

    for name in snapshot.tables:
        string_columns = [
            field.name for field in snapshot.schema(name) if field.dataType == TEXT
        ]
        collated = {
            column: F.collate(column, "UNICODE_CI_AI") for column in string_columns
        }
        view = snapshot.read(name).withColumns(collated)
        view.toDF(*map(format_name, view.columns)).createOrReplaceTempView(
            format_name(name)
        )


def append_table(update: Update, name: str, rows: DataFrame) -> None:
    """Append rows to a table without deduplicating or modifying existing rows.

    Appends nothing and raises ``SchemaMismatch`` or ``ConstraintViolation`` if the rows fail
    ``conform_to_schema`` or would violate the table's constraints.
    """
    _write_and_validate(update, name, rows, update.append)


def reload_table(update: Update, name: str, rows: DataFrame) -> None:
    """Overwrite a table's data, preserving its schema and constraints.

    Keeps the old data and raises the same errors as ``append_table`` if the rows fail
    ``conform_to_schema`` or would violate the table's constraints or a foreign key referencing it.
    """
    _write_and_validate(update, name, rows, update.replace)


def _write_and_validate(
    update: Update,
    name: str,
    rows: DataFrame,
    write: Callable[[str, DataFrame], object],
) -> None:
    try:
        with update.undo_on_error(name):
            write(
                name,
                conform_to_schema(
                    rows, update.schema(name), update.rules(name).text_limits
                ),
            )
            require_valid(update, [name])
    except SparkRuntimeException as error:
        if INVALID_VALUE_MESSAGE in str(error):
            raise SchemaMismatch(
                error.getMessageParameters()["errorMessage"]
            ) from error
        raise


def compact_table(update: Update, name: str, settled: int = 0) -> None:
    """Compact a table into fewer, larger files, skipping its first ``settled`` folders."""
    if folders := update.folders(name)[settled:]:
        update.replace(name, update.read(name, folders).hint("rebalance"), folders)


def conform_to_schema(
    rows: DataFrame, schema: StructType, max_lengths: Mapping[str, int]
) -> DataFrame:
    """Match columns to a schema by name and cast them to its types.

    Missing or unknown columns raise ``SchemaMismatch`` immediately. Invalid values fail the job
    that reads them, so validation needs no extra pass. Excess decimal places are rounded.
    """
    if sorted(rows.columns) != sorted(schema.names):
        missing = [name for name in schema.names if name not in rows.columns]
        unknown = [name for name in rows.columns if name not in schema.names]
        raise SchemaMismatch(f"missing columns {missing}, unknown columns {unknown}")
    source_schema = rows.schema
    cast_columns = {
        field.name: _cast_or_raise(
            source_schema[field.name], field, max_lengths.get(field.name)
        )
        for field in schema
        if source_schema[field.name].dataType != field.dataType
        or field.name in max_lengths
    }
    try:
        return rows.withColumns(cast_columns).selectExpr(*schema.names)
    except AnalysisException as error:
        raise SchemaMismatch(error.getMessage()) from error


def _cast_or_raise(
    source: StructField, target: StructField, max_length: int | None
) -> Column:
    name = source.name
    cast_expr = f"try_cast({name} AS {target.dataType.simpleString()})"
    error_conditions = [f"{name} IS NOT NULL AND {cast_expr} IS NULL"]
    if isinstance(source.dataType, FractionalType) and isinstance(
        target.dataType, IntegralType
    ):
        error_conditions.append(f"{cast_expr} != {name}")
    if max_length is not None:
        error_conditions.append(f"length({cast_expr}) > {max_length}")
    error_expr = F.raise_error(f"{INVALID_VALUE_MESSAGE} {name}")
    return F.when(F.expr(" OR ".join(error_conditions)), error_expr).otherwise(
        F.expr(cast_expr)
    )
