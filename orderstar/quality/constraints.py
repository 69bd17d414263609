"""Key, not-null and type constraints. Parquet enforces none, so loads check before publishing."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from orderstar.functions.dates import Calendar
from orderstar.operators.joins import (
    SkewProfile,
    fits_broadcast,
    lookup_join,
    with_size_estimate,
)
from orderstar.operators.spellings import with_match_keys
from orderstar.schema import GEOGRAPHY_COLUMNS, LINE_NAME_COLUMNS, NAME_COLUMNS, Rules
from orderstar.sources.order_files import parse_lines
from orderstar.sources.scratch import materialize_as_parquet
from orderstar.sources.warehouse import Snapshot
from orderstar.star.lines import any_null, with_dates

# Natural key columns in staging for each fact-to-dimension relationship.
MEMBER_COLUMNS = {
    "shipping": ("shipping_mode",),
    "region": GEOGRAPHY_COLUMNS,
    "product": ("product_card_id",),
    "customer": ("customer_id",),
}


class ConstraintViolation(ValueError):
    """Raised when validation fails. ``violations`` maps (table, rule) to a violation count."""

    def __init__(self, violations: Mapping[tuple[str, str], int]):
        self.violations = dict(violations)
        messages = (
            f"{table}: {rule} ({count})" for (table, rule), count in violations.items()
        )
        super().__init__("; ".join(sorted(messages)))


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name, null_count, row_count`` for each column, using a single scan."""
    null_counts = [f"count_if({name} IS NULL) AS {name}" for name in columns]
    return (
        df.selectExpr("count(*) AS row_count", *null_counts)
        .unpivot("row_count", list(columns), "column_name", "null_count")
        .select("column_name", "null_count", "row_count")
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the non-null keys that appear more than once, with their ``row_count``."""
    counts = (
        df.filter(~any_null(keys)).groupBy(*keys).agg(F.count("*").alias("row_count"))
    )
    return counts.filter("row_count > 1")


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with row and version counts; one version means exact duplicates.

    Versions are compared exactly, on all columns. A first pass over the key columns finds the
    duplicates. If those keys fit in a broadcast, only their rows are shuffled at full width.
    """
    duplicate_keys = with_size_estimate(find_duplicate_keys(df, keys).select(*keys))
    candidates = df.filter(~any_null(keys))
    if fits_broadcast(duplicate_keys):
        candidates = lookup_join(candidates, duplicate_keys, keys, "left_semi")
    return (
        candidates.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(*keys)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("version_count"))
        .filter("row_count > 1")
    )


def check_foreign_keys(
    staging: DataFrame, reference_df: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return ``row_id, relationship, order_item_id`` for each foreign key violation in staging.

    ``reference_df`` holds the staged rows that the dimensions were built from. Nulls and invalid
    dates are handled by other checks. The distinct keys of all relationships are compared first,
    so the rows are joined once, and only to the missing keys.
    """
    join_keys = ["relationship", "member"]
    key_counts = materialize_as_parquet(
        _explode_members(staging)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("row_count"))
    )
    dimension_keys = _explode_members(reference_df).select(*join_keys).distinct()
    missing_keys = with_size_estimate(
        key_counts.join(dimension_keys, join_keys, "left_anti").select(*join_keys)
    )
    skew_profile = SkewProfile(key_counts, join_keys, weight="row_count")
    orphans = lookup_join(
        _explode_members(staging), missing_keys, join_keys, "left_semi", skew_profile
    )
    date_conditions = {
        "order_date": ~calendar.covers("order_day"),
        "ship_date": ~calendar.covers("ship_day"),
    }
    out_of_range = with_dates(staging).withColumn(
        "relationship", explode_true_conditions(date_conditions)
    )
    columns = ["row_id", "relationship", "order_item_id"]
    return orphans.select(*columns).union(out_of_range.select(*columns)).distinct()


def _explode_members(staging: DataFrame) -> DataFrame:
    """Emit each staged row once per ``relationship`` whose ``member`` key contains no nulls."""
    member_exprs = [
        f"'{relationship}', array({', '.join(columns)})::array<string>"
        for relationship, columns in MEMBER_COLUMNS.items()
    ]
    stack_expr = f"stack({len(member_exprs)}, {', '.join(member_exprs)}) AS (relationship, member)"
    exploded = with_match_keys(staging, LINE_NAME_COLUMNS).selectExpr(
        "row_id", "order_item_id", stack_expr
    )
    return exploded.filter("size(array_compact(member)) = size(member)")


def check_text_limits(
    tables: Mapping[str, DataFrame], rules: Mapping[str, Rules]
) -> DataFrame:
    """Return value count, longest length and rows at or over the limit per length-limited column.

    Lengths are measured in code points, without trimming.
    """

    def summarize_table(table: str) -> DataFrame:
        column_stats = [
            f"""struct('{table}' AS table_name, '{name}' AS column_name, {limit} AS max_length,
                       count({name}) AS value_count,
                       max(length({name})) AS longest_length,
                       count_if(length({name}) = {limit}) AS at_limit_rows,
                       count_if(length({name}) > {limit}) AS too_long_rows)"""
            for name, limit in rules[table].text_limits.items()
        ]
        stats_df = tables[table].selectExpr(
            f"array({', '.join(column_stats)}) AS columns"
        )
        return stats_df.select(F.inline("columns"))

    return reduce(DataFrame.union, map(summarize_table, tables))


def explode_true_conditions(conditions: Mapping[str, Column]) -> Column:
    """Explode into one row per true condition, containing the condition's name."""
    matched_names = F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
    return F.explode(F.split(F.nullif(matched_names, F.lit("")), ","))


def check_column_domains(lines: DataFrame) -> DataFrame:
    """Return each order file field that violates its column's domain, with the reason.

    A line that can't be split into its fields is reported once, under the column ``*``.
    """
    problems = F.explode(F.split(F.nullif("problems", F.lit("")), ","))
    return (
        parse_lines(lines)
        .select("line_id", "file_name", problems.alias("found"))
        .select(
            "line_id",
            F.substring_index("found", ":", 1).alias("column_name"),
            "file_name",
            F.substring_index("found", ":", -1).alias("problem"),
        )
    )


def find_rule_violations(
    snapshot: Snapshot,
    tables: Iterable[str],
    subsets: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return ``table_name, rule, violations`` for each stored rule that the tables violate.

    Both outgoing and incoming foreign keys are checked. A violation is a null, a duplicate key
    value or a key value without a dimension row. For tables in ``subsets``, only the supplied
    rows are checked, such as those near a batch's keys.
    """

    def read_table(name: str) -> DataFrame:
        return subsets[name] if subsets and name in subsets else snapshot.read(name)

    tables = set(tables)
    violation_dfs = [
        *_find_null_violations(snapshot, read_table, tables),
        *_find_key_violations(snapshot, read_table, tables),
    ]
    empty_df = snapshot.spark.sql("SELECT '' AS broken LIMIT 0")
    counts = reduce(DataFrame.union, violation_dfs, empty_df).groupBy("broken").count()
    return counts.selectExpr(
        "substring_index(broken, ':', 1) AS table_name",
        "substring_index(broken, ':', -1) AS rule",
        "count AS violations",
    )


def require_valid(
    snapshot: Snapshot,
    tables: Iterable[str],
    subsets: Mapping[str, DataFrame] | None = None,
) -> None:
    """Raise ``ConstraintViolation`` if the tables violate any rule."""
    if violations := find_rule_violations(snapshot, tables, subsets).collect():
        raise ConstraintViolation(
            {(row.table_name, row.rule): row.violations for row in violations}
        )


def _find_null_violations(
    snapshot: Snapshot, read_table: Callable, tables: set[str]
) -> Iterator[DataFrame]:
    """Emit ``table:rule`` per null. Parquet statistics let the scan skip null-free row groups."""
    for table in tables:
        if required_columns := snapshot.rules(table).not_null:
            null_conditions = {
                f"{table}:not null {name}": F.isnull(name) for name in required_columns
            }
            yield read_table(table).filter(any_null(required_columns)).select(
                explode_true_conditions(null_conditions)
            )


def _find_key_violations(
    snapshot: Snapshot, read_table: Callable, tables: set[str]
) -> Iterator[DataFrame]:
    """Emit ``table:rule`` for each duplicate key value or orphaned foreign key value.

    All keys are checked in one aggregation, so each table is read once. Partial aggregation
    reduces a hot key to one row per task, whereas an anti-join would shuffle all of its rows.
    """
    foreign_keys = [
        (table, key)
        for table in list(snapshot.tables)
        for key in snapshot.rules(table).foreign_keys
        if {table, key.target} & tables
    ]
    involved_tables = sorted(tables | {key.target for _, key in foreign_keys})
    unique_keys = [
        (table, column)
        for table in involved_tables
        for column in snapshot.rules(table).keys
    ]

    specs_by_table = defaultdict(list)
    violation_conditions = {}
    for key_no, (table, column) in enumerate(unique_keys):
        specs_by_table[table].append((column, key_no, 0))
        if table in tables:
            violation_conditions[f"{table}:unique {column}"] = F.expr(
                f"key_no = {key_no} AND holders > 1"
            )
    for bit, (table, (relationship, column, target)) in enumerate(foreign_keys):
        key_no = unique_keys.index((target, snapshot.rules(target).primary_key))
        specs_by_table[table].append((column, key_no, 1 << bit))
        is_missing = F.expr(f"holders = 0 AND bit_get(used_by, {bit}) = 1")
        violation_conditions[f"{table}:foreign key {relationship}"] = is_missing

    if key_value_dfs := [
        _explode_key_values(read_table(table), specs)
        for table, specs in specs_by_table.items()
    ]:
        yield (
            reduce(DataFrame.union, key_value_dfs)
            .groupBy("key_no", "number", "text")
            .agg(
                F.expr("count_if(used_by = 0) AS holders"),
                F.bit_or("used_by").alias("used_by"),
            )
            .filter("holders != 1")
            .select(explode_true_conditions(violation_conditions))
        )


def _explode_key_values(
    df: DataFrame, key_specs: Sequence[tuple[str, int, int]]
) -> DataFrame:
    """Unpivot each ``(column, key_no, used_by)`` spec into non-null ``number`` or ``text`` rows."""
    value_exprs = []
    for column, key_no, used_by in key_specs:
        is_integral = isinstance(df.schema[column].dataType, IntegralType)
        number, text = (column, "NULL") if is_integral else ("NULL", column)
        value_exprs.append(f"{key_no}, {used_by}L, bigint({number}), string({text})")
    name_columns = [column for column, _, _ in key_specs if column in NAME_COLUMNS]
    stack_expr = f"stack({len(value_exprs)}, {', '.join(value_exprs)}) AS (key_no, used_by, number, text)"
    return (
        with_match_keys(df, name_columns)
        .selectExpr(stack_expr)
        .dropna("all", subset=["number", "text"])
    )
