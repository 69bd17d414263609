"""All-or-nothing data quality gate: each daily load is published or held back as a whole.

This is the strict alternative to row-level quarantine. A load is all staged rows with the same
``loaded_at``, and is validated independently.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.dates import DEFAULT_CALENDAR, Calendar
from orderstar.functions.measures import zero_if_null
from orderstar.operators.joins import lookup_join
from orderstar.schema import GEOGRAPHY_COLUMNS, ID_COLUMNS, STAGING, Table, build_schema
from orderstar.sources.scratch import materialize_as_parquet
from orderstar.sources.warehouse import Snapshot, Update
from orderstar.star.lines import any_null, with_dates, is_within_calendar

PUBLISHED_ROWS = Table("published_rows", STAGING.schema)
HELD_ROWS = Table("held_rows", build_schema(*STAGING.schema.names, "reason"))
LOAD_KEY = ["loaded_at"]
VIOLATIONS = ("null_key_rows", "bad_date_rows", "repeated_ids")


def validate_loads(
    staging: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each load's row count, ``VIOLATIONS`` counts and ``published`` flag."""
    has_bad_date = ~is_within_calendar(calendar).eqNullSafe(True)
    is_duplicate = F.col("order_item_id").isNotNull() & (F.col("rows") > 1)
    return (
        with_dates(staging)
        .groupBy("loaded_at", "order_item_id")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(any_null([*ID_COLUMNS, "shipping_mode"])).alias("null_keys"),
            F.count_if(has_bad_date).alias("bad_dates"),
        )
        .groupBy("loaded_at")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("null_keys").alias("null_key_rows"),
            F.sum("bad_dates").alias("bad_date_rows"),
            F.count_if(is_duplicate).alias("repeated_ids"),
        )
        .withColumn("published", F.greatest(*VIOLATIONS) == 0)
    )


def gated_load(
    update: Update, staging: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> None:
    """Validate loads that have new rows, and route them to ``published_rows`` or ``held_rows``.

    This is idempotent: every row ends up in exactly one of the two tables, however often it is
    passed in. A published load is retracted if a late-arriving row invalidates it. Validation
    results are stored in ``load_verdicts``, and held rows list their load's violations. Missing
    geography does not fail the load, but the affected row is held back.
    """
    results_table = Table("load_verdicts", validate_loads(staging, calendar).schema)
    update.create_missing(PUBLISHED_ROWS, HELD_ROWS, results_table)
    pending = _prepare_pending_rows(update, staging.selectExpr(*STAGING.schema.names))
    results = update.append("load_verdicts", validate_loads(pending, calendar))

    violations = F.concat_ws(
        ",", *[F.when(F.col(name) > 0, name) for name in VIOLATIONS]
    )
    reason = F.when(F.col("published"), "missing_geography").otherwise(violations)
    loads = results.select(*LOAD_KEY, "published", reason.alias("reason"))
    target = F.when(
        F.col("published") & ~any_null(GEOGRAPHY_COLUMNS), PUBLISHED_ROWS.name
    )
    update.append_routed(
        lookup_join(pending, loads, LOAD_KEY), target.otherwise(HELD_ROWS.name)
    )


def _prepare_pending_rows(update: Update, staging: DataFrame) -> DataFrame:
    """Return all rows to validate, and delete loads with late-arriving rows from the tables."""
    seen_loads = (
        update.read("load_verdicts")
        .select(*LOAD_KEY)
        .intersect(staging.select(*LOAD_KEY))
    )
    min_ts, max_ts = seen_loads.selectExpr(
        "min(loaded_at)::string", "max(loaded_at)::string"
    ).first()
    if min_ts is None:
        return staging

    seen_loads = materialize_as_parquet(seen_loads)
    existing = update.read(PUBLISHED_ROWS.name).union(
        update.read(HELD_ROWS.name).drop("reason")
    )
    existing = existing.filter(
        f"loaded_at BETWEEN TIMESTAMP_NTZ '{min_ts}' AND TIMESTAMP_NTZ '{max_ts}'"
    )
    late_rows = materialize_as_parquet(
        _filter_by_loads(staging, seen_loads).exceptAll(
            _filter_by_loads(existing, seen_loads)
        )
    )
    changed_loads = materialize_as_parquet(late_rows.select(*LOAD_KEY).distinct())
    if not changed_loads.isEmpty():
        for name in (PUBLISHED_ROWS.name, HELD_ROWS.name, "load_verdicts"):
            update.replace(
                name, _filter_by_loads(update.read(name), changed_loads, "left_anti")
            )
    return (
        _filter_by_loads(staging, seen_loads, "left_anti")
        .union(_filter_by_loads(existing, changed_loads))
        .union(late_rows)
    )


def _filter_by_loads(
    df: DataFrame, loads: DataFrame, how: str = "left_semi"
) -> DataFrame:
    return lookup_join(df, loads, LOAD_KEY, how).selectExpr(*df.columns)


def build_quality_gate_report(snapshot: Snapshot) -> DataFrame:
    """Return each load's validation result and its row count in the published table."""
    published_counts = snapshot.read(PUBLISHED_ROWS.name).groupBy("loaded_at").count()
    report = snapshot.read("load_verdicts").join(published_counts, "loaded_at", "left")
    return report.withColumn("published_rows", zero_if_null("count")).drop("count")
