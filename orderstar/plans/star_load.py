"""Full and incremental loads of the star schema from staging.

A full load merges a single batch into truncated tables. Both modes therefore produce the same
tables apart from surrogate key values, and incremental batches can follow a full load. In both
modes, new rows are validated and row counts refreshed before anything is committed.
"""

import logging
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.dates import DEFAULT_CALENDAR, Calendar
from orderstar.operators.joins import fits_broadcast, with_size_estimate
from orderstar.plans.audit import LOAD_AUDIT, record_audit
from orderstar.plans.merge import (
    MergeResult,
    compute_key_spans,
    merge,
    prune_by_batch_keys,
    compute_spans_per_key,
)
from orderstar.plans.name_load import NAME_KEYED_DIMENSIONS, NameLoadResult, load_names
from orderstar.plans.staging_load import consume_new_batches
from orderstar.plans.totals import table_totals
from orderstar.quality.constraints import require_valid
from orderstar.quality.profiling import count_distinct_names
from orderstar.schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIMENSIONS,
    FACT_ORDERS,
    NAME_SPELLINGS,
    PII_COLUMNS,
    REJECTED_ROWS,
    NON_PII_COLUMNS,
    STAGING,
    STAR_TABLES,
    Table,
)
from orderstar.session import run_concurrently
from orderstar.sources.scratch import materialize_as_parquet
from orderstar.sources.warehouse import Snapshot, Update, Warehouse
from orderstar.star import dimensions
from orderstar.star.dimensions import NameUsage
from orderstar.star.fact import build_fact_rows
from orderstar.star.lines import (
    LINE_KEY,
    OUTSIDE_CALENDAR,
    REPEATED_ID,
    rejected_rows,
    find_reject_candidates,
)
from orderstar.star.model import get_stored_calendar

log = logging.getLogger(__name__)

LOADED_TABLES = (FACT_ORDERS, *DIMENSIONS, NAME_SPELLINGS, REJECTED_ROWS)
MEMBER_TABLES = (DIM_CUSTOMER, DIM_PRODUCT)


def load_calendar(update: Update, calendar: Calendar) -> None:
    """Append the dates in ``calendar`` that are missing from the date dimension."""
    update.create_missing(DIM_DATE)
    dates = dimensions.date_spine(update.spark, calendar)
    if has_star(update):
        dates = dates.filter(~get_stored_calendar(update).covers("full_date"))
    update.append("dim_date", dimensions.dim_date(dates))
    update.note(
        "dim_date", bounds=[calendar.start.isoformat(), calendar.end.isoformat()]
    )


def has_star(snapshot: Snapshot) -> bool:
    return "bounds" in snapshot.notes("dim_date")


def build_star(
    update: Update, staging: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> None:
    """Rebuild the five dimensions and the fact table from staging.

    Rows excluded from the fact table go to ``rejected_rows``. The new tables are validated against
    all their constraints, and ``star_row_counts`` and ``star_geo_cardinality`` summarise the load.
    """
    update.create_missing(*LOADED_TABLES)
    for table in LOADED_TABLES:
        update.truncate(table.name)
    name_usage, lines = _merge_star(update, staging, calendar)
    get_rejected = partial(
        rejected_rows, staging, calendar, lines.added, lines.contested
    )
    run_concurrently(
        update.spark,
        lambda: update.append("rejected_rows", get_rejected()),
        lambda: _validate_and_record_counts(
            update, name_usage.row_count, {"fact_orders": lines.added}
        ),
    )


def merge_batch(
    update: Update,
    batch: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
    history: DataFrame | None = None,
    rereadable: bool = False,
) -> None:
    """Merge staged rows into the star schema. The merge is idempotent and order-independent.

    A row with higher precedence replaces the stored order line, customer, product or name
    spelling. A replaced line is quarantined with its full record from ``history``, which holds all
    rows staged so far, including this batch. If ``history`` is omitted, the batch is appended to
    the warehouse's staging table with PII columns nulled, and that table is used instead.
    ``calendar`` applies only if none is stored yet.

    Set ``rereadable`` if the batch is immutable and cheap to rescan, such as whole Parquet files.
    It is then merged concurrently with the staging write instead of being read back from staging.
    """
    update.create_missing(*LOADED_TABLES)
    if history is not None:
        _, lines = _merge_star(update, batch, calendar)
    elif rereadable:
        batch, (_, lines) = run_concurrently(
            update.spark,
            partial(_append_to_staging, update, batch),
            partial(_merge_star, update, batch, calendar),
        )
    else:
        batch = _append_to_staging(update, batch)
        _, lines = _merge_star(update, batch, calendar)
    _quarantine_and_validate(update, batch, lines, history)


def merge_dimensions(
    update: Update, batch: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> None:
    """Merge a batch of staged rows into the five dimensions, preserving existing surrogate keys."""
    update.create_missing(*LOADED_TABLES)
    run_concurrently(
        update.spark,
        lambda: _assign_surrogate_keys(update, batch, calendar).store_dimensions(),
        lambda: _merge_members(update, batch),
    )


def extend_calendar(update: Update, calendar: Calendar, history: DataFrame) -> None:
    """Extend the date dimension and backfill the quarantined rows that are now in range.

    The result matches a full load on the new calendar, except that existing keys are preserved.
    Rows are read from the quarantine table; see ``merge_batch`` for ``history``. Raises
    ``ValueError`` if the new bounds exclude a stored date. Unchanged bounds are a no-op.
    """
    current = get_stored_calendar(update)
    if calendar.start > current.start or calendar.end < current.end:
        raise ValueError(
            f"the calendar must keep the days from {current.start} to {current.end}"
        )
    if calendar == current:
        return
    quarantine = update.read("rejected_rows")
    is_out_of_range = F.col("reason") == OUTSIDE_CALENDAR
    retry_rows = quarantine.filter(is_out_of_range).drop("reason")
    load_calendar(update, calendar)
    lines, _ = run_concurrently(
        update.spark,
        lambda: _merge_lines(update, retry_rows),
        lambda: update.replace("rejected_rows", quarantine.filter(~is_out_of_range)),
    )
    _quarantine_and_validate(update, retry_rows, lines, history)


def incremental_star_load(
    warehouse: Warehouse,
    batches: Iterable[tuple[str, DataFrame]],
    calendar: Calendar = DEFAULT_CALENDAR,
    audited: bool = False,
    rereadable: bool = False,
) -> None:
    """Merge and commit named batches one at a time, skipping those already loaded.

    If ``audited`` is set, each batch is committed together with its audit records.
    See ``merge_batch`` for ``rereadable``.
    """
    with warehouse.update() as update:
        update.create_missing(*LOADED_TABLES, *[LOAD_AUDIT] * audited)
    for name, batch in batches:
        with warehouse.update() as update:
            loaded_batches = update.notes("fact_orders").get("batches", [])
            if name in loaded_batches:
                log.info("batch %s is loaded already", name)
                continue
            merge_batch(update, batch, calendar, rereadable=rereadable)
            if audited:
                record_audit(update, name)
            update.note("fact_orders", batches=[*loaded_batches, name])


def catch_up(
    update: Update,
    calendar: Calendar | None = None,
    rebuild: bool = False,
    source: Snapshot | None = None,
) -> None:
    """Sync the star schema with the staging table in its own warehouse, or in ``source``.

    The first call requires ``calendar`` and runs a full load, as does any call with ``rebuild``.
    Later calls merge only new batches, and extend the date dimension if given a wider calendar.
    """
    source = source or update
    calendar = calendar or get_stored_calendar(update)
    staging = source.read("staging")
    if rebuild or not has_star(update):
        build_star(update, staging, calendar)
        consume_new_batches(update, "fact_orders", source)
    else:
        extend_calendar(update, calendar, staging)
        if (new_rows := consume_new_batches(update, "fact_orders", source)) is not None:
            merge_batch(update, new_rows, calendar, staging)
    if (
        out_of_range_count := update.read("rejected_rows")
        .filter(F.col("reason") == OUTSIDE_CALENDAR)
        .count()
    ):
        log.warning(
            "%d rows lie outside the calendar, and wait for it to be extended",
            out_of_range_count,
        )


def _append_to_staging(update: Update, batch: DataFrame) -> DataFrame:
    update.create_missing(STAGING)
    redacted_pii = dict.fromkeys(PII_COLUMNS, F.lit(None).cast("string"))
    return update.append("staging", batch.withColumns(redacted_pii))


def _merge_star(
    update: Update, batch: DataFrame, calendar: Calendar
) -> tuple[NameUsage, MergeResult]:
    """Merge a batch into the dimensions and the fact table.

    The fact merge needs only the calendar and surrogate keys, so it runs concurrently with the
    remaining dimension writes.
    """

    def merge_names_and_lines() -> tuple[NameUsage, MergeResult]:
        names = _assign_surrogate_keys(update, batch, calendar)
        lines, _ = run_concurrently(
            update.spark,
            partial(_merge_lines, update, batch, names),
            names.store_dimensions,
        )
        return names.usage, lines

    return run_concurrently(
        update.spark, merge_names_and_lines, lambda: _merge_members(update, batch)
    )[0]


def _merge_members(update: Update, batch: DataFrame) -> None:
    candidates = dimensions.select_member_candidates(batch)
    rank = dimensions.member_rank()

    def merge_into(table: Table) -> None:
        key = table.rules.primary_key
        merge(
            update,
            table.name,
            dimensions.select_member_rows(candidates, key),
            [key],
            rank,
        )

    run_concurrently(
        update.spark, *[partial(merge_into, table) for table in MEMBER_TABLES]
    )


def _assign_surrogate_keys(
    update: Update, batch: DataFrame, calendar: Calendar
) -> NameLoadResult:
    """Assign surrogate keys to new regions and shipping modes, and load the calendar if missing."""
    names, _ = run_concurrently(
        update.spark,
        lambda: load_names(update, batch),
        lambda: has_star(update) or load_calendar(update, calendar),
    )
    return names


def _merge_lines(
    update: Update, batch: DataFrame, names: NameLoadResult | None = None
) -> MergeResult:
    """Merge a batch's order lines into the fact table.

    If ``names`` is omitted, the stored dimensions must already cover the batch.
    """
    regions, modes = (
        names.members(t) if names else update.read(t.name)
        for t in NAME_KEYED_DIMENSIONS
    )
    fact_rows = build_fact_rows(
        batch, regions, modes, get_stored_calendar(update), names and names.usage.census
    )
    fact_rows = materialize_as_parquet(fact_rows)
    return merge(
        update, "fact_orders", fact_rows, LINE_KEY, F.col("row_id"), few_repeats=True
    )


def _quarantine_and_validate(
    update: Update, batch: DataFrame, lines: MergeResult, history: DataFrame | None
) -> None:
    """Quarantine the rows a fact merge rejected or replaced, and validate the rows it added."""
    count_staged = None if history is None else history.count
    history = update.read("staging") if history is None else history
    calendar = get_stored_calendar(update)
    reject_candidates = find_reject_candidates(batch, calendar, lines.contested)
    get_rejected = partial(
        rejected_rows,
        batch,
        calendar,
        lines.standing,
        lines.contested,
        reject_candidates,
    )

    def quarantine_rows() -> None:
        removed = with_size_estimate(lines.removed)
        if removed.isEmpty():
            # No need to prefilter for duplicates: the merge's shuffle co-locates them anyway.
            rejected = get_rejected(copied=F.lit(True))
            candidate_keys = reject_candidates
        else:
            replaced = materialize_as_parquet(
                _get_replaced_rows(removed, history.filter(lines.contested))
            )
            rejected = get_rejected().unionByName(replaced)
            candidate_keys = reject_candidates.unionByName(replaced)
        # A row once missing from the history may already be quarantined with a null loaded_at.
        candidate_keys = candidate_keys.selectExpr(
            "row_id", "explode(array(loaded_at, NULL)) AS loaded_at"
        )
        merge(
            update,
            "rejected_rows",
            rejected,
            ["row_id"],
            F.isnull("loaded_at"),
            candidate_keys,
        )

    def validate() -> None:
        _validate_and_record_counts(
            update,
            count_staged,
            _select_rows_to_validate(update, batch, lines, reject_candidates),
        )

    run_concurrently(update.spark, quarantine_rows, validate)


def _select_rows_to_validate(
    update: Update, batch: DataFrame, lines: MergeResult, reject_candidates: DataFrame
) -> dict[str, DataFrame]:
    """Return a superset of the added fact rows and the members they or the batch reference.

    Isolating a large set of added rows would shuffle them and the other rows in their key ranges
    with all eight key columns. Validating those extra rows is cheaper, as it shuffles only
    distinct values.
    """
    if lines.spans:
        fact_rows = prune_by_batch_keys(update, "fact_orders", lines.spans, *LINE_KEY)
    else:
        fact_rows = update.read("fact_orders")
    primary_keys = {table.name: table.rules.primary_key for table in MEMBER_TABLES}
    added_keys = lines.added.select(*LINE_KEY)
    member_keys = batch.select(*primary_keys.values())
    if fits_broadcast(added_keys):
        fact_rows = fact_rows.join(F.broadcast(added_keys), list(LINE_KEY), "left_semi")
    else:
        # Every batch row is a reject candidate or has been loaded into the fact table.
        member_keys = reject_candidates.select(*primary_keys.values()).union(
            fact_rows.select(*primary_keys.values())
        )
    partition_specs = {
        key: update.partition_by(name).get(key) for name, key in primary_keys.items()
    }
    spans = compute_spans_per_key(member_keys, partition_specs)
    members = {
        name: prune_by_batch_keys(update, name, spans[key], key)
        for name, key in primary_keys.items()
    }
    return {"fact_orders": fact_rows, **members}


def _get_replaced_rows(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Return the staged records of replaced lines, plus their fact rows as a fallback.

    The fact rows cover any lines missing from ``history``.
    """
    _, in_spans = compute_key_spans(lines, "row_id")
    staged = history.filter(in_spans).join(lines, "row_id", "left_semi")
    combined = staged.unionByName(lines, allowMissingColumns=True)
    return combined.selectExpr(*NON_PII_COLUMNS, f"'{REPEATED_ID}' AS reason")


def _validate_and_record_counts(
    update: Update,
    count_staged: Callable[[], int] | None,
    changed_rows: Mapping[str, DataFrame],
) -> None:
    """Validate the star schema and store its row counts and geographic cardinality.

    For tables in ``changed_rows``, only the given rows are validated. If ``count_staged`` is None,
    the staging row count comes from the warehouse's own staging table.
    """
    star = {table.name: update.read(table.name) for table in STAR_TABLES}

    def compute_row_counts() -> DataFrame:
        # The audit trail also needs sales totals, so compute them in the same scan.
        get_totals = partial(
            table_totals, update, with_sales=LOAD_AUDIT.name in update.tables
        )
        if count_staged is None:
            return get_totals(["staging", *star]).drop("total_sales")
        staging_count = update.spark.sql(
            f"SELECT 'staging' table_name, {count_staged()}L row_count"
        )
        return staging_count.union(get_totals(star).drop("total_sales")).coalesce(1)

    run_concurrently(
        update.spark,
        lambda: require_valid(update, star, star | changed_rows),
        lambda: update.store("star_row_counts", compute_row_counts()),
        lambda: update.store(
            "star_geo_cardinality", count_distinct_names(update.read("name_spellings"))
        ),
    )
