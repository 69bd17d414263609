"""Upsert a batch into a table, pruning partitions by the batch's keys."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.operators.dedup import first_per_key
from orderstar.operators.screening import build_duplicate_key_filter
from orderstar.schema import key_range_expr
from orderstar.sources.scratch import materialize_as_parquet
from orderstar.sources.warehouse import Snapshot, Update, partition_of

# Inserts add a folder to their partition. A partition with this many folders is compacted instead.
MAX_FOLDERS = 8


class KeySpans(NamedTuple):
    """The key ranges ``touched`` by a batch, and a predicate for its min/max key bounds in each."""

    touched: set[int]
    condition: str


@dataclass(frozen=True)
class MergeResult:
    """The batch rows ``added`` by a merge, and the existing rows ``removed`` in their favor.

    ``contested`` is a pre-filter for keys with conflicting rows. ``standing`` holds batch rows that
    are in the table after the merge, whether added or already present, and covers at least the
    contested ones. ``spans`` holds the batch's bounds on the first key column, if computed.
    """

    added: DataFrame
    removed: DataFrame
    contested: Column
    standing: DataFrame
    spans: KeySpans | None

    def signed(self) -> DataFrame:
        """Return added rows with ``sign`` 1 and removed rows with ``sign`` -1."""
        added = self.added.selectExpr("*", "1 AS sign")
        return added.unionByName(self.removed.selectExpr("*", "-1 AS sign"))


def merge(
    update: Update,
    name: str,
    rows: DataFrame,
    keys: Sequence[str],
    rank: Column,
    like: DataFrame | None = None,
    few_repeats: bool = False,
) -> MergeResult:
    """Upsert ``rows`` into a table, keeping the row with the lowest ``rank`` for each key.

    Rows with a null in any key column are dropped. The merge is idempotent, and the result doesn't
    depend on batching or order. A partition is read only if the batch has a key in its range, and
    rewritten only if one of its rows is replaced or it needs compaction. ``like`` is a cheaper
    DataFrame that covers the key ranges of ``rows``.

    Use ``few_repeats`` when the rows are cheap to rescan and their keys are mostly unique and new.
    The keys are then compared first, and only potentially conflicting rows are compared in full.
    """
    empty_df = update.read(name, [])
    source = rows.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    target_folders, spans = update.folders(name), None
    if target_folders and (range_expr := update.partition_by(name).get(keys[0])):
        spans = compute_key_spans(like or rows, keys[0], range_expr)
        target_folders = update.folders(name, **{keys[0]: spans.touched})
    target = (
        prune_by_batch_keys(update, name, spans or rows, keys[0])
        if target_folders
        else empty_df
    )
    may_conflict = (
        build_duplicate_key_filter(keys, source, target) if few_repeats else F.lit(True)
    )
    direct_inserts = source.filter(~may_conflict).selectExpr(*empty_df.columns)
    candidates = first_per_key(
        source.filter(may_conflict), keys, rank, empty_df.columns
    )
    if not target_folders:
        added = update.append(name, direct_inserts.union(candidates))
        return MergeResult(added, empty_df, may_conflict, added, spans)

    partition = update.partition(name)
    target = target.filter(may_conflict)
    target_ranks = target.select(
        *keys, rank.alias("_held_rank"), partition.alias("_held_in")
    )
    joined = candidates.join(target_ranks, list(keys), "left").withColumn("_rank", rank)
    accepted = materialize_as_parquet(
        joined.filter("_held_in IS NULL OR _rank <= _held_rank")
    )
    upserts = accepted.filter("_held_in IS NULL OR _rank < _held_rank")
    retained = accepted.selectExpr(*empty_df.columns)
    folder_counts = Counter(map(partition_of, target_folders))
    affected_partitions = upserts.select(partition, "_held_in")
    # Direct inserts replace no rows, so they only trigger a rewrite if the partition needs compaction.
    if max(folder_counts.values()) >= MAX_FOLDERS:
        affected_partitions = affected_partitions.union(
            direct_inserts.select(partition, F.lit(None))
        )
    partition_pairs = affected_partitions.distinct().collect()
    if not partition_pairs and direct_inserts.isEmpty():
        return MergeResult(empty_df, empty_df, may_conflict, retained, spans)

    partitions_with_deletes = {old for _, old in partition_pairs if old is not None}
    to_rewrite = partitions_with_deletes | {
        new for new, _ in partition_pairs if folder_counts[new] >= MAX_FOLDERS
    }
    folders = [
        folder for folder in update.folders(name) if partition_of(folder) in to_rewrite
    ]
    existing = update.read(name, folders)
    upserts = upserts.selectExpr(*empty_df.columns)
    conflicting = existing.filter(may_conflict)
    added = direct_inserts.union(upserts)
    merged = conflicting.join(upserts, list(keys), "left_anti").unionByName(added)
    update.replace(name, merged, folders, keeping=~may_conflict)
    removed = (
        conflicting.join(upserts, list(keys), "left_semi")
        if partitions_with_deletes
        else empty_df
    )
    return MergeResult(added, removed, may_conflict, retained, spans)


def prune_by_batch_keys(
    snapshot: Snapshot, name: str, batch: DataFrame | KeySpans, key: str
) -> DataFrame:
    """Read a subset of a table that includes every row whose ``key`` is in the batch.

    The whole table is returned unless it is range-partitioned on that key. ``batch`` can be a
    DataFrame or its precomputed ``KeySpans``.
    """
    range_expr = snapshot.partition_by(name).get(key)
    if range_expr is None:
        return snapshot.read(name)
    range_ids, predicate = (
        batch
        if isinstance(batch, KeySpans)
        else compute_key_spans(batch, key, range_expr)
    )
    return snapshot.read(name, snapshot.folders(name, **{key: range_ids})).filter(
        predicate
    )


def compute_key_spans(
    batch: DataFrame, key: str, range_expr: str | None = None
) -> KeySpans:
    """Return the key ranges a batch touches, and a predicate for its min/max key bounds in each.

    The predicate is pushed down to the Parquet scan. Bounds are per range, so a single old key
    doesn't widen the scan to every key after it.
    """
    return compute_spans_per_key(batch, {key: range_expr})[key]


def compute_spans_per_key(
    batch: DataFrame, range_exprs: Mapping[str, str | None]
) -> dict[str, KeySpans]:
    """Compute ``KeySpans`` for several keys in one scan, each with its own range expression."""
    range_columns = {
        f"_{key}_range": F.expr(range_exprs[key] or key_range_expr(key))
        for key in range_exprs
    }
    grouped = batch.withColumns(range_columns).groupingSets(
        [[name] for name in range_columns], *range_columns
    )
    stats = grouped.agg(
        *[F.array(F.min(key), F.max(key)).alias(key) for key in range_exprs]
    ).collect()
    spans = {}
    for key, range_column in zip(range_exprs, range_columns):
        bounds = {
            row[range_column]: row[key]
            for row in stats
            if None not in (row[range_column], *row[key])
        }
        conditions = [
            f"({key} >= {low} AND {key} <= {high})" for low, high in bounds.values()
        ]
        spans[key] = KeySpans(set(bounds), " OR ".join(conditions) or "false")
    return spans
