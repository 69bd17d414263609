"""Rollups with exact distinct counts, without replicating every row for each grouping set."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rollup_totals(
    df: DataFrame,
    hierarchies: Sequence[Sequence[str]],
    sums: Mapping[str, Column],
    distinct: Mapping[str, str],
) -> DataFrame:
    """Aggregate by every prefix of each hierarchy, including the grand total.

    All hierarchies are orderings of the same columns: one gives a rollup, and the rotations of
    three columns give their cube. Rolled-up columns are null, and ``depth`` counts the remaining
    grouping columns. ``sums`` maps output names to measures to sum, and ``distinct`` maps output
    names to non-null ID columns whose distinct values are counted.

    Spark's built-in rollup would shuffle each row once per grouping set and distinct count. Here
    the rows are pre-aggregated to one per ID at the finest grain. Each ID's rows are then sorted
    by hierarchy and the first in each group is flagged, so summing the flags gives the distinct
    count. Even the hottest ID's window partition has no more rows than the result.
    """
    keys = hierarchies[0]
    grouping_sets: dict[frozenset[str], Sequence[str]] = {}
    for hierarchy in hierarchies:
        for depth in range(len(keys) + 1):
            grouping_sets.setdefault(frozenset(hierarchy[:depth]), hierarchy)

    flags, groups = {}, []
    for index, (level, hierarchy) in enumerate(grouping_sets.items()):
        flags[f"_new_{index}"] = _is_first_in_group(hierarchy, len(level))
        keys_sql = ", ".join(key if key in level else f"NULL AS {key}" for key in keys)
        groups.append(
            F.expr(f"struct({len(level)} AS depth, {keys_sql}, _new_{index} AS _ids)")
        )

    kind = F.col("_kind")
    sum_exprs = [F.sum(name).alias(name) for name in sums]
    id_counts = [
        F.sum(F.when(kind == i, F.col("_ids"))).alias(c) for i, c in enumerate(distinct)
    ]
    return (
        df.select("*", F.posexplode(F.array(*distinct.values())).alias("_kind", "_id"))
        .groupBy("_kind", "_id", *keys)
        .agg(
            *[
                F.sum(F.when(kind == 0, measure)).alias(name)
                for name, measure in sums.items()
            ]
        )
        .withColumns(flags)
        .groupBy("_kind", *keys)
        .agg(*sum_exprs, *[F.count_if(flag).alias(flag) for flag in flags])
        .select("_kind", *sums, F.inline(F.array(*groups)))
        .groupBy("depth", *keys)
        .agg(*sum_exprs, *id_counts)
    )


def _is_first_in_group(hierarchy: Sequence[str], depth: int) -> Column:
    """Flag each ID's first row within each group of the ``depth`` leading columns."""
    over_clause = f"OVER (PARTITION BY _kind, _id ORDER BY {', '.join(hierarchy)})"
    key_changes = [
        f"lag({key}) {over_clause} IS DISTINCT FROM {key}" for key in hierarchy[:depth]
    ]
    return F.expr(" OR ".join([f"row_number() {over_clause} = 1", *key_changes]))
