"""Skew-aware joins between a large DataFrame and a lookup table."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.sources.scratch import checkpoint, materialize_as_parquet

# A key with more than this share of the rows is salted across all tasks. At most 500 keys qualify.
HOT_KEY_SHARE = 0.002
# Minimum number of sampled rows for a hot key, so that a unique key never qualifies.
MIN_HOT_KEY_ROWS = 16
# Sample this many leading rows per partition, and later rows with decreasing probability.
SKEW_SAMPLE_ROWS = 5_000


class SkewProfile:
    """The hot join keys of a DataFrame, reusable across multiple joins.

    Key frequencies are estimated lazily, in one pass over a sample. ``weight`` is the column with
    the number of source rows each row represents. Estimation errors affect task balance, never
    correctness.
    """

    def __init__(
        self, rows: DataFrame, *key_sets: Sequence[str], weight: str | None = None
    ):
        self.rows = rows
        self.key_sets = [tuple(keys) for keys in key_sets]
        self.weight = weight

    def hot_hashes(self, keys: Sequence[str]) -> list[int]:
        key_set_index = self.key_sets.index(tuple(keys))
        return [key_hash for key_set, key_hash in self._hot if key_set == key_set_index]

    @cached_property
    def _hot(self) -> list[tuple[int, int]]:
        columns = dict.fromkeys(name for keys in self.key_sets for name in keys)
        if not self.weight and fits_broadcast(self.rows.select(*columns)):
            return []
        # Add a constant key to estimate the total row count in the same aggregation.
        hashes = ", ".join([*map(_key_hash, self.key_sets), "0L"])
        position = f"(monotonically_increasing_id() % {2**33} + 1)"
        counts = (
            self.rows.selectExpr(*columns, f"{self.weight or 1} AS _weight")
            .selectExpr(
                "*", f"least(1D, _weight * {SKEW_SAMPLE_ROWS} / {position}) AS _chance"
            )
            .filter("rand(0) < _chance")
            .selectExpr(
                f"posexplode(array({hashes})) AS (key_set, hash)", "_weight", "_chance"
            )
            .groupBy("key_set", "hash")
            .agg(
                F.sum("_weight").alias("seen"),
                F.expr("sum(_weight / _chance) AS estimate"),
            )
            .filter(f"seen >= {MIN_HOT_KEY_ROWS}")
        )
        top_keys = counts.orderBy(F.desc("estimate")).take(
            round(len(self.key_sets) / HOT_KEY_SHARE) + 1
        )
        hot_keys = [
            row
            for row in top_keys
            if row.estimate > HOT_KEY_SHARE * top_keys[0].estimate
        ]
        return [(row.key_set, row.hash) for row in hot_keys]


def fits_broadcast(table: DataFrame) -> bool:
    """Whether a table is within ``spark.sql.autoBroadcastJoinThreshold``. Runs no job."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def with_size_estimate(table: DataFrame) -> DataFrame:
    """Materialize a derived table if needed to get reliable size statistics for broadcasting.

    Spark estimates the size of an aggregate or a filter from its input, so five shipping modes
    derived from terabytes of orders look like terabytes. Materializing gives the actual size.
    """
    return table if fits_broadcast(table) else materialize_as_parquet(table)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    like: DataFrame | SkewProfile | None = None,
) -> DataFrame:
    """Join ``rows`` to a table with unique keys, broadcasting if it is small and salting otherwise.

    ``how`` is inner, left, left_semi or left_anti. See ``salted_join`` for ``like``.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, how, like)


def join_top_n(table: DataFrame, top_n_df: DataFrame, key: str) -> DataFrame:
    """Inner-join a table to a top-N result, which is computed first.

    The top-N keys are pushed down to the scan as a filter, so a table that is derived per key,
    such as each customer's first row, is computed for those keys only.
    """
    top_n_df = checkpoint(top_n_df)
    key_values = [value for (value,) in top_n_df.select(key).collect()]
    return table.filter(F.col(key).isin(key_values)).join(top_n_df, key)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    like: DataFrame | SkewProfile | None = None,
) -> DataFrame:
    """Join with salting to spread the hot keys of ``rows`` across all shuffle partitions.

    Only the ``table`` rows with hot keys are replicated. Hot keys come from ``like``, which is a
    ``SkewProfile`` or a cheaper DataFrame with a similar key distribution, and defaults to ``rows``.
    """
    profile = (
        like
        if isinstance(like, SkewProfile)
        else SkewProfile(rows if like is None else like, keys)
    )
    hot_hashes = profile.hot_hashes(keys)
    if not hot_hashes:
        return rows.join(table, list(keys), how)

    is_hot = F.expr(f"{_key_hash(keys)} IN ({', '.join(map(str, hot_hashes))})")
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Salting by partition ID also spreads identical rows, and is stable across task retries.
    row_salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    return (
        rows.withColumn("_salt", row_salt)
        .join(table.withColumn("_salt", exploded_salts), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"
