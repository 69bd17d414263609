"""Range partitioning with fixed boundaries.

Spark's range partitioner resamples its boundaries on every run and does not expose them. With fixed
boundaries, a row's range is a plain column expression, so range sizes can be measured up front and
assignments are stable across retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderstar.llm.corpus import array_literal

# A (key, tie-breaker) boundary. The tie-breaker allows a hot key to be split across ranges.
Splitter = tuple[int, int]


def range_index(
    splitters: Sequence[Splitter], key: Column, tie_breaker: Column
) -> Column:
    """Count the sorted splitters that are <= (key, tie_breaker), using binary search."""
    if not splitters:
        return F.lit(0)
    pairs = [{"key": split_key, "tie": split_tie} for split_key, split_tie in splitters]
    bounds = array_literal(pairs, "struct<key: bigint, tie: bigint>")
    sort_key = F.struct(key.alias("key"), tie_breaker.alias("tie"))
    steps = [1 << bit for bit in reversed(range(len(splitters).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, index + step - 1) <= sort_key, index + step
        ).otherwise(index)

    return F.aggregate(F.lit(steps), F.lit(0), advance)


def quantile_splitters(
    sample: Sequence[tuple[Splitter, float]], num_ranges: int
) -> list[Splitter]:
    """Return distinct splitters that divide a sample into ``num_ranges`` ranges of equal weight."""
    step = sum(weight for _, weight in sample) / num_ranges
    splitters, cumulative_weight = set(), 0.0
    for sort_key, weight in sorted(sample):
        if cumulative_weight // step < min(
            (cumulative_weight + weight) // step, num_ranges - 1
        ):
            splitters.add(sort_key)
        cumulative_weight += weight
    return sorted(splitters)
