"""Byte-balanced sharding by range partitioning on sampled splitters.

Records are keyed by a hash of their text, so shards are well mixed and duplicates are adjacent.
Keys are sampled with probability proportional to record size, and the sample quantiles become
splitters. The resulting ranges are then measured exactly. Oversized ranges that cross a shard
boundary are resampled and split further. Each shard consists of consecutive ranges.

All logic uses DataFrame expressions. The data collected to the driver scales with the number of
shards, not the number of records.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.llm.corpus import array_literal, select_texts, deterministic_uniform
from orderstar.llm.ranges import Splitter, quantile_splitters, range_index
from orderstar.operators.numbering import with_row_numbers
from orderstar.sources.scratch import materialize_as_parquet

# An oversized range is split into PARTS_PER_SHARD parts for each shard boundary it crosses.
PARTS_PER_SHARD, SAMPLES_PER_PART = 16, 8
LEAST_ID, GREATEST_ID = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class KeyRange:
    """Statistics for the records between two splitters. ``bytes_before`` sums earlier ranges."""

    index: int
    first: Splitter
    last: Splitter
    rows: int
    bytes: int
    bytes_before: int


@dataclass(frozen=True)
class ShardLayout:
    """The lower bound, shard number and row offset of each non-empty shard."""

    firsts: list[Splitter]
    shards: list[int]
    rows_before: list[int]

    def _of_record(self, values: list[int], element_type: str) -> Column:
        index = range_index(self.firsts[1:], F.col("key"), F.col("tie"))
        return F.get(array_literal(values, element_type), index)

    def shard(self) -> Column:
        return self._of_record(self.shards, "int")

    def slot(self, position: Column) -> Column:
        return position - 1 - self._of_record(self.rows_before, "bigint")


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    tolerance: float = 0.01,
    max_group_share: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id, size, text_crc32, shard, slot`` per row, with contiguous slots per shard.

    Size is the text's UTF-8 byte length plus one, so null or empty text has size 1 and checksum 0.
    A shard's size deviates from the mean by at most ``tolerance`` times the mean, or by the largest
    indivisible unit: a single text, or a group of identical texts up to ``max_group_share`` of a
    shard. Larger groups are split by id, nulls first. Duplicate rows share a shard and get adjacent
    slots. Some shards are empty if there are too few records.
    """
    records = materialize_as_parquet(
        _to_shard_records(select_texts(docs), seed).drop("text")
    )
    layout = _fit_layout(records, num_shards, tolerance, max_group_share)
    ordered, _ = with_row_numbers(records, ["key", "tie"])
    slot = layout.slot(F.col("position")).alias("slot")
    return ordered.select(
        "doc_id", "size", "text_crc32", layout.shard().alias("shard"), slot
    )


def write_shards(
    docs: DataFrame,
    output_dir: str,
    num_shards: int,
    tolerance: float = 0.01,
    max_group_share: float = 0.05,
    seed: int = 0,
) -> None:
    """Write full rows to a new directory using the ``assign_shards`` layout. File n is shard n."""
    records = _to_shard_records(select_texts(docs, F.struct("*").alias("row")), seed)
    keys = materialize_as_parquet(records.select("key", "tie", "size"))
    layout = _fit_layout(keys, num_shards, tolerance, max_group_share)
    assigned = records.select("key", "tie", "row", layout.shard().alias("shard"))
    ordered = assigned.repartitionById(num_shards, "shard").sortWithinPartitions(
        "key", "tie"
    )
    ordered.select("row.*").write.parquet(output_dir)


def _to_shard_records(df: DataFrame, seed: int) -> DataFrame:
    return df.withColumns(
        {
            "key": F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 2),
            "tie": F.coalesce("doc_id", F.lit(LEAST_ID)),
            "size": F.octet_length("text").cast("long") + 1,
            "text_crc32": F.crc32(F.col("text").cast("binary")),
        }
    )


def _fit_layout(
    records: DataFrame, num_shards: int, tolerance: float, max_group_share: float
) -> ShardLayout:
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    splitters: list[Splitter] = []
    for attempt in count():
        ranges = _measure_ranges(records, splitters)
        total_bytes = sum(key_range.bytes for key_range in ranges)
        oversized = {}
        for key_range in ranges:
            start = key_range.bytes_before
            end = key_range.bytes_before + key_range.bytes
            num_boundaries = (
                end * num_shards - 1
            ) // total_bytes - start * num_shards // total_bytes
            max_share = (
                max_group_share
                if key_range.first[0] == key_range.last[0]
                else tolerance
            )
            if (
                num_boundaries
                and key_range.first != key_range.last
                and key_range.bytes > max_share * total_bytes / num_shards
            ):
                oversized[key_range] = num_boundaries * PARTS_PER_SHARD
        if not oversized:
            break
        splitters = sorted(
            {
                *splitters,
                *_split_oversized_ranges(records, splitters, oversized, attempt),
            }
        )

    layout, row_offset = ShardLayout([], [], []), 0
    for key_range in ranges:
        shard = (
            (2 * key_range.bytes_before + key_range.bytes)
            * num_shards
            // (2 * total_bytes)
        )
        if [shard] != layout.shards[-1:]:
            layout.firsts.append(key_range.first)
            layout.shards.append(shard)
            layout.rows_before.append(row_offset)
        row_offset += key_range.rows
    return layout


def _measure_ranges(records: DataFrame, splitters: list[Splitter]) -> list[KeyRange]:
    """Return statistics for each non-empty range, in key order."""
    index = range_index(splitters, F.col("key"), F.col("tie"))
    sort_key = F.struct("key", "tie")
    stats = records.groupBy(index.alias("range")).agg(
        F.min(sort_key), F.max(sort_key), F.count("*"), F.sum("size")
    )
    ranges, byte_offset = [], 0
    for range_id, first, last, num_rows, size in sorted(stats.collect()):
        ranges.append(
            KeyRange(range_id, tuple(first), tuple(last), num_rows, size, byte_offset)
        )
        byte_offset += size
    return ranges


def _split_oversized_ranges(
    records: DataFrame,
    splitters: list[Splitter],
    oversized: dict[KeyRange, int],
    attempt: int,
) -> list[Splitter]:
    """Return new splitters that divide each oversized range into the requested number of parts.

    Splitters are added on both sides of each selected key, isolating a hot key in its own range.
    Only single-key ranges are split by id.
    """
    rates = [0.0] * (len(splitters) + 1)
    for key_range, num_parts in oversized.items():
        rates[key_range.index] = num_parts * SAMPLES_PER_PART / key_range.bytes
    sample_prob = F.col("size") * F.get(array_literal(rates, "double"), "range")
    sampled_keys = (
        records.withColumn("range", range_index(splitters, F.col("key"), F.col("tie")))
        .filter(deterministic_uniform(F.lit(attempt), "key", "tie") < sample_prob)
        .groupBy("range", "key", "tie")
        .agg(F.sum(F.greatest(sample_prob, F.lit(1.0))))
    )
    samples = {key_range.index: [] for key_range in oversized}
    for index, key, tie, weight in sampled_keys.collect():
        samples[index].append(((key, tie), weight))

    new_splitters = []
    for key_range, num_parts in oversized.items():
        for key, tie in quantile_splitters(samples[key_range.index], num_parts):
            if key_range.first[0] == key_range.last[0]:
                new_splitters += [(key, tie), (key, min(tie + 1, GREATEST_ID))]
            else:
                new_splitters += [(key, LEAST_ID), (key + 1, LEAST_ID)]
    return new_splitters
