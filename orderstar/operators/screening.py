"""Pre-filters that select candidate rows for a join or comparison without shuffling them.

A pre-filter is a predicate that matches every row whose key is in a given set, plus a few false
positives. Rows with equal keys always get the same result. The exact operation then runs on the
matching rows, so false positives cost some time but never affect correctness.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.operators.joins import fits_broadcast
from orderstar.sources.scratch import materialize_as_parquet

# 8 MB, for a 1% false positive rate at 5 million keys. More keys only raise that rate.
MAX_WORDS = 2**20
KEYS_PER_WORD, BITS_PER_KEY = 2, 3


def build_bloom_filter(keys_df: DataFrame) -> Column:
    """Build a Bloom filter from ``keys_df``, for rows with the same key column names and types."""
    key_hash = F.xxhash64(*keys_df.columns)
    hashes = materialize_as_parquet(keys_df.select(key_hash.alias("hash")))
    num_words = min(MAX_WORDS, hashes.count() // KEYS_PER_WORD + 1)

    def word_index(value: Column) -> Column:
        return (
            F.pmod(F.shiftright(value, 6 * BITS_PER_KEY), num_words)
            .cast("int")
            .alias("word")
        )

    def bit_mask(value: Column) -> Column:
        offsets = [
            F.pmod(F.shiftright(value, 6 * i), 64).cast("int")
            for i in range(BITS_PER_KEY)
        ]
        masks = [
            F.call_function("shiftleft", F.lit(1).cast("long"), offset)
            for offset in offsets
        ]
        return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)

    zero_words = keys_df.sparkSession.range(num_words, numPartitions=1).selectExpr(
        "int(id)", "0L"
    )
    bitmap = materialize_as_parquet(
        hashes.select(word_index(hashes.hash), bit_mask(hashes.hash).alias("bits"))
        .union(zero_words)
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .agg(
            F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias(
                "bitmap"
            )
        )
    )
    unset_bits = F.bitwise_not(F.get(bitmap.scalar(), word_index(key_hash)))
    return unset_bits.bitwiseAND(bit_mask(key_hash)).eqNullSafe(0)


def build_duplicate_key_filter(keys: Sequence[str], *tables: DataFrame) -> Column:
    """Build a pre-filter for keys that occur more than once in the union of the tables.

    Only the key columns are shuffled. Small tables are cheaper to shuffle than to pre-filter, so
    if all the tables are small, every row matches.
    """
    if all(map(fits_broadcast, tables)):
        return F.lit(True)
    all_keys = reduce(DataFrame.union, [table.select(*keys) for table in tables])
    counts = all_keys.groupBy(*keys).agg(F.count("*").alias("_rows"))
    return build_bloom_filter(counts.filter("_rows > 1").drop("_rows"))
