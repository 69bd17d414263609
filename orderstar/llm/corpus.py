"""Utilities for reading, keying, sampling and filtering corpus documents."""

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.sources.inputs import input_path

# 8 MB. If there are more ids than bits, the only cost is more false positives reaching the join.
MAX_BITMAP_WORDS = 2**20


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet with all of its columns."""
    return spark.read.parquet(input_path(base_path, name))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` with nulls replaced by empty strings, and ``extra_cols``."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty(), *extra_cols)


def identity() -> Column:
    """Return a non-null document join key that distinguishes different texts with the same id."""
    version = F.xxhash64(text_or_empty()).alias("version")
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), version).alias(
        "identity"
    )


def select_document_copies(docs: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Return documents with all columns, each repeated as specified by ``copy_counts``.

    ``copy_counts`` must have at most one row per ``identity``, giving its number of ``copies``.
    Input rows with the same id and text are deduplicated first.
    """
    metadata_cols = [
        F.col(f"`{name}`").cast("string") for name in docs.columns if name != "text"
    ]
    packed = docs.select(
        identity(), F.struct("*").alias("row"), F.xxhash64(*metadata_cols).alias("tie")
    )
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy("tie"))
    return (
        packed.join(copy_counts.select("identity", "copies"), "identity")
        .withColumn("repeat", row_number)
        .filter("repeat = 1")
        .select(F.inline(F.array_repeat("row", F.col("copies").cast("int"))))
    )


def deterministic_uniform(*cols: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(2**53)


def in_sample(df: DataFrame, id_column: str, limit: int, seed: int) -> Column:
    """Return a predicate matching a uniform sample of at most ``limit`` ids. Scans only the ids."""
    sample_key = F.when(
        F.col(id_column).isNotNull(), deterministic_uniform(F.lit(seed), id_column)
    )
    smallest_keys = (
        df.select(sample_key.alias("draw")).dropna().orderBy("draw").limit(limit)
    )
    return sample_key <= F.lit(smallest_keys.agg(F.max("draw")).first()[0])


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids``, which should be materialized.

    A bitmap of the hashed ids filters out most non-matching documents before the shuffle.
    """
    num_words = min(MAX_BITMAP_WORDS, ids.count() // 4 + 1)
    id_hash = F.xxhash64("doc_id")
    word = F.pmod(F.shiftright(id_hash, 6), num_words)
    bit = F.pmod(id_hash, 64).cast("int")
    bit_positions = ids.select(word.alias("word"), bit.alias("bit"))
    bitmap = [0] * num_words
    for index, bits in (
        bit_positions.groupBy("word")
        .agg(F.expr("bit_or(shiftleft(1L, bit))"))
        .collect()
    ):
        bitmap[index] = bits
    is_candidate = (
        F.getbit(F.get(array_literal(bitmap, "bigint"), word.cast("int")), bit) == 1
    )
    return docs.filter(is_candidate).join(ids, "doc_id", "left_semi")


def array_literal(values: list, element_type: str) -> Column:
    """Build an array literal as one query plan node, whatever its length. Pass structs as dicts."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
