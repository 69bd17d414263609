"""Exact deduplication using an extendible hash index on shared storage.

The leading bits of a text's hash select a directory slot, which points to a bucket. A bucket over
capacity splits on its next bit, and the directory doubles whenever a bucket's local depth exceeds
the global depth. Each task processes a range of buckets and resolves hash collisions by chaining,
comparing texts byte for byte. Splitting cannot separate duplicates of one text, so a bucket skewed
by duplicates gets overflow pages in other tasks. These pages are then merged by comparing one
representative of each distinct text per page.

Uses only DataFrame expressions and shuffles the texts once.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.llm.corpus import (
    identity,
    select_document_copies,
    get_shuffle_partitions,
    select_texts,
)
from orderstar.sources.scratch import new_scratch_path, materialize_as_parquet

# Limits the broadcast directory's size. Buckets at this depth overflow instead of splitting.
MAX_DEPTH = 20
# Number of levels beyond the average depth that a skewed bucket may split.
SPARE_DEPTH = 4
# Per-row overhead, so that empty texts also count towards bucket capacity.
ROW_BYTES = 64
CHAIN_ENTRY_KEY = ["owner", "key", "link"]


@dataclass(frozen=True)
class HashIndex:
    """A stored index, consisting of ``directory``, ``pages`` and merged ``overflow`` tables."""

    spark: SparkSession
    folder: str

    def directory(self) -> DataFrame:
        """Return ``slot, bucket, local_depth, global_depth, pages`` for each non-empty slot."""
        return self.spark.read.parquet(f"{self.folder}/directory")

    def entries(self) -> DataFrame:
        """Return one index entry per input row.

        The columns are ``doc_id, keep_id, group_size, kept, text_sha256, bucket, identity``.
        """
        pages = self.spark.read.parquet(f"{self.folder}/pages").drop("text")
        overflow = self.spark.read.parquet(f"{self.folder}/overflow")
        merged = (
            pages.filter("pages > 1")
            .drop("keep_id", "group_size")
            .join(overflow, CHAIN_ENTRY_KEY)
        )
        is_retained = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
        return (
            pages.filter("pages = 1")
            .unionByName(merged)
            .select(
                "doc_id",
                "keep_id",
                "group_size",
                is_retained,
                "text_sha256",
                "bucket",
                "identity",
            )
        )


def build_index(
    docs: DataFrame,
    output_path: str | None = None,
    bucket_bytes: int = 256 * 2**20,
    key: Column | None = None,
) -> HashIndex:
    """Index all documents at a new ``output_path``, which defaults to a shared scratch path.

    Texts are compared byte for byte, with null treated as empty. The largest id in each duplicate
    group is kept; null ids sort lowest. Repeated rows each count towards ``group_size`` and get
    the same ``kept`` flag. ``key`` is a 64-bit hash of ``text``; like ``bucket_bytes``, it affects
    only the physical layout.
    """
    spark = docs.sparkSession
    index = HashIndex(spark, output_path or new_scratch_path(spark, "hash-index"))
    keyed_docs = select_texts(docs).withColumn(
        "key", F.xxhash64("text") if key is None else key.cast("long")
    )
    buckets = _split_buckets(keyed_docs, bucket_bytes)
    depth, num_partitions = (
        n or 1 for n in buckets.agg(F.max("local_depth"), F.sum("pages")).first()
    )
    _build_directory(buckets, depth).write.parquet(f"{index.folder}/directory")

    page = F.pmod(F.xxhash64("doc_id"), "pages")
    partition_id = (
        F.shiftright(F.col("bucket") * num_partitions, depth) + page
    ) % num_partitions
    partitioned_docs = (
        keyed_docs.withColumn("slot", _leading_bits(depth))
        .join(F.broadcast(index.directory().select("slot", "bucket", "pages")), "slot")
        .withColumn("owner", partition_id.cast("int"))
        .repartitionById(num_partitions, "owner")
    )
    _build_collision_chains(partitioned_docs).write.parquet(f"{index.folder}/pages")

    representatives = spark.read.parquet(f"{index.folder}/pages").filter(
        "text IS NOT NULL"
    )
    text_window = Window.partitionBy("key", "text")
    representatives.select(
        *CHAIN_ENTRY_KEY,
        F.max("keep_id").over(text_window).alias("keep_id"),
        F.sum("group_size").over(text_window).alias("group_size"),
    ).write.parquet(f"{index.folder}/overflow")
    return index


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping all columns of the row selected by ``build_index``."""
    retained_keys = (
        build_index(docs).entries().filter("kept").select("identity").distinct()
    )
    return select_document_copies(docs, retained_keys.withColumn("copies", F.lit(1)))


def _leading_bits(num_bits: int) -> Column:
    return F.shiftrightunsigned("key", 64 - num_bits)


def _split_buckets(keyed_docs: DataFrame, bucket_bytes: int) -> DataFrame:
    """Split oversized buckets and return ``prefix, local_depth, pages`` for each final bucket.

    Splits are independent of insertion order, so all depths are evaluated at once: a prefix is a
    bucket if its parent must split but the prefix itself does not.
    """
    size_bytes = F.sum(F.octet_length("text").cast("long") + ROW_BYTES).alias("bytes")
    key_sizes = materialize_as_parquet(keyed_docs.groupBy("key").agg(size_bytes))
    total_bytes = key_sizes.agg(F.sum("bytes")).first()[0] or 1
    capacity = min(
        bucket_bytes,
        ceil(total_bytes / get_shuffle_partitions(keyed_docs.sparkSession)),
    )
    max_depth = min(MAX_DEPTH, (total_bytes // capacity).bit_length() + SPARE_DEPTH)

    # Cap each key's load at half a bucket, otherwise a hot key would force endless splits.
    key_loads = key_sizes.withColumn("load", F.least("bytes", F.lit(capacity // 2)))
    sum_exprs = [F.sum(name).alias(name) for name in ("load", "bytes")]
    prefix = F.expr(f"shiftright(finest, {max_depth} - local_depth) AS prefix")
    prefixes = (
        key_loads.groupBy(_leading_bits(max_depth).alias("finest"))
        .agg(*sum_exprs)
        .withColumn("local_depth", F.explode(F.sequence(F.lit(1), F.lit(max_depth))))
        .groupBy("local_depth", prefix)
        .agg(*sum_exprs)
    )
    sibling_window = Window.partitionBy("local_depth", F.shiftright("prefix", 1))
    return materialize_as_parquet(
        prefixes.withColumn("parent_load", F.sum("load").over(sibling_window))
        .filter(f"local_depth = 1 OR parent_load > {capacity}")
        .filter(f"local_depth = {max_depth} OR load <= {capacity}")
        .select(
            "prefix", "local_depth", F.ceil(F.col("bytes") / capacity).alias("pages")
        )
    )


def _build_directory(buckets: DataFrame, global_depth: int) -> DataFrame:
    """Expand each bucket to ``2 ** (global_depth - local_depth)`` slots; the first is its id."""
    shift = f"{global_depth} - local_depth"
    start_slot = f"shiftleft(prefix, {shift})"
    end_slot = f"shiftleft(prefix + 1, {shift})"
    return buckets.selectExpr(
        f"explode(sequence({start_slot}, {end_slot} - 1)) AS slot",
        f"{start_slot} AS bucket",
        "local_depth",
        f"{global_depth} AS global_depth",
        "pages",
    )


def _build_collision_chains(partitioned_docs: DataFrame) -> DataFrame:
    """Sort each partition by key and assign each distinct text a ``link`` in its key's chain.

    Text is stored only for buckets that need a cross-page comparison, and only once per page.
    """
    chain_window = Window.partitionBy("key", "owner").orderBy("text")
    group_window = Window.partitionBy("key", "owner", "text").orderBy("doc_id")
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_docs = partitioned_docs.withColumns(
        {
            "copy": F.row_number().over(group_window),
            "keep_id": F.max("doc_id").over(full_group_window),
            "group_size": F.count("*").over(full_group_window),
        }
    )
    return ranked_docs.withColumn("link", F.dense_rank().over(chain_window)).select(
        *CHAIN_ENTRY_KEY,
        *["bucket", "pages", "doc_id", "keep_id", "group_size"],
        identity(),
        F.sha2("text", 256).alias("text_sha256"),
        F.expr("CASE WHEN pages > 1 AND copy = 1 THEN text END AS text"),
    )
