"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles.

1. Documents with identical shingle bags are deduplicated.
2. BagMinHash signatures are split into LSH bands, and documents that match on a band share a
   bucket. Buckets with the same minimum id form a candidate group, so every candidate pair falls
   within a group.
3. Each group is split into blocks of bounded size. Multiset intersections are computed exactly
   within a block, and only a spanning forest of the matches is emitted, never all pairs.
4. Groups that span several blocks are oversized, and get a second pass over pairs of blocks
   (tiles). A pair of documents is skipped if both are in the group's largest cluster, or both have
   too many unique shingles to match. Group size is therefore never capped, and a huge group takes
   linear time if its members are similar, share a template, or are independent edits of one source.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from orderstar.llm.bag_minhash import (
    GOLDEN_GAMMA,
    build_shingle_bags,
    compute_signatures,
)
from orderstar.llm.batches import map_texts, lengths_to_offsets, spans
from orderstar.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from orderstar.llm.corpus import (
    identity,
    select_document_copies,
    get_shuffle_partitions,
    select_texts,
    filter_by_ids,
)
from orderstar.operators.joins import lookup_join
from orderstar.operators.numbering import with_running_totals
from orderstar.sources.scratch import materialize_as_parquet

# Minimum shingle count charged per document when sizing blocks. This bounds the pairs per block.
MIN_MEMBER_LOAD = 2_000
# Number of shingles processed at a time when accumulating intersection sizes.
MATRIX_COLUMNS = 4_096
TILE_KEY = ["pivot", "one_block", "other_block"]
# The "side" column is a bitmask of the first two flags. Members sharing a flag need no comparison.
IN_LARGEST_CLASS, ALOOF, SIDES = 1, 2, 4


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 28,
    band_size: int = 5,
    block_shingles: int = 500_000,
) -> DataFrame:
    """Return ``doc_id, class_id, kept, identity`` for each input row.

    Documents match if their similarity is at least ``threshold``. A cluster is a connected
    component of the matches, and ``class_id`` is its minimum id. Words are split on whitespace and
    lowercased. With the default bands, the false negative rate is 1 in 67,000 at similarity 0.8
    and 1 in 13 million at 0.85.

    A text shorter than one shingle counts as a single shingle, so null and empty texts form one
    cluster. Duplicate rows get the same result. Different texts with the same id share their
    matches. A row with a null id is clustered only with documents that have an identical bag, and
    otherwise gets a null ``class_id``.
    """

    def compute_sketches(texts: pa.Array) -> list:
        bags = build_shingle_bags(texts, shingle_words)
        digests = [xxh3_128_digest(b"".join(bags[i])) for i in range(len(bags))]
        signatures = [
            row.tobytes() for row in compute_signatures(bags, bands * band_size)
        ]
        return [digests, signatures, np.add.reduceat(bags.weights, bags.offsets[:-1])]

    def hash_occurrences(texts: pa.Array) -> list:
        """Hash each occurrence of a shingle separately, so bags can be intersected as sets."""
        bags = build_shingle_bags(texts, shingle_words)
        ordinals = spans(np.zeros_like(bags.weights), bags.weights).astype(np.uint64)
        hashes = (
            np.repeat(bags.elements, bags.weights) + ordinals * GOLDEN_GAMMA
        ).view(np.int64)
        return [
            pa.ListArray.from_arrays(
                lengths_to_offsets(bags.weights)[bags.offsets], hashes
            )
        ]

    sketch_schema = "fingerprint binary, signature binary, size bigint"
    sketches = materialize_as_parquet(
        map_texts(select_texts(docs, identity()), compute_sketches, sketch_schema)
    )
    grouped_by_bag = sketches.groupBy("fingerprint", "signature", "size")
    distinct_sketches = materialize_as_parquet(
        grouped_by_bag.agg(_min_doc_id("doc_id"))
    )
    members = materialize_as_parquet(
        _find_candidate_groups(distinct_sketches.dropna(), bands, band_size)
    )
    candidates = filter_by_ids(select_texts(docs), members.select("doc_id"))
    bags = materialize_as_parquet(
        map_texts(candidates, hash_occurrences, "bag array<bigint>")
    )

    block_counts = materialize_as_parquet(
        members.groupBy("pivot").agg(_block_count(F.lit(True), block_shingles))
    )
    block_id = F.pmod(F.xxhash64("pivot", "doc_id"), "blocks")
    assignments = lookup_join(members, block_counts, ["pivot"]).withColumns(
        dict.fromkeys(TILE_KEY[1:], block_id)
    )
    clusters = connected_components(
        _verified_links(assignments, bags, threshold, block_shingles)
    )

    if not (oversized_groups := block_counts.filter("blocks > 1")).isEmpty():
        oversized_members = materialize_as_parquet(
            lookup_join(members, oversized_groups, ["pivot"], "left_semi")
        )
        assignments = _assign_comparison_tiles(
            _prune_candidates(oversized_members, bags, threshold),
            clusters,
            block_shingles,
        )
        edges = _verified_links(assignments, bags, threshold, block_shingles)
        clusters = connected_components(clusters.union(edges))

    bag_clusters = distinct_sketches.join(
        clusters, F.col("doc_id") == F.col("node"), "left"
    ).selectExpr("fingerprint", "coalesce(parent, doc_id) AS class_id")
    return lookup_join(sketches, bag_clusters, ["fingerprint"]).selectExpr(
        "doc_id", "class_id", "doc_id <=> class_id AS kept", "identity"
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate cluster, with all its columns."""
    representatives = (
        cluster_near_duplicates(docs, threshold)
        .filter("kept")
        .select("identity")
        .distinct()
    )
    return select_document_copies(docs, representatives.withColumn("copies", F.lit(1)))


def _min_doc_id(name: str) -> Column:
    return F.min("doc_id").alias(name)


def _member_load(block_shingles: int) -> Column:
    """Return the block capacity that a member uses, in shingles."""
    return F.least(F.greatest("size", F.lit(MIN_MEMBER_LOAD)), F.lit(block_shingles))


def _block_count(condition: Column, block_shingles: int) -> Column:
    """Return the number of blocks needed for the group members that satisfy ``condition``."""
    load = F.sum(F.when(condition, _member_load(block_shingles)).otherwise(0))
    return F.ceil(load / block_shingles).alias("blocks")


def _find_candidate_groups(
    sketches: DataFrame, bands: int, band_size: int
) -> DataFrame:
    """Return ``pivot, doc_id, size`` per member of a shared bucket; ``pivot`` is its minimum id."""
    band_bytes = 2 * band_size
    buckets = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in range(bands)
    ]
    banded = sketches.select(
        "doc_id", "size", F.explode(F.array(*buckets)).alias("bucket")
    )
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(_min_doc_id("pivot"), F.count("*").alias("members"))
        .filter("members > 1")
        .drop("members")
    )
    return (
        lookup_join(banded, shared_buckets, ["bucket"], "inner")
        .select("pivot", "doc_id", "size")
        .distinct()
    )


def _prune_candidates(
    members: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    """Drop members that share too few shingles to match any other, and add the ``aloof`` flag.

    Shingles unique to one member, across all oversized groups, add to a union but never to an
    intersection. ``aloof`` is true if the member would miss the threshold against any document
    with at least as many unique shingles. In a pair of flagged members one always has at least as
    many as the other, so they cannot match.
    """
    version_key = ["doc_id", "size", "version"]
    member_bags = bags.join(members, "doc_id", "left_semi").selectExpr(
        "doc_id", "size(bag) AS size", "xxhash64(bag) AS version", "bag"
    )
    unique_shingles = (
        member_bags.select(*version_key, F.explode("bag").alias("shingle"))
        .groupBy("shingle")
        .agg(
            *[F.min(name).alias(name) for name in version_key],
            F.count("*").alias("own"),
        )
        .filter("own = 1")
        .drop("shingle")
        .unionByName(member_bags.select(*version_key, F.lit(0).alias("own")))
    )
    unique_counts = unique_shingles.groupBy(*version_key).agg(F.sum("own").alias("own"))
    min_unique_counts = unique_counts.groupBy("doc_id", "size").agg(
        F.min("own").alias("own")
    )
    size, num_unique = F.col("size"), F.col("own")
    return (
        members.join(min_unique_counts, ["doc_id", "size"])
        .filter((size - num_unique) / size >= threshold)
        .withColumn("aloof", (size - num_unique) / (size + num_unique) < threshold)
    )


def _assign_comparison_tiles(
    members: DataFrame, clusters: DataFrame, block_shingles: int
) -> DataFrame:
    """Assign each pair of members in an oversized group to a common tile, unless they share a flag.

    Each flag combination (``side``) has its own blocks, numbered so that ``block % SIDES == side``.
    """
    clustered = materialize_as_parquet(
        members.join(
            clusters.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        ).selectExpr(
            "pivot", "doc_id", "size", "aloof", "coalesce(parent, doc_id) AS class_id"
        )
    )
    sort_key = F.struct("count", "class_id")
    largest = clustered.groupBy("pivot", "class_id").count().groupBy("pivot")
    largest = largest.agg(F.max(sort_key).class_id.alias("largest"))
    flags = F.expr(
        f"IF(class_id = largest, {IN_LARGEST_CLASS}, 0) + IF(aloof, {ALOOF}, 0)"
    )
    flagged = materialize_as_parquet(
        lookup_join(clustered, largest, ["pivot"]).withColumn("side", flags)
    )
    blocks_per_side = [
        _block_count(F.col("side") == side, block_shingles) for side in range(SIDES)
    ]
    block_counts = flagged.groupBy("pivot").agg(
        F.array(*blocks_per_side).alias("blocks")
    )
    return (
        lookup_join(flagged, block_counts, ["pivot"])
        .withColumn(
            "own",
            F.expr(f"side + {SIDES} * pmod(xxhash64(pivot, doc_id), blocks[side])"),
        )
        .select("*", F.posexplode("blocks").alias("facing", "filled"))
        .filter("(side & facing) = 0 AND filled > 0")
        .withColumn(
            "met", F.expr(f"explode(sequence(facing, {SIDES} * filled - 1, {SIDES}L))")
        )
        .withColumns(
            {
                "one_block": F.least("own", "met"),
                "other_block": F.greatest("own", "met"),
            }
        )
    )


def _verified_links(
    assignments: DataFrame, bags: DataFrame, threshold: float, block_shingles: int
) -> DataFrame:
    """Return a spanning forest of the verified matches within each tile.

    Tile sizes are skewed: most hold two documents and a few hold hundreds. Hash partitioning would
    give some tasks several large tiles, so tiles are ordered and split into ranges of equal load.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        left, right = _find_similar_pairs(tile["bag"].combine_chunks(), threshold)
        return build_star_edges(ids[left], ids[right])

    loads = assignments.groupBy(*TILE_KEY).agg(
        F.sum(_member_load(block_shingles)).alias("load")
    )
    cumulative_loads, totals = with_running_totals(
        loads, [F.xxhash64(*TILE_KEY), *TILE_KEY], so_far=F.col("load")
    )
    load_per_task = max(
        block_shingles,
        totals["so_far"] // get_shuffle_partitions(bags.sparkSession) + 1,
    )
    tasks = cumulative_loads.selectExpr(
        *TILE_KEY, f"int((so_far - load) DIV {load_per_task}) AS task"
    )
    tiles = (
        assignments.select(*TILE_KEY, "doc_id")
        .join(tasks, TILE_KEY)
        .join(bags, "doc_id")
        .repartitionById(totals["so_far"] // load_per_task + 1, "task")
        .groupBy("task", *TILE_KEY)
    )
    return materialize_as_parquet(tiles.applyInArrow(verify_tile, EDGE_SCHEMA))


def _find_similar_pairs(
    sets: pa.ListArray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of sets that meet the Jaccard threshold, using an incidence matrix."""
    sizes = sets.value_lengths().to_numpy()
    elements = sets.flatten().to_numpy()
    order = np.argsort(elements)
    elements = elements[order]
    rows = np.repeat(np.arange(len(sets)), sizes)[order]
    is_repeat = np.concatenate(([False], elements[1:] == elements[:-1], [False]))
    is_shared = is_repeat[:-1] | is_repeat[1:]
    rows = rows[is_shared]
    columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1

    overlaps = np.zeros((len(sets), len(sets)))
    num_columns = columns.max(initial=-1) + 1
    for start in range(0, num_columns, MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(columns, (start, start + MATRIX_COLUMNS)))
        incidence = np.zeros(
            (len(sets), min(MATRIX_COLUMNS, num_columns - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlaps += incidence @ incidence.T
    return np.nonzero(
        np.triu(overlaps / (sizes[:, None] + sizes - overlaps) >= threshold, 1)
    )
