"""Approximate maximum inner product search using multi-probe p-stable LSH.

The buckets of all tables are partitioned into cells of bounded size. A vector is routed to the
cells of its buckets, and a query only to the cells of the buckets it probes. Cells are as large as
a task can comfortably hold, because every cell a query probes adds a copy of the query and a result
list to the shuffle. A cell with too many vectors or queries is split into a grid. Candidates are
scored exactly on the original vectors, and each query's top results are merged across tables.

The tables are tuned to a target recall on a sample of queries whose true neighbours are found by
brute force. The fraction of the data that a query must scan depends on its distribution: small if
the data is clustered, and large if it has no structure.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.llm.batches import lengths_to_offsets
from orderstar.llm.corpus import in_sample
from orderstar.llm.pstable_tables import HashTables, fit_tables, single_bucket_tables
from orderstar.llm.reranking import BucketedVectors, find_top_k_candidates
from orderstar.operators.joins import lookup_join
from orderstar.sources.scratch import materialize_as_parquet

# 64 MB of double-precision vectors. Short vectors are charged a minimum size to cover row overhead.
CELL_COMPONENTS, LEAST_COMPONENTS = 2**23, 64
# Bucket sizes vary, so leave headroom in each cell to keep splits rare.
CELL_FILL_FACTOR = 0.8
# Shrink cells by up to this factor so that every core has work.
CELL_SHRINK_FACTOR = 4
# For cell sizing, a query counts as one vector, plus one per this many buckets it probes there.
BUCKETS_PER_VECTOR = 32
ROUTING_BATCH_SIZE = 256
MERGE_FAN_IN = 64
GRID_KEY = ["cell", "row_part", "query_part"]
# Sorting these structs in ascending order ranks them nearest first, with ties broken by id.
CANDIDATES_SCHEMA = (
    "query_id bigint, part bigint, found array<struct<cost: double, vec_id: bigint>>"
)


@dataclass(frozen=True)
class VectorIndex:
    """Materialized valid vectors and the hash tables used to search them."""

    vectors: DataFrame
    rows: int
    dimensions: int
    tables: HashTables
    cell_rows: int

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Find ``k`` approximate nearest neighbours per ``vec_id, embedding`` query row.

        Returns ``query_id, rank, vec_id, score``, excluding the query's own id. The score is the
        exact double-precision inner product, and ties go to the smaller id. A query whose probes
        find fewer than ``k`` results falls back to brute force. Like the indexed vectors, queries
        are filtered by ``filter_valid_embeddings``.
        """
        queries = materialize_as_parquet(filter_valid_embeddings(queries))
        results = materialize_as_parquet(self._best_found(queries, k))
        complete = results.filter(F.size("found") == k)
        fallback_queries = materialize_as_parquet(
            queries.join(complete, F.expr("vec_id = query_id"), "left_anti")
        )
        if not fallback_queries.isEmpty():
            complete = complete.union(
                self.exhaustive()._best_found(fallback_queries, k)
            )
        return _explode_ranked_results(complete)

    def exhaustive(self) -> "VectorIndex":
        """Return a single-bucket index over the same vectors, for blockwise brute-force search."""
        return replace(self, tables=single_bucket_tables(self.dimensions))

    def recall(self, queries: DataFrame, k: int) -> float:
        """Return the fraction of the true ``k`` nearest neighbours that ``search`` finds."""
        join_keys = ["query_id", "vec_id"]
        results = self.search(queries, k).select(*join_keys, F.lit(1).alias("hit"))
        ground_truth = (
            self.exhaustive().search(queries, k).join(results, join_keys, "left")
        )
        hits, total = ground_truth.agg(F.count("hit"), F.count("*")).first()
        return hits / total if total else 1.0

    def _cell_count(self) -> int:
        min_cells = (
            self.rows * len(self.tables.offsets) / (self.cell_rows * CELL_FILL_FACTOR)
        )
        cores = self.vectors.sparkSession.sparkContext.defaultParallelism
        return ceil(max(1, min_cells, min(min_cells * CELL_SHRINK_FACTOR, cores)))

    def _best_found(self, queries: DataFrame, k: int) -> DataFrame:
        tables = self.tables
        dimensions = self.dimensions
        num_cells = self._cell_count()
        # Among duplicate vectors only the first k + 1 matter: k results, plus the query itself.
        # Partition by the hash first, because it is much cheaper to sort than the embedding.
        duplicate_window = Window.partitionBy(F.xxhash64("embedding"), "embedding")
        duplicate_rank = F.row_number().over(duplicate_window.orderBy("vec_id"))
        eligible = (
            self.vectors.withColumn("copy", duplicate_rank)
            .filter(f"copy <= {k + 1}")
            .drop("copy")
        )
        vector_cells = _explode_cell_assignments(
            materialize_as_parquet(
                _route_to_cells(eligible, tables.buckets, dimensions, num_cells)
            )
        )
        # Explode before writing: with thousands of buckets, a query row is too big for batch reads.
        query_cells = materialize_as_parquet(
            _explode_cell_assignments(
                _route_to_cells(queries, tables.probe_sequences, dimensions, num_cells)
            )
        )

        def count_partitions(
            assignments: DataFrame, row_weight: Column, name: str
        ) -> DataFrame:
            return assignments.groupBy("cell").agg(
                F.ceil(F.sum(row_weight) / self.cell_rows).alias(name)
            )

        grid = materialize_as_parquet(
            count_partitions(vector_cells, F.lit(1), "row_parts").join(
                count_partitions(
                    query_cells,
                    1 + F.size("buckets") / BUCKETS_PER_VECTOR,
                    "query_parts",
                ),
                "cell",
            )
        )
        num_tiles = grid.agg(F.sum(grid.row_parts * grid.query_parts)).first()[0] or 1

        def assign_tiles(
            assignments: DataFrame, hashed_col: str, replicated_col: str
        ) -> DataFrame:
            tiled = lookup_join(assignments, grid, ["cell"], "inner").select(
                *assignments.columns,
                F.pmod(F.xxhash64("vec_id"), f"{hashed_col}s").alias(hashed_col),
                F.explode(F.sequence(F.lit(0), F.col(f"{replicated_col}s") - 1)).alias(
                    replicated_col
                ),
            )
            return tiled.repartition(2 * num_tiles, *GRID_KEY)

        def rerank(key: tuple, vector_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
            candidates = find_top_k_candidates(
                _to_bucketed_vectors(vector_rows, dimensions),
                _to_bucketed_vectors(query_rows, dimensions),
                k,
            )
            merge_group = np.full(len(query_rows), key[1].as_py() // MERGE_FAN_IN)
            return pa.table(
                {
                    "query_id": query_rows["vec_id"],
                    "part": merge_group,
                    "found": candidates,
                }
            )

        top_k = _merge_top_k(F.collect_list("found"), k, len(tables.offsets))
        return (
            assign_tiles(vector_cells, "row_part", "query_part")
            .groupBy(*GRID_KEY)
            .cogroup(
                assign_tiles(query_cells, "query_part", "row_part").groupBy(*GRID_KEY)
            )
            .applyInArrow(rerank, CANDIDATES_SCHEMA)
            .groupBy("query_id", "part")
            .agg(top_k.alias("found"))
            .groupBy("query_id")
            .agg(top_k.alias("found"))
        )


def build_vector_index(
    embeddings: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    tables: int = 12,
    probes_per_table: int = 256,
    sample_queries: int = 200,
    cell_rows: int | None = None,
    seed: int = 0,
) -> VectorIndex:
    """Index all valid ``vec_id, embedding`` rows, tuned to the target ``recall`` at ``k``.

    Sampling is used only for tuning, where ``sample_queries`` rows are searched against all rows.
    A task holds ``cell_rows`` vectors at a time (64 MB by default); this does not affect results.
    """
    vectors = materialize_as_parquet(filter_valid_embeddings(embeddings))
    norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    num_rows, dimensions, radius = vectors.agg(
        F.count("*"), F.max(F.size("embedding")), F.max(norm)
    ).first()
    dimensions = dimensions or 1
    cell_rows = cell_rows or ceil(CELL_COMPONENTS / max(dimensions, LEAST_COMPONENTS))
    index = VectorIndex(
        vectors, num_rows, dimensions, single_bucket_tables(dimensions), cell_rows
    )
    if num_rows < 2:
        return index

    sample = vectors.filter(in_sample(vectors, "vec_id", sample_queries, seed))
    ground_truth = dict(
        index._best_found(sample, k).select("query_id", "found.vec_id").collect()
    )
    id_list = ", ".join(map(str, set(ground_truth).union(*ground_truth.values())))
    fetched = vectors.filter(f"vec_id IN ({id_list})").toArrow()
    vectors_by_id = dict(
        zip(fetched["vec_id"].to_pylist(), _to_embedding_matrix(fetched, dimensions))
    )
    queries = np.array([vectors_by_id[query_id] for query_id in ground_truth])
    neighbours = [
        np.array([vectors_by_id[vec_id] for vec_id in ids])
        for ids in ground_truth.values()
    ]
    fitted_tables = fit_tables(
        queries, neighbours, radius, tables, probes_per_table, recall, seed
    )
    return replace(index, tables=fitted_tables)


def filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return the valid embeddings, deduplicated by ``vec_id``.

    Drops rows with a null id, and vectors that are null, empty, all zero, or contain a null or
    non-finite component. If an id has several vectors, the lexicographically smallest is kept.
    Search treats shorter vectors as zero-padded.
    """

    def is_finite(component: Column) -> Column:
        return F.coalesce(F.abs(component) < float("inf"), F.lit(False))

    return (
        embeddings.select(F.col("vec_id").cast("long"), "embedding")
        .filter(F.col("vec_id").isNotNull() & F.forall("embedding", is_finite))
        .filter(F.exists("embedding", lambda component: component != 0))
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _route_to_cells(
    vectors: DataFrame, bucket_fn, dimensions: int, num_cells: int
) -> DataFrame:
    """Add a ``visits`` column listing each vector's target cells and its buckets in each."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROUTING_BATCH_SIZE):
                chunk = batch.slice(start, ROUTING_BATCH_SIZE)
                keys = bucket_fn(_to_embedding_matrix(pa.table(chunk), dimensions))
                keys = np.take_along_axis(
                    keys, (keys % num_cells).argsort(axis=1, kind="stable"), 1
                )
                is_cell_start = np.diff(keys % num_cells, axis=1, prepend=-1) > 0
                offsets = np.append(np.flatnonzero(is_cell_start), keys.size)
                assignments = pa.StructArray.from_arrays(
                    [
                        keys[is_cell_start] % num_cells,
                        pa.ListArray.from_arrays(offsets, keys.ravel()),
                    ],
                    ["cell", "buckets"],
                )
                row_assignments = pa.ListArray.from_arrays(
                    lengths_to_offsets(is_cell_start.sum(axis=1)), assignments
                )
                yield chunk.append_column("visits", row_assignments)

    visits_ddl = "visits array<struct<cell: bigint, buckets: array<bigint>>>"
    return vectors.mapInArrow(route_batches, f"{vectors.schema.toDDL()}, {visits_ddl}")


def _explode_cell_assignments(routed: DataFrame) -> DataFrame:
    return routed.select("vec_id", "embedding", F.inline("visits"))


def _to_bucketed_vectors(assignments: pa.Table, dimensions: int) -> BucketedVectors:
    ids = assignments["vec_id"].to_numpy()
    buckets = assignments["buckets"].combine_chunks()
    return BucketedVectors(ids, _to_embedding_matrix(assignments, dimensions), buckets)


def _to_embedding_matrix(rows: pa.Table, dimensions: int) -> np.ndarray:
    """Return the embeddings as a float64 matrix, zero-padded or truncated to ``dimensions``.

    Truncation is safe because components beyond the index's dimensions would be multiplied by zero.
    """
    embeddings = rows["embedding"].combine_chunks()
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(embeddings), max(dimensions, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return np.ascontiguousarray(matrix[:, :dimensions])


def _merge_top_k(candidate_lists: Column, k: int, tables: int) -> Column:
    """Merge lists into the top ``k`` distinct candidates. Each occurs at most once per table.

    ``array_distinct`` is quadratic on structs, so first truncate to the entries that can qualify.
    """
    top_candidates = F.slice(F.sort_array(F.flatten(candidate_lists)), 1, k * tables)
    return F.slice(F.array_distinct(top_candidates), 1, k)


def _explode_ranked_results(results: DataFrame) -> DataFrame:
    return results.select("query_id", F.posexplode("found")).selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_id AS vec_id", "0 - col.cost AS score"
    )
