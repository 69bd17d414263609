"""Tests for approximate nearest neighbour search: recall, exact scores and multi-probe order."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderstar.llm.nearest_neighbours import _merge_top_k, build_vector_index
from orderstar.llm.pstable_tables import HashTables, augment_queries
from orderstar.llm.reranking import BucketedVectors, find_top_k_candidates
from tests.llm.corpora import with_clashing_columns
from tests.support import (
    LARGE_DATA_CONF,
    settings,
    measure_shuffle_bytes,
    collect_sorted_rows,
)


def embeddings(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return with_clashing_columns(df)


def generate_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(4)
    centroids = rng.standard_normal((40, 24))
    points = centroids[rng.integers(40, size=count)] + 0.15 * rng.standard_normal(
        (count, 24)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.mark.parametrize("lengths", ["equal", "varied"])
def test_recall_is_high_and_scores_are_exact(spark, lengths):
    vectors = generate_clustered_vectors(2000)
    if lengths == "varied":
        vectors *= np.random.default_rng(5).lognormal(0, 0.5, (2000, 1))
    vectors_df = embeddings(spark, enumerate(vectors.tolist()))
    index = build_vector_index(vectors_df, k=10, cell_rows=4000)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    neighbours = collect_sorted_rows(index.search(queries_df, 10))
    assert [row[:2] for row in neighbours] == list(
        product(range(0, 2000, 20), range(1, 11))
    )

    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    assert [row[3] for row in neighbours] == pytest.approx(
        [dot_products[row[0], row[2]] for row in neighbours]
    )
    true_ranks = [
        (dot_products[query_id] > dot_products[query_id, n]).sum()
        for query_id, _, n, _ in neighbours
    ]
    recall = np.mean(np.array(true_ranks) < 10)
    assert recall >= 0.9
    if lengths == "equal":
        assert index.recall(queries_df, 10) == pytest.approx(recall)
        buckets = index.tables.buckets(vectors)
        probe_sequences = index.tables.probe_sequences(vectors[:50])
        assert (
            np.mean(
                [np.isin(buckets, probes).any(axis=1) for probes in probe_sequences]
            )
            < 0.1
        )


def test_hot_bucket_is_split_and_ties_break_by_smallest_id(spark):
    vectors = generate_clustered_vectors(600)
    vectors[::3] = vectors[0] * np.linspace(1, 1.001, 200)[:, None]
    vectors[300::3] = vectors[597]
    vectors_df = embeddings(spark, enumerate(vectors.tolist()))
    with settings(spark, LARGE_DATA_CONF):
        index = build_vector_index(
            vectors_df, k=3, tables=2, sample_queries=20, cell_rows=64
        )
        neighbours_df = index.search(vectors_df.filter(F.col("vec_id").isin(0, 303)), 3)
        assert collect_sorted_rows(neighbours_df, "query_id", "rank", "vec_id") == [
            *[(0, 1, 300), (0, 2, 303), (0, 3, 306)],
            *[(303, 1, 300), (303, 2, 306), (303, 3, 309)],
        ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (1, [-9.0, -9.0]),
        (2, [3.0]),
        (2, [3.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = embeddings(spark, [*rows, *enumerate(invalid_vectors, 10)])
    neighbours_df = build_vector_index(vectors_df).search(
        vectors_df.filter("vec_id NOT IN (1, 2)"), 20
    )
    assert collect_sorted_rows(neighbours_df) == [(0, 1, 2, 3.0), (0, 2, 1, -27.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["none", "one"])
def test_empty_or_single_vector_index_returns_no_neighbours(spark, rows):
    vectors_df = embeddings(spark, rows)
    assert build_vector_index(vectors_df).search(vectors_df, 20).collect() == []


def test_probes_all_adjacent_buckets_by_increasing_distance():
    tables = HashTables.draw(5, 1.0, (2, 3), 0.5, 27, seed=1)
    query = np.arange(1.0, 6)[None]
    positions = (
        np.tensordot(augment_queries(query)[0], tables.projections, 1) + tables.offsets
    )
    costs = {}
    for table, perturbation in product(range(2), product((-1, 0, 1), repeat=3)):
        slots = np.floor(positions[table]).astype(int) + perturbation
        distances = positions[table] - np.clip(positions[table], slots, slots + 1)
        costs[(slots * tables.multipliers[table]).sum() + table] = (distances**2).sum()
    assert tables.probe_sequences(query)[0].tolist() == sorted(costs, key=costs.get)


@pytest.mark.parametrize("pairs_at_once", [1, 500, 10**6])
@pytest.mark.parametrize("row_count, query_count", [(400, 60), (0, 3), (3, 0)])
def test_top_k_candidates_match_brute_force_including_ties(
    row_count, query_count, pairs_at_once
):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((20, 33))[rng.integers(20, size=400)]
    vectors[::2] *= 1 + 2.0**-52 * rng.integers(3, size=(200, 1))

    def make_bucketed_vectors(count: int, num_buckets: int) -> BucketedVectors:
        bucket_lists = [
            rng.permutation(num_buckets)[: 1 + n % 3].tolist() for n in range(count)
        ]
        return BucketedVectors(
            -np.arange(count),
            vectors[:count],
            pa.array(bucket_lists, pa.list_(pa.int64())),
        )

    rows = make_bucketed_vectors(row_count, 4)
    queries = make_bucketed_vectors(query_count, 6)
    expected = []
    for query_id, query, probes in zip(
        queries.ids, queries.vectors, queries.buckets.to_pylist()
    ):
        scored_rows = zip(
            -np.einsum("ij,j->i", rows.vectors, query),
            rows.ids,
            rows.buckets.to_pylist(),
        )
        candidates = [
            (cost, n)
            for cost, n, buckets in scored_rows
            if n != query_id and set(buckets) & set(probes)
        ]
        expected.append(
            [{"cost": cost, "vec_id": n} for cost, n in sorted(candidates)[:3]]
        )
    assert (
        find_top_k_candidates(rows, queries, 3, pairs_at_once).to_pylist() == expected
    )


def test_top_k_truncates_tied_candidates_by_id():
    ids = np.arange(500)[::-1]
    single_bucket = pa.array([[7]] * 500, pa.list_(pa.int64()))
    rows = BucketedVectors(ids, np.column_stack((np.ones(500), ids)), single_bucket)
    queries = BucketedVectors(
        np.array([1, 900]), np.array([[2.0, 0], [3.0, 0]]), single_bucket[:2]
    )
    assert find_top_k_candidates(rows, queries, 2).to_pylist() == [
        [{"cost": -2.0, "vec_id": 0}, {"cost": -2.0, "vec_id": 2}],
        [{"cost": -3.0, "vec_id": 0}, {"cost": -3.0, "vec_id": 1}],
    ]


def test_merge_top_k_deduplicates_candidates_across_hash_tables(spark):
    candidate_lists = F.array_repeat(
        F.expr("transform(sequence(1, 9), n -> struct(-n AS cost, n))"), 12
    )
    assert spark.range(1).select(_merge_top_k(candidate_lists, 3, 12)["n"]).first()[
        0
    ] == [9, 8, 7]


def test_vectors_are_not_reshuffled_when_queries_fit_in_their_cell(spark):
    vectors_df = embeddings(spark, enumerate(generate_clustered_vectors(1000).tolist()))
    index = build_vector_index(
        vectors_df, k=1, sample_queries=5, cell_rows=1100
    ).exhaustive()
    small_batch_bytes, large_batch_bytes = (
        measure_shuffle_bytes(
            spark,
            lambda: index.search(vectors_df.filter(f"vec_id < {count}"), 1).collect(),
        )
        for count in (10, 1000)
    )
    assert large_batch_bytes < 3 * small_batch_bytes
