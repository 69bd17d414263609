"""Tests that MinHash estimates weighted Jaccard without bias and clusters match an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderstar.llm import near_dedup
from orderstar.llm.bag_minhash import Bags, compute_signatures
from orderstar.llm.components import connected_components, shortcut_to_grandparents
from orderstar.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from tests.llm.corpora import documents, generate_text
from tests.support import LARGE_DATA_CONF, fail_on_call, settings, collect_sorted_rows


def apply_word_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def brute_force_clusters(rows) -> list[tuple[int, int]]:
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        shingles[doc_id] = Counter(
            tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))
        )
    labels = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if (
            5 * (shingles[left] & shingles[right]).total()
            >= 4 * (shingles[left] | shingles[right]).total()
        ):
            low, high = sorted((labels[left], labels[right]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return sorted(labels.items())


@pytest.mark.parametrize(
    "one, other",
    [
        ([1], [10]),
        ([3, 30], [20, 7]),
        ([1] * 90 + [0] * 10, [1] * 100),
        ([1000, 5], [600, 300]),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(one, other):
    weights = np.array([one, other])
    elements = np.random.default_rng(1).integers(
        2**64, size=(50, 1, len(one)), dtype=np.uint64
    )
    bag_weights = np.tile(weights, (50, 1))
    offsets = np.concatenate(([0], (bag_weights > 0).sum(axis=1).cumsum()))
    bag_elements = np.repeat(elements, 2, axis=1).reshape(100, -1)
    signatures = compute_signatures(
        Bags(offsets, bag_elements[bag_weights > 0], bag_weights[bag_weights > 0]), 256
    )
    match_rates = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert match_rates.mean() == pytest.approx(similarity, abs=0.015)
    assert match_rates.std() < 1.4 * (similarity * (1 - similarity) / 256) ** 0.5


def test_clusters_match_brute_force(spark):
    chain_words = generate_text("chain", 300).split()
    long_text = generate_text("long", 60_000)
    repeated_phrase = "la di da di dum "
    texts = [
        *(apply_word_edits(generate_text(n % 15, 120), n, n % 5) for n in range(90)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)),
        *(" ".join(chain_words[::-1][:length]) for length in (54, 44, 35)),
        *(repeated_phrase * repeats for repeats in (10, 11, 30)),
        *(None, "", " \n", "two words", "Two\tWORDS", "two other words"),
    ]
    rows = list(enumerate(texts, -3))
    expected = brute_force_clusters(rows) + [(900, 900), (901, 900), (902, 902)]
    rows += [
        (900, long_text),
        (901, apply_word_edits(long_text, 1, 500)),
        (902, long_text[:200_000]),
    ]
    clusters_df = cluster_near_duplicates(documents(spark, rows))
    assert collect_sorted_rows(clusters_df, "doc_id", "class_id") == expected
    assert collect_sorted_rows(clusters_df.filter("kept"), "doc_id") == sorted(
        {(label,) for _, label in expected}
    )


def test_no_edges_are_lost_when_a_bucket_spans_many_blocks(spark):
    rows = [
        (
            n,
            apply_word_edits(
                generate_text("crowd", 120), n, 1 + (n < 110) + (n < 30) * 7
            ),
        )
        for n in range(120)
    ]
    expected = brute_force_clusters(rows)
    assert 20 < len({label for _, label in expected}) < 110
    with settings(spark, LARGE_DATA_CONF):
        clusters_df = cluster_near_duplicates(
            documents(spark, rows), block_shingles=12_000
        )
        assert collect_sorted_rows(clusters_df, "doc_id", "class_id") == expected


def test_near_duplicates_and_boilerplate_matches_skip_second_verification_pass(
    spark, monkeypatch
):
    similar_rows = [
        (n, apply_word_edits(generate_text("alike", 300), n, 1)) for n in range(100)
    ]
    boilerplate_rows = [
        (n, f"{generate_text('frame', 100)} {generate_text(n, 30)}")
        for n in range(100, 300)
    ]
    verify_calls = fail_on_call(monkeypatch, near_dedup, "_verified_links", 0)
    clusters_df = cluster_near_duplicates(
        documents(spark, similar_rows + boilerplate_rows), block_shingles=10_000
    )
    assert clusters_df.filter("kept").count() == 201
    assert [candidates_df.isEmpty() for candidates_df, *_ in verify_calls] == [
        False,
        True,
    ]


@pytest.mark.parametrize("with_template", [False, True])
def test_hot_bucket_just_below_similarity_threshold_scales_linearly(
    spark, monkeypatch, with_template
):
    # Documents built from the template have a similarity of 0.77 to each other and 0.87 to the template.
    template = generate_text("template", 104)
    rows = [
        (n, template + "".join(f" {n}.{word}" for word in range(15)))
        for n in range(200)
    ]
    rows += [(200, template)] * with_template
    verify_calls = fail_on_call(monkeypatch, near_dedup, "_verified_links", 0)
    clusters_df = cluster_near_duplicates(documents(spark, rows), block_shingles=10_000)
    assert collect_sorted_rows(
        clusters_df, "doc_id", "class_id"
    ) == brute_force_clusters(rows)
    assert clusters_df.filter("kept").count() == (1 if with_template else 200)
    assignment_counts_df = (
        verify_calls[1][0].filter("doc_id < 200").groupBy("pivot", "doc_id").count()
    )
    assert assignment_counts_df.filter("count > 1").isEmpty()


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    text = generate_text(1, 200)
    rows = [
        (5, text),
        (5, text),
        (7, apply_word_edits(text, 1, 1)),
        (None, text),
        (None, "lone"),
        (9, None),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, "lone"),
        (5, text),
        (9, None),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_handles_long_shuffled_chain_and_star_graph(spark):
    ids = random.Random(2).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in zip(ids, ids[1:])]
    edges += [(n, 300) for n in range(301, 400)] * 2
    edges_df = spark.createDataFrame(edges, "node long, parent long")
    components = collect_sorted_rows(connected_components(edges_df, links_per_task=200))
    assert components == [(n, n // 300 * 300) for n in range(400) if n % 300]


def test_skewed_star_graph_edges_are_spread_across_partitions(spark):
    edges_df = spark.range(1, 8001, 1, 8).selectExpr(
        "id AS node", "least(id - 1, 1) AS parent"
    )
    with settings(spark, {**LARGE_DATA_CONF, "spark.sql.adaptive.enabled": "false"}):
        partition_counts = (
            shortcut_to_grandparents(edges_df)
            .groupBy(F.spark_partition_id(), "parent")
            .count()
            .collect()
        )
    assert {row.parent for row in partition_counts} == {0}
    assert sum(row["count"] for row in partition_counts) == 8000
    assert max(row["count"] for row in partition_counts) < 4500
