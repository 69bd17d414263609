"""Tests that quotas match sequential Sainte-Lague apportionment and the mix meets its targets."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from orderstar.llm.mixing import (
    apportion_blocks,
    weights_by_source,
    mix_sources,
    mixed_documents,
    mixed_passages,
    cyclic_weights,
)
from tests.llm.corpora import assert_native_plan, documents, generate_text
from tests.support import LARGE_DATA_CONF, settings, collect_sorted_rows

SOURCES = ["web", "web", "Books", "émigré", None, "web", "news"]
ROWS = [
    *[(n, generate_text(n, 20 + n * 7 % 90), SOURCES[n % 7]) for n in range(400)],
    (400, generate_text("tiny", 300), "a tiny one"),
    (401, None, "wordless"),
    (402, " \t\r\n", "wordless"),
    (403, "one\u00a0word\vand\ftwo\tmore", "news"),
    (404, "word " * 5_000, "web"),
    (None, "no id", "news"),
    *[(405, "said twice", "news")] * 2,
]


def compute_reference_targets(sizes: dict, weights: dict) -> dict:
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(3 * sizes[name] for name in capped)
        scale = remaining_budget / sum(weights[name] for name in sizes.keys() - capped)
        over_cap = {
            name
            for name in sizes.keys() - capped
            if scale * weights[name] > 3 * sizes[name]
        }
        if not over_cap:
            return {
                n: 3 * sizes[n] if n in capped else scale * weights[n] for n in sizes
            }
        capped |= over_cap


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(documents(spark, ROWS), cyclic_weights(1, 2, 3), shards=4)


@pytest.mark.parametrize(
    "targets, blocks",
    [([53, 24, 23], 7), ([5, 5, 5, 5], 10), ([900, 1, 1, 1, 40, 7], 1003)],
)
def test_quotas_match_sequential_apportionment(spark, targets, blocks):
    allocated, expected = Counter(), Counter()
    for block in range(blocks):
        source_rank = max(
            range(len(targets)),
            key=lambda n: Fraction(targets[n], 2 * allocated[n] + 1),
        )
        allocated[source_rank] += 1
        shard = next(shard for shard in range(3) if block < blocks * (shard + 1) // 3)
        expected[source_rank, shard] += 1
    targets_df = spark.createDataFrame(
        enumerate(map(float, targets)), "source_rank int, target double"
    )
    quotas = apportion_blocks(targets_df, blocks, shards=3).collect()
    assert (
        Counter({(row.source_rank, row.shard): row.blocks for row in quotas})
        == expected
    )


def test_sources_meet_capped_targets(mix):
    rows = mix.collect()
    assert len(rows) == len(ROWS)
    assert [row.size for row in rows if row.doc_id in (401, 402)] == [0, 0]
    assert [row.size for row in rows if row.doc_id == 403] == [4]
    source_sizes, sampled_words = Counter(), Counter()
    for row in rows:
        source_sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    source_names = ["Books", "a tiny one", "news", "web", "wordless", "émigré", None]
    targets = compute_reference_targets(
        source_sizes, {name: n % 3 + 1 for n, name in enumerate(source_names)}
    )
    assert targets["a tiny one"] == 900
    for row in rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert sampled_words[row.source] == pytest.approx(row.target, rel=0.005)
        full_epochs = sampled_words[row.source] // max(row.source_size, 1)
        assert full_epochs * row.size <= row.taken <= min(3, full_epochs + 1) * row.size
    assert_native_plan(mix)


def test_sources_are_balanced_across_shards(mix):
    word_counts = defaultdict(Counter)
    for row in mix.collect():
        for shard, first_word, count in row.draws:
            assert 0 <= first_word < first_word + count <= row.size
            word_counts[row.source][shard] += count
    for words_per_shard in word_counts.values():
        assert len(words_per_shard) == 4
        assert max(words_per_shard.values()) - min(words_per_shard.values()) <= 8


def test_mix_depends_on_seed_but_not_partitioning(spark, mix):
    def collect_mix(seed):
        docs_df = documents(spark, ROWS[::-1]).repartition(5)
        mix_df = mix_sources(docs_df, cyclic_weights(1, 2, 3), shards=4, seed=seed)
        return collect_sorted_rows(mix_df, "doc_id", "taken")

    with settings(spark, LARGE_DATA_CONF):
        assert (
            collect_mix(0)
            == collect_sorted_rows(mix, "doc_id", "taken")
            != collect_mix(1)
        )


def test_upsampling_repeats_whole_documents(spark, mix):
    docs_df = documents(spark, ROWS)
    mixed_df = mixed_documents(docs_df, mix)
    assert mixed_df.dtypes == docs_df.dtypes
    assert mixed_df.subtract(docs_df).isEmpty()
    actual_counts = Counter(row.doc_id for row in mixed_df.collect())
    expected_counts = Counter()
    for row in mix.filter("size > 0").collect():
        expected_counts[row.doc_id] += row.taken / row.size
    assert all(
        abs(actual_counts[doc_id] - count) <= 0.5
        for doc_id, count in expected_counts.items()
    )
    assert set(actual_counts.values()) >= {1, 2, 3}


def test_unlisted_sources_are_excluded_and_max_epochs_limits_mix_size(spark):
    docs_df = documents(
        spark, [(1, "a b c", "web"), (2, "d e", "news"), (3, "f", None)]
    )
    mix_df = mix_sources(docs_df, weights_by_source({"news": 1}), max_epochs=2)
    assert collect_sorted_rows(mix_df, "doc_id", "target", "taken") == [
        (1, 0, 0),
        (2, 4, 4),
        (3, 0, 0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no rows", "no words"])
def test_empty_input_samples_no_words(spark, rows):
    mix_df = mix_sources(documents(spark, rows), cyclic_weights(1))
    assert collect_sorted_rows(mix_df, "size", "source_size", "target", "taken") == [
        (0, 0, 0, 0)
    ] * len(rows)


def test_passages_contain_exactly_the_sampled_words(spark):
    rows = [
        (n, generate_text(n, 40 + n).replace("a ", "a\n\t"), "ab"[n % 2])
        for n in range(30)
    ]
    rows += [
        rows[0],
        (None, " no id ", None),
        (40, None, "a"),
        (41, generate_text("long", 3000), "a"),
    ]
    docs_df = documents(spark, rows)
    text_by_id = {doc_id: text for doc_id, text, _ in rows}
    mix_df = mix_sources(docs_df, cyclic_weights(1, 2), shards=4)
    passages_df = mixed_passages(docs_df, mix_df)
    words_per_shard = Counter()
    for row in passages_df.collect():
        assert row.text in text_by_id[row.doc_id]
        assert (
            row.text.split()
            == text_by_id[row.doc_id].split()[row.first_word :][: row.words]
        )
        words_per_shard[row.shard] += len(row.text.split())
    total_words = sum(row.taken for row in mix_df.collect())
    assert words_per_shard.total() == total_words
    assert dict(words_per_shard) == pytest.approx(
        dict.fromkeys(range(4), total_words / 4), abs=2
    )
    assert_native_plan(passages_df)
