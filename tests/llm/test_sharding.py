"""Tests that shards are balanced by byte size and have contiguous slots, even on skewed data."""

from collections import defaultdict
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderstar.llm.ranges import quantile_splitters, range_index
from orderstar.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import assert_native_plan, documents, generate_text
from tests.support import (
    LARGE_DATA_CONF,
    in_order,
    collect_rows,
    settings,
    collect_sorted_rows,
)

# A third of the rows share one text; every other text appears twice.
SKEWED_ROWS = [
    (n, generate_text(n % 3 and n // 3, 5 + (n % 3 and n // 3 % 40)))
    for n in range(3, 6003)
]


def group_by_shard(assignments_df) -> dict[int, list]:
    shards = defaultdict(list)
    for row in assignments_df.orderBy("slot").collect():
        shards[row.shard].append(row)
    for rows in shards.values():
        assert [row.slot for row in rows] == list(range(len(rows)))
    return shards


def test_balances_shards_and_splits_only_oversized_duplicate_groups(spark):
    assignments_df = assign_shards(documents(spark, SKEWED_ROWS), 16)
    shards = group_by_shard(assignments_df)
    text_by_id = dict(SKEWED_ROWS)
    mean_size = sum(len(text) + 1 for text in text_by_id.values()) / 16
    assert sorted(shards) == list(range(16))
    shards_by_text = defaultdict(set)
    for shard, rows in shards.items():
        assert sum(row.size for row in rows) == pytest.approx(mean_size, rel=0.02)
        for row in rows:
            shards_by_text[text_by_id[row.doc_id]].add(shard)
    assert [
        text for text, shard_ids in shards_by_text.items() if len(shard_ids) > 1
    ] == [text_by_id[3]]
    assert_native_plan(assignments_df)
    with settings(spark, LARGE_DATA_CONF):
        assert collect_sorted_rows(
            assign_shards(documents(spark, SKEWED_ROWS[::-1]), 16)
        ) == collect_sorted_rows(assignments_df)


def test_assigns_every_edge_case_row_to_a_shard(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "é"),
        (4, "x" * 3_000_000),
        *[(2**63 - 1, "again")] * 30,
    ]
    assignments_df = assign_shards(documents(spark, rows), 16)
    assert set(group_by_shard(assignments_df)) <= set(range(16))
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [(doc_id, len(data) + 1, crc32(data)) for doc_id, data in encoded]
    assert collect_sorted_rows(
        assignments_df, "doc_id", "size", "text_crc32"
    ) == in_order(expected)


def test_empty_input_produces_no_shards(spark):
    assert assign_shards(documents(spark, []), 16).collect() == []


def test_written_files_match_shard_assignments(spark, tmp_path):
    docs = documents(spark, SKEWED_ROWS[:300])
    write_shards(docs, str(tmp_path / "shards"), 3)
    tables = [
        pq.read_table(path) for path in sorted((tmp_path / "shards").glob("part-*"))
    ]
    shards = group_by_shard(assign_shards(docs, 3))
    assert [table["doc_id"].to_pylist() for table in tables] == [
        [row.doc_id for row in shards[shard]] for shard in range(3)
    ]
    assert tables[0].column_names == docs.columns


def test_range_lower_bound_is_inclusive(spark):
    splitters = [(1, 1), (1, 2), (2, 0), (4, 1), (4, 2)]
    keys_df = spark.range(18).selectExpr("id DIV 3 AS key", "id % 3 AS tie")
    indexed_df = keys_df.select("*", range_index(splitters, F.col("key"), F.col("tie")))
    for key, tiebreaker, index in collect_rows(indexed_df):
        assert index == sum(splitter <= (key, tiebreaker) for splitter in splitters)


def test_splitters_use_weighted_quantiles():
    sample = [((1, 0), 1.0), ((2, 0), 1.0), ((3, 0), 1.0), ((4, 0), 6.0), ((5, 0), 1.0)]
    assert quantile_splitters(sample, 2) == quantile_splitters(sample, 3) == [(4, 0)]
