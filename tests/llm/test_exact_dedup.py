"""Tests that exact deduplication groups byte-identical texts regardless of the index layout."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from orderstar.llm.exact_dedup import HashIndex, build_index, drop_exact_duplicates
from tests.llm.corpora import assert_native_plan, documents, generate_text
from tests.support import in_order, collect_sorted_rows

LONG_TEXT = "long " * 400_000
EDGE_CASE_ROWS = [
    *enumerate(
        [
            None,
            "",
            " ",
            "a",
            "A",
            "a ",
            "é",
            "e\u0301",
            LONG_TEXT + "x",
            LONG_TEXT + "y",
            LONG_TEXT + "x",
        ]
    ),
    *[(20, "twice"), (20, "twice"), (21, "one text"), (21, "another text")],
    *[(None, "a"), (None, "no id"), (-(2**63), "ends"), (2**63 - 1, "ends")],
]
DUPLICATE_HEAVY_ROWS = [
    (n, generate_text(n % 3 and n % 400, 12)) for n in range(100, 1000)
]
COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def brute_force_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    expected = []
    for text, ids in ids_by_text.items():
        keep_id = max((n for n in ids if n is not None), default=None)
        digest = sha256(text.encode()).hexdigest()
        expected += [(n, keep_id, len(ids), n == keep_id, digest) for n in ids]
    return in_order(expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_duplicate_groups_match_brute_force(spark, rows):
    entries_df = build_index(documents(spark, rows)).entries()
    assert collect_sorted_rows(entries_df, *COLUMNS) == brute_force_dedup(rows)
    assert_native_plan(entries_df)


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    index = build_index(
        documents(spark, DUPLICATE_HEAVY_ROWS), key=F.length("text") % 2
    )
    assert collect_sorted_rows(index.entries(), *COLUMNS) == brute_force_dedup(
        DUPLICATE_HEAVY_ROWS
    )


def test_hash_directory_doubles_and_hot_key_is_split_across_tasks(spark, tmp_path):
    index_dir = str(tmp_path / "index")
    build_index(documents(spark, DUPLICATE_HEAVY_ROWS), index_dir, bucket_bytes=6000)
    index = HashIndex(spark, index_dir)
    assert collect_sorted_rows(index.entries(), *COLUMNS) == brute_force_dedup(
        DUPLICATE_HEAVY_ROWS
    )

    slots = index.directory().collect()
    assert sorted(row.slot for row in slots) == list(range(2 ** slots[0].global_depth))
    assert len({row.local_depth for row in slots}) > 1
    for row in slots:
        unused_bits = row.global_depth - row.local_depth
        assert row.slot >> unused_bits << unused_bits == row.bucket
    owner_counts_df = spark.read.parquet(f"{index_dir}/pages").groupBy("owner").count()
    assert (
        owner_counts_df.agg(F.max("count")).first()[0] < len(DUPLICATE_HEAVY_ROWS) / 6
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert deduped_df.exceptAll(docs_df).isEmpty()
    expected_keys = {
        (row[0], row[4]) for row in brute_force_dedup(EDGE_CASE_ROWS) if row[3]
    }
    assert collect_sorted_rows(deduped_df, "doc_id") == in_order(
        key[:1] for key in expected_keys
    )
