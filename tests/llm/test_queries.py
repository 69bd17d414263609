"""Tests for the predefined queries against the sample tables."""

import html
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from orderstar.llm import plain_sql, queries
from tests.support import collect_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


def read_columns(folder, table_name, *columns):
    table = pq.read_table(f"{folder}/{table_name}.parquet").select(columns)
    return list(zip(*table.to_pydict().values()))


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_dedup, plain_sql.EXACT_DEDUP_SQL),
        (queries.line_dedup, plain_sql.LINE_DEDUP_SQL),
    ],
    ids=["copies", "lines"],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        expected = conn.sql(statement)
        result_df = query(spark, folder)
        assert result_df.columns == expected.columns
        assert collect_sorted_rows(result_df) == sorted(expected.fetchall())


def test_html_main_text_matches_article_text(spark, folder):
    expected = []
    for page_id, url, page_html in read_columns(
        folder, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", page_html.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(queries.html_main_text(spark, folder)) == sorted(
        expected
    )


def test_sentencepiece_round_trips_every_document(spark, folder):
    assert (
        collect_rows(queries.sentencepiece_nbest(spark, folder), "round_trip")
        == [(True,)] * 1000
    )


def test_source_mix_meets_targets_within_tolerance(spark, folder):
    totals = (
        queries.source_mix(spark, folder)
        .groupBy("source", "target")
        .sum("taken")
        .collect()
    )
    assert [row[2] for row in totals] == pytest.approx(
        [row.target for row in totals], rel=0.005
    )


def test_sixteen_shards_are_balanced_by_size(spark, folder):
    shard_sizes = Counter()
    for row in queries.balanced_shards(spark, folder).collect():
        shard_sizes[row.law, row.shard, row.grown_shard] += row.size
    mean_size = shard_sizes.total() / 16
    assert dict(shard_sizes) == pytest.approx(
        {("bytes", n, None): mean_size for n in range(16)}, rel=0.1
    )


def test_secret_digests_and_counts_match_reported_spans(spark, folder):
    rows = queries.secret_scan(spark, folder).collect()
    for row in rows:
        base_spans = re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans)
        assert row.base_sha256 == sha256(",".join(base_spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(base_spans)
        assert row.spans.count("random") == row.n_assign
    assert sum(row.n_assign for row in rows) > 10


def test_toxicity_is_accurate_on_held_out_labels(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    labels = dict(read_columns(folder, "labels", "doc_id", "toxic"))
    confusion_matrix = Counter()
    for doc_id, held_out, score, predicted in collect_rows(
        queries.toxicity_scores(spark, folder)
    ):
        assert held_out == (crc32(str(doc_id).encode()) % 3 == 1)
        assert predicted == (score >= 0.7)
        confusion_matrix[labels.get(doc_id), predicted] += held_out
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0]) > 0.8
    )
    assert (
        confusion_matrix[0, 1] / (confusion_matrix[0, 1] + confusion_matrix[0, 0])
        < 0.01
    )


def test_nearest_neighbour_recall_is_at_least_90_percent(spark, folder):
    rows = sorted(read_columns(folder, "embeddings", "vec_id", "embedding"))
    vectors = np.array([vector for _, vector in rows])
    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    ground_truth = {
        (n, neighbour_id)
        for n, _ in rows[::20]
        for neighbour_id in dot_products[n].argsort()[-20:]
    }
    neighbours = collect_rows(
        queries.nearest_neighbours(spark, folder), "query_id", "vec_id"
    )
    assert len(neighbours) == len(ground_truth)
    assert len(ground_truth.intersection(neighbours)) >= 0.9 * len(ground_truth)
