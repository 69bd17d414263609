"""Tests for chaining CLI commands via Parquet directories. Pages, toxic text and secrets are synthetic."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from orderstar.llm.cli import main
from tests.llm.corpora import documents, generate_text
from tests.support import collect_sorted_rows

BOILERPLATE = "This story first appeared in our weekly letter"


@pytest.fixture
def run(spark, tmp_path):
    """Run a command on an input directory and read its output from a directory named after the command."""

    def run_command(command: str, input_dir: str, *options: str):
        main([command, f"{tmp_path}/{input_dir}", f"{tmp_path}/{command}", *options])
        return spark.read.parquet(f"{tmp_path}/{command}")

    return run_command


def test_extracts_filters_and_deduplicates_pages(spark, tmp_path, run):
    articles = [generate_text(n, 100) for n in range(4)]
    articles += [
        articles[0],
        f"{articles[1]} again",
        f"{generate_text(9, 50)} stupid worthless scum",
    ]
    pages = [
        (
            n,
            f"https://News.example/{n}",
            f"<nav>Home</nav><article><p>{article}<p>{BOILERPLATE}</article>",
        )
        for n, article in enumerate(articles)
    ]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    pages.write.parquet(f"{tmp_path}/pages")

    run("extract", "pages")
    run("detox", "extract")
    run("exact-dedup", "detox")
    run("near-dedup", "exact-dedup")
    deduped_df = run("line-dedup", "near-dedup")
    expected = [(n, articles[n]) for n in (1, 2, 3)] + [
        (4, f"{articles[0]}\n{BOILERPLATE}")
    ]
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == expected
    assert set(collect_sorted_rows(deduped_df, "source")) == {("news.example",)}


def test_mixed_documents_round_trip_through_sharding_and_encoding(spark, tmp_path, run):
    rows = [(n, generate_text(n, 100), "ab"[n % 2]) for n in range(8)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents")

    mixed_rows = collect_sorted_rows(
        run("mix", "documents", "a=3", "--others", "1"), "doc_id", "text"
    )
    assert Counter(doc_id % 2 for doc_id, _ in mixed_rows) == {0: 6, 1: 2}
    assert len(run("shard", "mix", "--shards", "2").inputFiles()) == 2
    run("encode", "shard")
    assert collect_sorted_rows(run("decode", "encode"), "doc_id", "text") == mixed_rows
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("decode", "encode")


def test_secrets_command_reports_span_offsets(spark, tmp_path, run):
    rows = [(1, "the password = opensesame"), (2, generate_text(2, 50))]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents")
    assert collect_sorted_rows(run("secrets", "documents")) == [(1, 4, 25, "assign")]


def test_search_command_returns_nearest_neighbours(spark, tmp_path, run):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 1.0]), (3, [0.0, 1.0])]
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors_df.write.parquet(f"{tmp_path}/vectors")
    vectors_df.filter("vec_id = 2").write.parquet(f"{tmp_path}/queries")
    neighbours_df = run(
        "search", "vectors", "--queries", f"{tmp_path}/queries", "-k", "2"
    )
    assert collect_sorted_rows(neighbours_df) == [(2, 1, 1, 2.0), (2, 2, 3, 1.0)]
