"""End-to-end tests for the corpus pipeline stages. All texts, including toxic ones, are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from orderstar.sources.scratch import materialize_as_parquet
from tests.llm.corpora import documents, generate_text

CLEAN_ROWS = [(n, generate_text(n, 100), "ab"[n % 2]) for n in range(60)]
TOXIC_ROWS = [
    (n, f"{generate_text(n, 50)} stupid worthless scum", "a") for n in range(100, 108)
]
EDGE_CASE_ROWS = [
    (200, CLEAN_ROWS[0][1], "a"),
    (201, f"{CLEAN_ROWS[1][1]} again", "b"),
    *[(202, None, None), (203, "", None)],
    *[(204, generate_text("twice", 100), "a")] * 2,
    (205, generate_text("long", 3_000), "b"),
]


def write_tables(spark, data_dir, rows):
    labels = [(row[0], int(row in TOXIC_ROWS)) for row in rows[::2]]
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels.write.parquet(f"{data_dir}/labels.parquet")


def test_each_stage_passes_retained_rows_downstream(spark, tmp_path):
    write_tables(spark, tmp_path, CLEAN_ROWS + TOXIC_ROWS + EDGE_CASE_ROWS)
    docs_df = source_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    id_counts = [Counter(row[0] for row in CLEAN_ROWS + TOXIC_ROWS + EDGE_CASE_ROWS)]
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == source_df.dtypes
        stage_input_df, docs_df = docs_df, materialize_as_parquet(
            stage(spark, docs_df, str(tmp_path))
        )
        id_counts.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )

    dropped_ids = [
        sorted((before - after).elements())
        for before, after in zip(id_counts, id_counts[1:4])
    ]
    assert dropped_ids == [list(range(100, 108)), [0, 202, 204], [201]]
    words_per_source = Counter()
    for row in stage_input_df.collect():
        words_per_source[row.source] += len(row.text.split())
    assert dict(words_per_source) == pytest.approx(
        {"a": 9100 / 3, "b": 9100 * 2 / 3}, abs=150
    )
    assert id_counts[5] == id_counts[4]
    assert docs_df.filter("NOT round_trip OR size(ids) = 0").isEmpty()


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_resumes_after_failure_and_reruns_when_input_changes(
    spark, tmp_path, warehouse, monkeypatch, capsys
):
    calls = []

    def make_drop_stage(doc_id: int):
        def stage(_spark, docs_df, _data_dir):
            calls.append(doc_id)
            if calls == [0, 1]:
                return docs_df.selectExpr(
                    "IF(doc_id = 30, raise_error('lost'), doc_id) AS doc_id"
                )
            return docs_df.filter(f"doc_id != {doc_id}")

        return stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("one", make_drop_stage(0)), ("two", make_drop_stage(1))],
    )
    write_tables(spark, tmp_path, CLEAN_ROWS)
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.publish(warehouse, str(tmp_path))
    assert list(warehouse.snapshot().tables) == ["one"]

    corpus_pipeline.main([str(tmp_path), warehouse.root])
    assert capsys.readouterr().out.endswith(
        "documents: 60 rows\none: 59 rows\ntwo: 58 rows\n"
    )
    assert calls == [0, 1, 1]

    documents(spark, EDGE_CASE_ROWS).write.mode("append").parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.publish(warehouse, str(tmp_path))["two"] == 58 + len(
        EDGE_CASE_ROWS
    )
    assert calls == [0, 1, 1, 0, 1]
