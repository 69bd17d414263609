"""Tests that weak supervision learns toxic terms outside the lexicons. All examples are synthetic."""

import random

import numpy as np
import pytest

from orderstar.llm.label_model import fit_label_model
from orderstar.llm.toxicity import (
    TOXICITY_THRESHOLD,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpora import documents, generate_text
from tests.support import collect_rows, collect_sorted_rows

SLANG = ["zorblat", "quixnog", "vrumple", "skazzit", "glorbix", "threxum"]


def is_toxic(doc_id: int) -> bool:
    return doc_id % 7 == 0


def build_corpus(insults: list[str]) -> list[tuple[int, str]]:
    rows = []
    for doc_id in range(1200):
        toxic_terms = (
            random.Random(doc_id).sample(insults, 2) if is_toxic(doc_id) else []
        )
        rows.append(
            (
                doc_id,
                ", ".join(
                    [
                        generate_text(doc_id, 20),
                        *toxic_terms,
                        generate_text(-doc_id, 20),
                    ]
                ),
            )
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(is_toxic(n))) for n in range(600)]
    labels += [(None, 1), (601, None), (9999, 1), (0, 0)]
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    return train_toxicity(documents(spark, build_corpus([*SLANG, "idiot"])), labels_df)


def test_label_model_estimates_precisions_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    toxic = rng.random(200_000) < 0.2
    vote_probs = np.where(
        toxic[:, None], [0.7, 0.6, 0.5, 0.6, 0.3], [0.02, 0.03, 0.01, 0.02, 0.25]
    )
    votes = rng.random(vote_probs.shape) < vote_probs
    votes = np.column_stack((votes, votes[:, 4], votes[:, 4]))
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        patterns, counts, np.full(len(counts), np.nan), np.full(7, 0.8)
    )

    assert model.prior == pytest.approx(0.2, abs=0.04)
    true_precisions = [toxic[vote_mask].mean() for vote_mask in votes.T]
    assert model.precisions == pytest.approx(true_precisions, abs=0.08)
    assert model.correlations[4, 5] > 0.95 and abs(model.correlations[0, 4]) < 0.1
    cases = np.array([[0, 0, 0, 0, 1, 1, 1], [1, 1, 0, 0, 0, 0, 0]], bool)
    correlated_posterior, high_precision_posterior = model.posterior(cases)
    assert correlated_posterior < 0.1 and high_precision_posterior > 0.8


def test_classifies_holdout_documents_correctly(spark, model):
    scores = collect_rows(
        score_toxicity(documents(spark, build_corpus(SLANG)[600:]), model)
    )
    assert len(scores) == 600
    assert [
        doc_id
        for doc_id, score in scores
        if (score >= TOXICITY_THRESHOLD) != is_toxic(doc_id)
    ] == []


def test_classifier_generalizes_beyond_labeling_functions_without_labels(spark):
    lexicon_terms = ["idiot", "moron", "loser", "scum", "pathetic", "worthless"]
    model = train_toxicity(documents(spark, build_corpus([*lexicon_terms, SLANG[0]])))
    docs = documents(spark, enumerate(["idiot", SLANG[0], ""]))
    scores = dict(collect_rows(score_toxicity(docs, model)))
    assert scores[0] >= TOXICITY_THRESHOLD
    assert scores[1] > 2 * scores[2]


def test_edge_case_rows_are_scored_and_filtered_on_full_text(spark, model):
    long_text = generate_text("long", 300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} ZORBLAT!vrumple"),
        (5, "I will kill you"),
    ]
    rows += [(None, "a kind word")] * 2
    docs = documents(spark, rows)
    scores = collect_sorted_rows(score_toxicity(docs, model))
    assert all(0 <= score <= 1 for _, score in scores)
    assert [doc_id for doc_id, score in scores if score >= TOXICITY_THRESHOLD] == [4, 5]
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == rows[5:] + rows[:3]


def test_empty_corpus_falls_back_to_labeling_function_priors(spark):
    model = train_toxicity(documents(spark, []))
    assert score_toxicity(documents(spark, []), model).collect() == []
    filtered_df = drop_toxic(
        documents(spark, [(1, "what an idiot"), (2, "what a day")]), model
    )
    assert collect_rows(filtered_df, "doc_id") == [(2,)]
