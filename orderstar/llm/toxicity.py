"""A toxicity classifier trained with weak supervision.

1. Labelling functions (LFs) based on general lexicons and patterns vote on each text. If labelled
   documents are available, extra lexicons are mined from them to cover abuse the general ones miss.
2. Votes are aggregated over the whole corpus, and a generative label model uses the counts to
   estimate the accuracies of the LFs and the dependencies between them.
3. Its posteriors are the soft labels for a logistic regression over votes and words. Votes are
   masked in half of the training rows, so words that co-occur with them learn their own weights.
"""

from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from math import fsum

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.corpus import array_literal, in_sample, select_texts, text_or_empty
from orderstar.llm.label_model import (
    PRIOR_WEIGHT,
    ABSTAIN_PRIOR,
    LabelModel,
    fit_label_model,
)
from orderstar.llm.toxicity_voters import (
    DEFAULT_LABELLING_FUNCTIONS,
    LabellingFunction,
    with_features,
    with_words,
)
from orderstar.sources.scratch import materialize_as_parquet

TOXICITY_THRESHOLD = 0.7
# Minimum precision and log-likelihood ratio (in nats) for a word to count as predictive.
LEAST_PRECISION, LEAST_SURPRISE = 0.75, 6.0
MAX_CANDIDATE_WORDS, FAMILY_WORDS = 50_000, 2
# Set cover gain: decay for already covered toxic texts, penalty per clean text, and minimum gain.
LEFT_TO_EXPLAIN = 0.75
FALSE_ALARM = 0.4
LEAST_GAIN = 1.0
# Mined words are grouped into LFs by support, the number of toxic texts that contain them.
SUPPORT_TIERS = (0, 5, 20)
# The classifier's L2 penalty and number of coordinate descent passes.
RIDGE, SWEEPS = 0.02, 200


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier with one weight per LF, followed by one per ``vocabulary`` word."""

    voters: tuple[LabellingFunction, ...]
    label_model: LabelModel
    vocabulary: list[str]
    weights: list[float]
    bias: float

    def with_score(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with a ``score`` from 0 to 1 that depends only on the text."""
        weights = array_literal(self.weights, "double")
        features = F.concat(
            "votes", F.transform("terms", lambda term: term + len(self.voters))
        )
        margin = F.aggregate(
            features, F.lit(self.bias), lambda acc, i: acc + F.get(weights, i)
        )
        features_df = with_features(df, self.voters, self.vocabulary)
        score = F.round(1 / (1 + F.exp(-margin)), 6)
        return features_df.withColumn("score", score).drop("votes", "terms")


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    lfs: Sequence[LabellingFunction] = DEFAULT_LABELLING_FUNCTIONS,
    max_labelled: int = 30_000,
    max_unlabelled: int = 30_000,
    seed: int = 0,
) -> ToxicityModel:
    """Train a toxicity model on a corpus and optional ``labels`` (``doc_id``, 0/1 ``toxic``).

    Votes are counted on all documents. Word mining and classifier fitting use a sample of at most
    ``max_labelled`` labelled and ``max_unlabelled`` other documents. Null labels and labels with no
    matching document are ignored, and conflicting labels resolve to toxic. If the corpus is empty,
    the model falls back to the LF priors.
    """
    corpus = _with_labels(select_texts(docs), labels, max_labelled, seed)
    is_sampled = F.col("label").isNotNull() | in_sample(
        select_texts(docs), "doc_id", max_unlabelled, seed
    )
    sample = materialize_as_parquet(corpus.filter(is_sampled).select("text", "label"))
    lfs = (*lfs, *_mine_labelling_functions(sample.dropna()))

    vote_counts = with_features(corpus, lfs).groupBy("votes", "label").count().collect()
    vote_counts.sort(key=str)
    label_model = fit_label_model(
        _build_vote_matrix([row.votes for row in vote_counts], len(lfs)),
        np.array([row["count"] for row in vote_counts]),
        np.array([row.label for row in vote_counts], float),
        np.array([lf.belief for lf in lfs]),
    )

    posteriors = _compute_posteriors(
        docs.sparkSession, label_model, {tuple(row.votes) for row in vote_counts}
    )

    def with_weak_labels(df: DataFrame) -> DataFrame:
        joined = df.join(F.broadcast(posteriors), "votes")
        return joined.withColumn("label", F.coalesce("label", "posterior"))

    predictive_words = _select_predictive_words(
        with_weak_labels(with_words(sample, lfs))
    )
    vocabulary = sorted(set(predictive_words).union(*(lf.words for lf in lfs)))
    examples = with_weak_labels(with_features(sample, lfs, vocabulary))
    examples = examples.groupBy("votes", "terms", "label").count().collect()
    *weights, bias = _fit_classifier(sorted(examples), lfs, len(vocabulary))
    return ToxicityModel(lfs, label_model, vocabulary, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the toxicity ``score`` of the full text for each input row.

    Scores are not normalised by length. Null or empty text scores the same as any text with no
    predictive words. Rows are scored independently, regardless of their ids, with no shuffle.
    """
    return model.with_score(select_texts(docs))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    packed = docs.select(F.struct("*").alias("row"), text_or_empty())
    return model.with_score(packed).filter(F.col("score") < threshold).select("row.*")


def _with_labels(
    corpus: DataFrame, labels: DataFrame | None, limit: int, seed: int
) -> DataFrame:
    if labels is None:
        return corpus.select("text", F.lit(None).cast("double").alias("label"))
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "double(toxic) AS label"
    ).dropna()
    sampled_labels = valid_labels.filter(
        in_sample(valid_labels, "doc_id", limit, seed)
    ).groupBy("doc_id")
    sampled_labels = F.broadcast(sampled_labels.agg(F.max("label").alias("label")))
    return corpus.join(sampled_labels, "doc_id", "left").drop("doc_id")


def _mine_labelling_functions(labelled: DataFrame) -> list[LabellingFunction]:
    support = _select_predictive_words(with_words(labelled))
    tiers = {}
    for word, count in support.items():
        tiers.setdefault(
            max(tier for tier in SUPPORT_TIERS if tier <= count), []
        ).append(word)
    lfs = [
        LabellingFunction(f"mined_from_{tier}", 0.8, frozenset(tiers[tier]))
        for tier in sorted(tiers)
    ]
    return lfs + [
        LabellingFunction("mined_twice", 0.9, frozenset(support), at_least=2)
    ] * bool(support)


def _select_predictive_words(df: DataFrame) -> dict[str, int]:
    """Return the ``words`` that predict a high ``label`` in a sample, mapped to their support.

    Any rare word in a toxic text looks predictive, especially if the text has near-duplicates. To
    limit overfitting, texts with the same longest words form a family that counts once, and words
    are selected greedily by marginal gain.
    """
    # The empty string is appended to every row as a sentinel, so its counts are the totals.
    counts = materialize_as_parquet(
        df.select(F.explode(F.array_append("words", "")).alias("word"), "label")
        .groupBy("word")
        .agg(
            F.expr("count_if(label > 0.5) AS toxic"),
            F.expr("count_if(label <= 0.5) AS clean"),
        )
        .filter(
            f"word = '' OR (toxic > 1 AND toxic >= {LEAST_PRECISION} * (toxic + clean))"
        )
    )
    prior = (
        counts.filter("word = ''").selectExpr("max(toxic / (toxic + clean))").first()[0]
    )
    if not prior or prior >= LEAST_PRECISION:
        return {}
    candidates = counts.orderBy(F.desc("toxic"), "word").limit(MAX_CANDIDATE_WORDS)
    by_length = F.transform("words", lambda word: F.struct(-F.length(word), word))
    family = F.xxhash64(F.slice(F.sort_array(by_length), 1, FAMILY_WORDS)).alias(
        "family"
    )
    support = F.size("families")
    significant_words = (
        df.filter("label > 0.5")
        .select(family, "words")
        .select("family", F.explode("words").alias("word"))
        .join(F.broadcast(candidates), "word")
        .groupBy("word", "clean")
        .agg(F.collect_set("family").alias("families"))
        .filter(support >= LEAST_PRECISION * (support + F.col("clean")))
        .filter(_log_likelihood_ratio(support, F.col("clean"), prior) >= LEAST_SURPRISE)
    )
    return _greedy_set_cover(significant_words.collect())


def _log_likelihood_ratio(toxic: Column, clean: Column, prior: float) -> Column:
    """Return the log-likelihood ratio of a word's toxic rate against the overall base rate."""
    classes = ((toxic, prior), (clean, 1 - prior))
    return sum(
        F.coalesce(n * F.log(n / (toxic + clean) / rate), F.lit(0))
        for n, rate in classes
    )


def _greedy_set_cover(candidates: list[Row]) -> dict[str, int]:
    """Run lazy greedy set cover on ``word, clean, families`` rows. Gains can only decrease."""
    cover_counts, selected = Counter(), {}
    heap = [
        (-len(families), word, clean, families) for word, clean, families in candidates
    ]
    heapify(heap)
    while heap and -heap[0][0] >= LEAST_GAIN:
        neg_gain_bound, word, clean, families = heappop(heap)
        gain = (
            fsum(LEFT_TO_EXPLAIN ** cover_counts[family] for family in families)
            - clean * FALSE_ALARM
        )
        if gain < -neg_gain_bound:
            heappush(heap, (-gain, word, clean, families))
        else:
            selected[word] = len(families)
            cover_counts.update(families)
    return selected


def _compute_posteriors(
    spark: SparkSession, model: LabelModel, patterns: set[tuple]
) -> DataFrame:
    """Return ``votes, posterior`` per vote pattern. The number of LFs bounds the table size."""
    probs = model.posterior(_build_vote_matrix(patterns, len(model.parents))).tolist()
    rows = [{"votes": votes, "posterior": prob} for votes, prob in zip(patterns, probs)]
    table = array_literal(rows, "struct<votes: array<int>, posterior: double>")
    return spark.range(1, numPartitions=1).select(F.inline(table))


def _fit_classifier(
    examples: list[tuple], lfs: Sequence[LabellingFunction], vocab_size: int
) -> list[float]:
    """Fit a logistic regression on ``votes, terms, label, count`` rows by coordinate descent.

    Returns the weights with the bias last. Toxicity features are correlated, so their weights are
    constrained to be non-negative to stop them offsetting each other. Each LF also contributes a
    pseudo-example, so one that never fires keeps its prior.
    """
    rows = [([index], lf.belief, PRIOR_WEIGHT) for index, lf in enumerate(lfs)]
    rows.append(([], ABSTAIN_PRIOR, PRIOR_WEIGHT * len(lfs)))
    for votes, terms, label, count in examples:
        word_features = [len(lfs) + term for term in terms]
        rows += [
            (votes + word_features, label, count / 2),
            (word_features or votes, label, count / 2),
        ]
    rows_by_feature = [[] for _ in range(len(lfs) + vocab_size + 1)]
    for index, (features, _, _) in enumerate(rows):
        for feature in (*features, -1):
            rows_by_feature[feature].append(index)
    rows_by_feature = [np.array(row_idx, int) for row_idx in rows_by_feature]
    labels, counts = np.array([row[1:] for row in rows]).T
    min_weights = (
        [0 if lf.belief > 0.5 else -np.inf for lf in lfs] + [0] * vocab_size + [-np.inf]
    )

    weights = np.zeros(len(rows_by_feature))
    margins = np.zeros(len(rows))
    for _ in range(SWEEPS):
        for feature, row_idx in reversed(list(enumerate(rows_by_feature))):
            probs = (1 + np.tanh(margins[row_idx] / 2)) / 2
            gradient = (
                counts[row_idx] @ (labels[row_idx] - probs) - RIDGE * weights[feature]
            )
            curvature = counts[row_idx] @ (probs * (1 - probs)) + RIDGE
            step = max(
                min(gradient / curvature, 1),
                -1,
                min_weights[feature] - weights[feature],
            )
            weights[feature] += step
            margins[row_idx] += step
    return weights.tolist()


def _build_vote_matrix(votes: Collection[Sequence[int]], num_lfs: int) -> np.ndarray:
    matrix = np.zeros((len(votes), num_lfs), bool)
    for row, lf_idx in enumerate(votes):
        matrix[row, list(lf_idx)] = True
    return matrix
