"""A generative label model that combines labelling function (LF) votes into probabilistic labels.

A text's class is latent. Each LF fires with a probability conditioned on the class and on whether
one other LF, its parent, fired. The parents form the tree of strongest class-conditional
dependencies (Chow and Liu, 1968), so correlated LFs are not double-counted. The probabilities and
the tree are fitted by expectation maximization, using only the count of each vote pattern.
"""

from dataclasses import dataclass

import numpy as np

EM_ITERATIONS = 50
# Pseudo-count for an LF's prior precision, as a number of texts on which only that LF fires.
PRIOR_WEIGHT = 2.0
# Prior probability that a text is toxic when all LFs abstain.
ABSTAIN_PRIOR = 0.02
# Weaker dependencies are pruned, since they could absorb signal that the class should explain.
MIN_CORRELATION = 0.25
SMOOTHING = 1e-3


@dataclass(frozen=True)
class LabelModel:
    """A fitted model. ``chances[class, parent fired, LF]`` is the probability that the LF fires.

    ``precisions`` and ``recalls`` hold each LF's estimated precision and recall for the toxic
    class. ``correlations`` holds the pairwise correlations between LFs, conditioned on the class.
    """

    prior: float
    parents: np.ndarray
    chances: np.ndarray
    precisions: np.ndarray
    recalls: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of the toxic class for each row of a boolean vote matrix."""
        vote_probs = self.chances[
            :, _parent_votes(votes, self.parents), np.arange(votes.shape[1])
        ]
        clean_loglik, toxic_loglik = np.log(
            np.where(votes, vote_probs, 1 - vote_probs)
        ).sum(axis=2)
        log_odds = toxic_loglik - clean_loglik + np.log(self.prior / (1 - self.prior))
        return (1 + np.tanh(log_odds / 2)) / 2


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    prior_precisions: np.ndarray,
) -> LabelModel:
    """Fit the model to vote patterns, their ``counts`` and ``labels`` (0, 1, or NaN if missing).

    Labels are optional. If any are present, the total weight of the unlabelled texts is capped at
    that of the labelled texts, so that a large corpus cannot overwhelm the labels.
    """
    counts = counts.astype(float)
    unlabelled = np.isnan(labels)
    if unlabelled.any() and not unlabelled.all():
        counts[unlabelled] *= min(
            1, counts[~unlabelled].sum() / counts[unlabelled].sum()
        )
    num_lfs = len(prior_precisions)
    votes = np.vstack((votes, np.eye(num_lfs + 1, num_lfs, dtype=bool)))
    counts = np.concatenate(
        (counts, np.full(num_lfs, PRIOR_WEIGHT), [10 * num_lfs * PRIOR_WEIGHT])
    )
    labels = np.concatenate((labels, prior_precisions, [ABSTAIN_PRIOR]))

    posteriors = np.where(votes, prior_precisions, ABSTAIN_PRIOR).max(axis=1)
    for _ in range(EM_ITERATIONS):
        toxic_probs = np.where(np.isnan(labels), posteriors, labels)
        model = _maximize_likelihood(
            votes, counts * np.stack((1 - toxic_probs, toxic_probs))
        )
        posteriors = model.posterior(votes)
    return model


def _maximize_likelihood(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Run the M-step: estimate the model from the votes and each row's per-class weights."""
    indicators = np.stack((~votes, votes)).astype(float)
    # joint[class, a, b, i, j] is the total weight of rows where LF i votes a and LF j votes b.
    joint = (
        np.einsum("cr,ari,brj->cabij", weights, indicators, indicators, optimize=True)
        + SMOOTHING
    )
    marginal_i = joint.sum(axis=2, keepdims=True)
    marginal_j = joint.sum(axis=1, keepdims=True)
    expected = marginal_i * marginal_j / joint.sum(axis=(1, 2), keepdims=True)
    class_totals = weights.sum(axis=1)
    vote_counts = weights @ votes + SMOOTHING
    vote_rates = vote_counts / (class_totals[:, None] + 2 * SMOOTHING)
    residual_norms = np.sqrt((vote_counts * (1 - vote_rates)).sum(axis=0))
    correlations = (joint - expected)[:, 1, 1].sum(axis=0) / np.outer(
        residual_norms, residual_norms
    )

    parents = _maximum_spanning_tree(
        (joint * np.log(joint / expected)).sum(axis=(0, 1, 2))
    )
    parents[
        np.abs(correlations[parents, np.arange(len(parents))]) < MIN_CORRELATION
    ] = -1
    parent_states = np.stack(
        [_parent_votes(votes, parents) == state for state in (0, 1)]
    )
    state_votes, state_totals = (
        np.einsum("cr,arj->caj", weights, mask)
        for mask in (parent_states & votes, parent_states)
    )
    return LabelModel(
        prior=class_totals[1] / class_totals.sum(),
        parents=parents,
        chances=(state_votes + vote_rates[:, None]) / (state_totals + 1),
        precisions=vote_counts[1] / vote_counts.sum(axis=0),
        recalls=vote_rates[1],
        correlations=correlations,
    )


def _maximum_spanning_tree(mutual_info: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning tree, with -1 for the root (the first LF)."""
    parents = np.full(len(mutual_info), -1)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), mutual_info, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return (votes[:, parents] & (parents >= 0)).astype(int)
