"""Generative label model for weak supervision, fitted to vote pattern counts.

Each labeling function (LF) either fires or abstains. Given the latent label, an LF depends on at
most one other, so correlated LFs are not double-counted. Expectation maximization (EM) estimates
the firing rates, anchored by any known labels. Dependencies are added greedily while the gain in
log-likelihood exceeds the penalty for the extra parameters.
"""

import warnings
from typing import NamedTuple

import numpy as np

# An LF's prior accuracy has the weight of this many documents on which only that LF fired.
PRIOR_PSEUDOCOUNT = 2.0
_SMOOTHING = 0.05
_TOLERANCE = 1e-9


class LabelModel(NamedTuple):
    prevalence: float
    parents: np.ndarray  # index of each LF's parent, or -1 if it has none
    rates: np.ndarray  # firing probability, indexed by label, parent vote and LF
    accuracies: np.ndarray  # fraction of each LF's votes that are correct
    correlations: np.ndarray  # pairwise LF correlations, conditional on the label

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of 0/1 votes."""
        log_neg, log_pos = self.log_chances(votes)
        return sigmoid(log_pos - log_neg)

    def log_chances(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each label and each row of votes."""
        parent_votes = np.where(self.parents >= 0, votes[:, self.parents], 0).astype(
            np.int64
        )
        firing_probs = self.rates[:, parent_votes, np.arange(votes.shape[1])]
        log_likelihoods = np.log(
            np.where(votes > 0, firing_probs, 1 - firing_probs)
        ).sum(axis=2)
        return log_likelihoods + np.log([[1 - self.prevalence], [self.prevalence]])


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    prior_accuracies: np.ndarray,
    max_iterations: int = 500,
) -> LabelModel:
    """Fit the model to the patterns in ``votes``, weighted by ``counts``.

    ``labels`` is NaN for unlabeled rows. ``prior_accuracies`` is the assumed accuracy of each LF
    before any data is observed.
    """
    n_observed = len(counts)
    n_lfs = len(prior_accuracies)
    votes = np.vstack([votes, np.eye(n_lfs + 1, n_lfs)])
    counts = np.concatenate(
        [counts, PRIOR_PSEUDOCOUNT * np.append(np.ones(n_lfs), n_lfs)]
    )
    labels = np.concatenate([labels, prior_accuracies, [0.0]])
    is_unlabeled = np.isnan(labels)
    pattern_ids = np.unique(votes, axis=0, return_inverse=True)[1].ravel()
    labeled_counts = np.where(
        is_unlabeled | (np.arange(len(counts)) >= n_observed), 0, counts
    )
    n_labeled = np.bincount(pattern_ids, labeled_counts)[pattern_ids]
    n_positive = np.bincount(pattern_ids, labeled_counts * np.nan_to_num(labels))[
        pattern_ids
    ]

    def compute_soft_labels(probs: np.ndarray) -> np.ndarray:
        """Blend ``probs`` with the known labels of the same vote pattern for unlabeled rows.

        The weight of the known labels does not depend on the number of unlabeled rows.
        """
        blended = (n_positive + PRIOR_PSEUDOCOUNT * probs) / (
            n_labeled + PRIOR_PSEUDOCOUNT
        )
        return np.where(is_unlabeled, blended, labels)

    initial_labels = compute_soft_labels(
        1 - np.prod(1 - prior_accuracies * votes, axis=1)
    )
    initial_weights = counts * np.stack([1 - initial_labels, initial_labels])

    def run_em(parents: np.ndarray) -> _FitResult:
        weights, log_likelihood = initial_weights, -np.inf
        for _ in range(max_iterations):
            model = _run_m_step(votes, weights, parents)
            log_neg, log_pos = model.log_chances(votes)
            soft_labels = compute_soft_labels(sigmoid(log_pos - log_neg))
            labeled_log_probs = log_neg + soft_labels * (log_pos - log_neg)
            row_log_probs = np.where(
                is_unlabeled, np.logaddexp(log_neg, log_pos), labeled_log_probs
            )
            weights = counts * np.stack([1 - soft_labels, soft_labels])
            prev_log_likelihood = log_likelihood
            log_likelihood = counts @ row_log_probs
            if (
                converged := abs(log_likelihood - prev_log_likelihood)
                < _TOLERANCE * counts.sum()
            ):
                break
        return _FitResult(log_likelihood, model, weights, converged)

    best = run_em(np.full(n_lfs, -1))
    while True:
        # EM can mistake two duplicate LFs for the label, so also propose from the initial weights.
        joints = (
            _compute_joint_counts(votes, weights)
            for weights in (best.weights, initial_weights)
        )
        candidates = (
            run_em(_add_best_dependency(best.model.parents, joint)) for joint in joints
        )
        candidate = max(candidates, key=lambda fit: fit.likelihood)
        if candidate.likelihood <= best.likelihood + np.log(counts.sum()):
            break
        best = candidate
    if not best.is_settled:
        warnings.warn(
            f"the label model has not settled after {max_iterations} iterations"
        )
    return best.model


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


class _FitResult(NamedTuple):
    likelihood: float
    model: LabelModel
    weights: np.ndarray
    is_settled: bool


def _compute_joint_counts(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute pairwise vote counts from each pattern's weight per label.

    The result is indexed by ``(label, vote_i, vote_j, lf_i, lf_j)``.
    """
    states = np.stack([1 - votes, votes])
    weighted = weights[:, None, None, None] * states.transpose(0, 2, 1)[:, None]
    return weighted @ states + _SMOOTHING


def _expected_joint_counts(joint: np.ndarray) -> np.ndarray:
    product = joint.sum(2, keepdims=True) * joint.sum(1, keepdims=True)
    return product / joint.sum((1, 2), keepdims=True)


def _run_m_step(
    votes: np.ndarray, weights: np.ndarray, parents: np.ndarray
) -> LabelModel:
    joint = _compute_joint_counts(votes, weights)
    vote_counts = weights @ votes + _SMOOTHING
    totals = weights.sum(1, keepdims=True) + 2 * _SMOOTHING
    parent_joint = joint[:, :, :, parents, np.arange(len(parents))]
    rates = np.where(
        parents >= 0,
        parent_joint[:, :, 1] / parent_joint.sum(2),
        (vote_counts / totals)[:, None],
    )
    covariance = (joint - _expected_joint_counts(joint))[:, 1, 1].sum(0)
    std = np.sqrt((vote_counts * (1 - vote_counts / totals)).sum(0))
    correlations = np.clip(covariance / np.outer(std, std), -1, 1)
    prevalence = float(totals[1, 0] / totals.sum())
    return LabelModel(
        prevalence, parents, rates, vote_counts[1] / vote_counts.sum(0), correlations
    )


def _add_best_dependency(parents: np.ndarray, joint: np.ndarray) -> np.ndarray:
    """Merge two dependency trees along the edge with the highest conditional mutual information."""

    def path_to_root(node: int) -> list[int]:
        return [node] if parents[node] < 0 else [node, *path_to_root(parents[node])]

    mutual_info = (joint * np.log(joint / _expected_joint_counts(joint))).sum((0, 1, 2))
    roots = np.array([path_to_root(node)[-1] for node in range(len(parents))])
    mutual_info[roots[:, None] == roots] = 0
    if mutual_info.max() <= 0:
        return parents
    parent, child = np.unravel_index(mutual_info.argmax(), mutual_info.shape)
    path = path_to_root(child)
    new_parents = parents.copy()
    new_parents[path] = [parent, *path[:-1]]
    return new_parents
