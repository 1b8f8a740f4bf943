"""A generative model that combines the noisy votes of labeling functions (LFs) into a label probability.

The true label is latent. Given the label, each LF depends on at most one other LF, and the
dependencies form the tree with maximum conditional mutual information (Chow and Liu, 1968). This
avoids double-counting LFs with correlated errors. Expectation-maximisation estimates the prior,
the tree and each LF's firing rates from the frequency of each vote pattern. Labeled documents
keep their known label during fitting, which anchors the meaning of the latent class.
"""

from dataclasses import dataclass

import numpy as np

# Pseudocount added to every contingency table cell to keep probabilities away from 0 and 1.
_SMOOTHING = 0.1
_ITERATIONS = 200
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model parameters.

    ``fire_rates[lf, label, parent_vote]`` is the probability that an LF votes 1. A root is its own parent.
    """

    prior: float
    parents: np.ndarray
    fire_rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of 0/1 votes."""
        rates = self.fire_rates[np.arange(votes.shape[1]), :, votes[:, self.parents]]
        log_likelihood = np.log(np.where(votes[:, :, None], rates, 1 - rates)).sum(
            axis=1
        )
        log_odds = (
            log_likelihood[:, 1]
            - log_likelihood[:, 0]
            + np.log(self.prior / (1 - self.prior))
        )
        return (1 + np.tanh(log_odds / 2)) / 2


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model on rows of 0/1 ``votes`` weighted by ``counts``, with labels of 0, 1 or NaN for unknown.

    The model's ``accuracies`` measure how often each LF agrees with the latent label, and its
    ``correlations`` are the pairwise LF correlations after conditioning on that label.
    """
    is_labeled = ~np.isnan(labels)
    posterior = np.where(is_labeled, labels, np.minimum(votes.sum(axis=1) / 3, 1))
    for _ in range(_ITERATIONS):
        model = _m_step(votes, counts, posterior)
        prev_posterior = posterior
        posterior = np.where(is_labeled, labels, model.posterior(votes))
        if np.abs(posterior - prev_posterior) @ counts <= _TOLERANCE * counts.sum():
            break
    return model


def _m_step(votes: np.ndarray, counts: np.ndarray, posterior: np.ndarray) -> LabelModel:
    weights = np.stack([1 - posterior, posterior]) * counts
    one_hot_votes = np.stack([1 - votes, votes], axis=2).astype(float)
    # Axes: label, first LF, its vote, second LF, its vote.
    joint_counts = np.einsum(
        "yn,nia,njb->yiajb", weights, one_hot_votes, one_hot_votes, optimize=True
    )
    class_counts = weights.sum(axis=1) + 2 * _SMOOTHING
    rates = (weights @ votes + _SMOOTHING) / class_counts[:, None]

    marginals = np.stack([1 - rates, rates], axis=2)
    independent_counts = np.einsum(
        "y,yia,yjb->yiajb", class_counts, marginals, marginals
    )
    mutual_info = (
        joint_counts * np.log(np.maximum(joint_counts, 1e-300) / independent_counts)
    ).sum(axis=(0, 2, 4))
    # Each dependency adds two parameters, so apply the Bayesian information criterion (BIC) penalty.
    parents = _max_spanning_forest(mutual_info - np.log(max(class_counts.sum(), 2)))

    fire_rates = np.empty((len(parents), 2, 2))
    for lf, parent in enumerate(parents):
        table = joint_counts[:, lf, :, parent]
        marginal_rates = rates[:, lf, None]
        conditional_rates = (table[:, 1] + 2 * _SMOOTHING * marginal_rates) / (
            table.sum(axis=1) + 2 * _SMOOTHING
        )
        fire_rates[lf] = np.clip(
            marginal_rates if parent == lf else conditional_rates, 1e-12, 1 - 1e-12
        )

    prior = class_counts[1] / class_counts.sum()
    covariance = (joint_counts - independent_counts)[:, :, 1, :, 1].sum(axis=0)
    std = np.sqrt(class_counts @ (rates * (1 - rates)))
    accuracies = prior * rates[1] + (1 - prior) * (1 - rates[0])
    return LabelModel(
        prior, parents, fire_rates, accuracies, covariance / np.outer(std, std)
    )


def _max_spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest over positive gains, using Prim's algorithm."""
    parents = np.arange(len(gains))
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.flatnonzero(unvisited)[best_gains[unvisited].argmax()]
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    return parents
