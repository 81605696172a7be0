"""A generative model that combines noisy labeling functions (LFs) into probabilistic labels.

Based on Ratner et al., "Data programming" (NIPS 2016). The true label is latent. Each LF either
abstains or votes for one fixed class, with a probability that depends on the label and on one other
LF. These dependencies form the tree that maximises conditional mutual information (Chow and Liu,
1968), so correlated LFs are not double-counted. Expectation maximisation fits the tree and the
probabilities jointly. Known labels anchor the fit but are optional.

The model needs only the count of each vote pattern, not the documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MAX_STEPS, _SETTLED = 200, 1e-4
_PSEUDO_COUNT = 2.0


@dataclass(frozen=True)
class LabelModel:
    """A label model with tree-structured dependencies between labeling functions.

    ``sides`` holds the class each LF votes for, and ``parents`` the LF it depends on (-1 for the
    root). ``joint[label, i, a, j, b]`` is the joint probability of the label, LF i being in state a
    and LF j in state b, where 1 is a vote and 0 an abstention.
    """

    sides: np.ndarray
    parents: np.ndarray
    joint: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """The probability that each LF is correct when it votes."""
        lf_indices = np.arange(len(self.sides))
        vote_probs = self.joint[:, lf_indices, 1, lf_indices].sum(axis=-1)
        return vote_probs[self.sides, lf_indices] / vote_probs.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlations of LF votes, controlling for the label."""
        marginal_i = self.joint[:, :, 1].sum(axis=-1)
        marginal_j = self.joint[..., 1].sum(axis=2)
        priors = self.joint.sum(axis=(2, 4))
        covariance = (self.joint[:, :, 1, :, 1] - marginal_i * marginal_j / priors).sum(
            axis=0
        )
        variances = [(p - p**2 / priors).sum(axis=0) for p in (marginal_i, marginal_j)]
        return covariance / np.sqrt(variances[0] * variances[1])

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of votes (1 = vote, 0 = abstain)."""
        log_probs = np.log(self.joint[:, 0, :, 0].sum(axis=(1, 2)))[:, None] + np.zeros(
            len(votes)
        )
        for lf_idx, parent in enumerate(self.parents):
            pair_probs = self.joint[:, lf_idx, :, parent]
            if parent < 0:
                pair_probs = pair_probs.sum(axis=2, keepdims=True) + np.zeros(2)
            conditional_probs = pair_probs / pair_probs.sum(axis=1, keepdims=True)
            log_probs += np.log(
                conditional_probs[:, votes[:, lf_idx], votes[:, parent]]
            )
        return logistic(log_probs[1] - log_probs[0])


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, polarities: np.ndarray
) -> LabelModel:
    """Fit a model to vote patterns weighted by ``counts``. ``labels`` is 0, 1, or NaN if unknown."""
    # Initialise conservatively, or a group of correlated LFs would be mistaken for the true label.
    positive_votes = votes @ polarities
    negative_votes = votes @ (1 - polarities)
    posteriors = positive_votes / (
        positive_votes + negative_votes + len(polarities) / 2
    )
    for _ in range(_MAX_STEPS):
        soft_labels = np.where(np.isnan(labels), posteriors, labels)
        joint = _pairwise_probabilities(
            votes, counts * np.stack((1 - soft_labels, soft_labels))
        )
        model = LabelModel(polarities, _maximum_spanning_tree(joint), joint)
        prev_posteriors = posteriors
        posteriors = model.posterior(votes)
        if np.allclose(posteriors, prev_posteriors, atol=_SETTLED):
            break
    return model


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _pairwise_probabilities(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    n_lfs = votes.shape[1]
    one_hot = np.stack((1 - votes, votes), axis=-1).reshape(len(votes), 2 * n_lfs)
    pair_counts = np.stack(
        [(one_hot.T * label_weights) @ one_hot for label_weights in weights]
    )
    # Split pseudo-counts by class prior, so an LF that never votes favours neither label.
    priors = (weights.sum(axis=1) + 1e-3) / (weights.sum() + 2e-3)
    pair_counts += _PSEUDO_COUNT / 4 * priors[:, None, None]
    return pair_counts.reshape(2, n_lfs, 2, n_lfs, 2) / (weights.sum() + _PSEUDO_COUNT)


def _maximum_spanning_tree(joint: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the spanning tree with maximum conditional mutual information."""
    marginal_product = joint.sum(axis=4, keepdims=True) * joint.sum(
        axis=2, keepdims=True
    )
    ratio = joint * joint.sum(axis=(2, 4), keepdims=True) / marginal_product
    mutual_info = (joint * np.log(ratio)).sum(axis=(0, 2, 4))

    parents = np.full(len(mutual_info), -1)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        edge_weights = np.where(np.outer(in_tree, ~in_tree), mutual_info, -np.inf)
        parent, child = np.unravel_index(edge_weights.argmax(), edge_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
