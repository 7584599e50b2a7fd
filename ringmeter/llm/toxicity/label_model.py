"""A generative model of the votes given the latent true label (after Ratner et al., "Data Programming", 2016).

Voters with correlated errors must not count as independent evidence, so each vote may depend on one other
vote given the label. The dependencies form the forest that maximises conditional mutual information (Chow and
Liu, 1968) among sufficiently correlated voters. The structure and probabilities are fitted to the vote pattern
counts by expectation maximisation (EM).
"""

from dataclasses import dataclass

import numpy as np

_SMOOTHING = 0.5
_MIN_CORRELATION = 0.2
# Treat voters as independent in the first EM steps, so the label rather than a dependency explains their agreement.
_INDEPENDENT_STEPS = 2
_MAX_STEPS = 200
_TOLERANCE = 1e-5


def unpack_votes(bitmasks: np.ndarray, n_voters: int) -> np.ndarray:
    """Unpack vote bitmasks into a binary matrix with one column per voter."""
    return (np.asarray(bitmasks, np.int64)[:, None] >> np.arange(n_voters)) & 1


@dataclass(frozen=True)
class LabelModel:
    """``joint[y, i, j, a, b]`` is the joint probability of label y, voter i voting a and voter j voting b.

    ``parents[i]`` is the voter on which voter i depends; an independent voter is its own parent.
    """

    joint: np.ndarray
    parents: np.ndarray

    @property
    def prior(self) -> float:
        """The prior probability that a text is toxic."""
        return float(self.joint[1, 0, 0].sum())

    @property
    def accuracies(self) -> np.ndarray:
        """The probability that each voter agrees with the true label."""
        marginals = _marginal_probabilities(self.joint)
        return marginals[0, :, 0] + marginals[1, :, 1]

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlations between voters, controlling for the label."""
        positive_probs = _marginal_probabilities(self.joint)[..., 1]
        expected = (
            positive_probs[:, :, None]
            * positive_probs[:, None, :]
            / self.joint.sum(axis=(3, 4))
        )
        covariance = (self.joint[..., 1, 1] - expected).sum(axis=0)
        return covariance / np.sqrt(
            np.outer(covariance.diagonal(), covariance.diagonal())
        )

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of toxicity for each row of votes."""
        log_odds = np.full(len(votes), np.log(self.prior / (1 - self.prior)))
        for voter, parent in enumerate(self.parents):
            pair_probs = self.joint[:, voter, parent]
            marginal = pair_probs.sum(
                axis=(1, 2) if voter == parent else 1, keepdims=True
            )
            clean_likelihood, toxic_likelihood = (pair_probs / marginal)[
                :, votes[:, voter], votes[:, parent]
            ]
            log_odds += np.log(toxic_likelihood / clean_likelihood)
        return 1 / (1 + np.exp(-log_odds))


def _marginal_probabilities(joint: np.ndarray) -> np.ndarray:
    return np.einsum("yiiaa->yia", joint)


def _estimate_joint_probabilities(
    votes: np.ndarray, weights: np.ndarray, posteriors: np.ndarray
) -> np.ndarray:
    n_voters = votes.shape[1]
    one_hot = (
        np.stack([1 - votes, votes], axis=2)
        .reshape(len(votes), 2 * n_voters)
        .astype(float)
    )
    counts = np.array(
        [
            (one_hot.T * (weights * class_probs)) @ one_hot
            for class_probs in (1 - posteriors, posteriors)
        ]
    )
    counts = counts.reshape(2, n_voters, 2, n_voters, 2).transpose(0, 1, 3, 2, 4)

    # Avoid zero probabilities by adding pseudocounts that assume independent, better-than-chance voters.
    vote_prior = np.array([[0.9, 0.1], [0.5, 0.5]])
    pseudocounts = np.broadcast_to(
        np.einsum("ya,yb->yab", vote_prior, vote_prior)[:, None, None], counts.shape
    ).copy()
    pseudocounts[:, np.arange(n_voters), np.arange(n_voters)] = (
        vote_prior[:, :, None] * np.eye(2)
    )[:, None]
    counts = counts + _SMOOTHING * pseudocounts
    return counts / counts[:, 0, 0].sum()


def _learn_dependencies(model: LabelModel) -> np.ndarray:
    marginals = _marginal_probabilities(model.joint)
    independent = np.einsum(
        "yia,yjb,y->yijab", marginals, marginals, 1 / marginals[:, 0].sum(axis=1)
    )
    mutual_info = (
        model.joint * np.log(np.where(model.joint > 0, model.joint / independent, 1))
    ).sum(axis=(0, 3, 4))
    mutual_info[np.abs(model.correlations) < _MIN_CORRELATION] = 0

    parents = np.arange(len(mutual_info))
    visited = np.arange(len(mutual_info)) == 0
    while not visited.all():
        edge_weights = np.where(np.outer(visited, ~visited), mutual_info, -np.inf)
        parent, voter = np.unravel_index(edge_weights.argmax(), edge_weights.shape)
        parents[voter], visited[voter] = (
            parent if mutual_info[parent, voter] > 0 else voter
        ), True
    return parents


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the label model to vote patterns, given their ``counts`` and ``labels`` (NaN if unlabelled).

    Labels are optional. They anchor the latent class to toxicity rather than another property the voters agree
    on, so labelled rows get at least as much total weight as unlabelled rows.
    """
    has_label = ~np.isnan(labels)
    weights = counts * np.where(
        has_label, max(1, counts[~has_label].sum() / max(1, counts[has_label].sum())), 1
    )
    posteriors = np.where(has_label, labels, 1 - 0.5 ** votes.sum(axis=1))
    for step in range(_MAX_STEPS):
        model = LabelModel(
            _estimate_joint_probabilities(votes, weights, posteriors),
            np.arange(votes.shape[1]),
        )
        if step >= _INDEPENDENT_STEPS:
            model = LabelModel(model.joint, _learn_dependencies(model))
        previous = posteriors
        posteriors = np.where(has_label, labels, model.posteriors(votes))
        if (
            step >= _INDEPENDENT_STEPS
            and weights @ np.abs(posteriors - previous) <= _TOLERANCE * weights.sum()
        ):
            break
    return model
