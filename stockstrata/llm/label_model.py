"""A generative label model that infers the probability of the true label from labeling function votes.

Given the label, each labeling function depends on at most one other. These dependencies form the tree that
maximizes conditional mutual information (Friedman, Geiger and Goldszmidt, "Bayesian Network Classifiers", 1997), so
correlated functions aren't counted as independent evidence. Expectation-maximization jointly estimates the tree and
the functions' accuracies. It needs only the document count for each combination of votes and known label.
"""

from dataclasses import dataclass

import numpy as np

# Prior vote rates of a labeling function given label 0 and label 1, with a pseudocount of one document.
_PRIOR_RATES = np.array([0.01, 0.3])
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class LabelModel:
    """A tree-augmented naive Bayes model of labeling function votes.

    ``rates[label, parent_vote, function]`` is the probability of a vote. In ``parents``, -1 means no parent.
    ``precisions`` holds the estimated fraction of each function's votes whose true label is 1.
    """

    prevalence: float
    parents: np.ndarray
    rates: np.ndarray
    precisions: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
    ) -> "LabelModel":
        """Fit the model to ``votes`` and ``labels`` (NaN if unknown), weighting rows by their document ``counts``."""
        is_labeled = ~np.isnan(labels)
        probs = np.where(is_labeled, labels, 1 - 0.3 ** votes.sum(axis=1))
        for _ in range(_MAX_ITERATIONS):
            model = cls._most_likely(votes, np.stack([1 - probs, probs]) * counts)
            probs, prev_probs = (
                np.where(is_labeled, labels, model.posterior(votes)),
                probs,
            )
            if np.allclose(probs, prev_probs, atol=1e-6):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of ``votes``."""
        rates = self.rates[
            :, _parent_votes(votes, self.parents).astype(int), np.arange(votes.shape[1])
        ]
        log_likelihood_0, log_likelihood_1 = np.log(
            np.where(votes, rates, 1 - rates)
        ).sum(axis=2)
        return sigmoid(log_likelihood_1 - log_likelihood_0 + logit(self.prevalence))

    @classmethod
    def _most_likely(cls, votes: np.ndarray, weights: np.ndarray) -> "LabelModel":
        """Run the M-step, where ``weights[label, row]`` is the expected document count."""
        parents = _maximum_spanning_tree(
            sum(_mutual_information(votes, label_weights) for label_weights in weights)
        )
        parent_votes = _parent_votes(votes, parents)
        rates = [
            (weights @ (votes & parent_mask) + _PRIOR_RATES[:, None])
            / (weights @ parent_mask + 1)
            for parent_mask in (~parent_votes, parent_votes)
        ]
        vote_counts = weights @ votes + _PRIOR_RATES[:, None]
        return cls(
            (weights[1].sum() + 0.1) / (weights.sum() + 1),
            parents,
            np.stack(rates, 1),
            vote_counts[1] / vote_counts.sum(0),
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def logit(probs: np.ndarray) -> np.ndarray:
    return np.log(probs / (1 - probs))


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] & (parents >= 0)


def _mutual_information(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the pairwise mutual information between labeling functions, scaled by the total weight."""
    mutual_info = np.zeros((votes.shape[1], votes.shape[1]))
    for left in (votes, ~votes):
        for right in (votes, ~votes):
            joint_counts = (left.T * weights) @ right
            expected_counts = np.outer(weights @ left, weights @ right) / max(
                weights.sum(), 1e-9
            )
            mutual_info += joint_counts * np.log(
                (joint_counts + 1e-9) / (expected_counts + 1e-9)
            )
    return mutual_info


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree rooted at node 0, using Prim's algorithm."""
    parents = np.full(len(edge_weights), -1)
    is_visited = np.arange(len(edge_weights)) == 0
    while not is_visited.all():
        cut_weights = np.where(np.outer(is_visited, ~is_visited), edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], is_visited[child] = parent, True
    return parents
