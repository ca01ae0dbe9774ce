"""A generative label model that infers a latent label from voters (labelling functions).

Within each class, a voter depends on at most one other voter, following the tree with maximum
mutual information (Chow and Liu, 1968). This avoids counting redundant voters as independent
evidence. Expectation-maximisation (EM) learns the trees, firing rates and prevalence from the
histogram of vote patterns. Known labels are optional and are held fixed during fitting.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillroll.llm.linear import sigmoid

TRIAL_STEPS, MAX_STEPS = 25, 500
# Prior firing rates for labels 0 and 1, and the prior's weight as a pseudo-count of documents.
# The prior also breaks the symmetry between the two classes when no labels are known.
PRIOR_RATES = np.array([0.002, 0.3])
PRIOR_DOCUMENTS = 2.0
# Per-class log-likelihood gain required to add a dependency, as a multiple of log(document count).
# Both exceed the BIC (Schwarz) penalty of 0.5 because the label is the more likely cause of voter
# agreement. Correlated false positives require the most evidence.
DEPENDENCY_PENALTIES = np.array([5.0, 2.0])


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters of the label model.

    `rates[label, voter, vote]` is the probability that a voter fires, given its parent's vote.
    `parents[label, voter]` is -1 for a voter with no parent.
    """

    prevalence: float
    parents: np.ndarray
    rates: np.ndarray
    precisions: np.ndarray
    recalls: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        log_neg, log_pos = self.log_joint(votes)
        return sigmoid(log_pos - log_neg)

    def log_joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each label and each row of votes."""
        rates = self.rates[:, None]
        fire_probs = np.where(
            _parent_votes(votes, self.parents), rates[..., 1], rates[..., 0]
        )
        log_priors = np.log([[1 - self.prevalence], [self.prevalence]])
        return log_priors + np.log(np.where(votes, fire_probs, 1 - fire_probs)).sum(
            axis=2
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to distinct vote patterns, their counts and mean labels (NaN if unknown).

    EM can mistake a group of correlated voters for the label, so a short trial is initialised from
    each voter in turn. Among the trials with the most better-than-chance voters, the one with the
    highest penalised likelihood is run to completion.
    """
    unlabelled = np.isnan(labels)
    penalties = DEPENDENCY_PENALTIES * np.log(counts.sum() + 2)

    def run_em(posterior: np.ndarray, n_steps: int) -> LabelModel:
        for _ in range(n_steps):
            targets = np.where(unlabelled, posterior, labels)
            model = _estimate_parameters(
                votes, counts * np.stack([1 - targets, targets]), penalties
            )
            previous = posterior
            posterior = model.posterior(votes)
            if np.abs(posterior - previous).max(initial=0) < 1e-4:
                break
        return model

    def score_model(model: LabelModel) -> tuple[int, float]:
        log_neg, log_pos = model.log_joint(votes)
        log_probs = np.where(
            unlabelled,
            np.logaddexp(log_neg, log_pos),
            log_neg + labels * (log_pos - log_neg),
        )
        score = counts @ log_probs - penalties @ np.count_nonzero(
            model.parents >= 0, axis=1
        )
        return np.count_nonzero(model.precisions > model.prevalence), score

    initial_labels = [votes.any(axis=1), *(fired for fired in votes.T if fired.any())]
    trials = [
        run_em(np.where(fired, 0.999, 0.02), TRIAL_STEPS) for fired in initial_labels
    ]
    return run_em(max(trials, key=score_model).posterior(votes), MAX_STEPS)


def _estimate_parameters(
    votes: np.ndarray, weights: np.ndarray, penalties: np.ndarray
) -> LabelModel:
    """Run the M-step, given expected document counts `weights[label, row]` per label and pattern."""
    parents = np.array(
        [_fit_dependency_tree(votes, *args) for args in zip(weights, penalties)]
    )
    parent_mask = _parent_votes(votes, parents)[..., None] == [False, True]
    total_counts = np.einsum("lr,lrvp->lvp", weights, parent_mask)
    fire_counts = np.einsum("lr,lrvp->lvp", weights, parent_mask & votes[..., None])
    prior = PRIOR_DOCUMENTS * PRIOR_RATES[:, None]
    class_counts = weights.sum(axis=1)
    voter_counts = fire_counts.sum(axis=2) + prior
    return LabelModel(
        prevalence=(class_counts[1] + 0.1) / (class_counts.sum() + 1),
        parents=parents,
        rates=(fire_counts + prior[:, :, None]) / (total_counts + PRIOR_DOCUMENTS),
        precisions=voter_counts[1] / voter_counts.sum(axis=0),
        recalls=voter_counts[1] / (class_counts[1] + PRIOR_DOCUMENTS),
    )


def _fit_dependency_tree(
    votes: np.ndarray, weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each voter's parent in the maximum spanning forest of penalised mutual information."""
    n_voters = votes.shape[1]
    gain = np.full((n_voters, n_voters), -penalty)
    for first in (votes, ~votes):
        for second in (votes, ~votes):
            joint = (first.T * weights) @ second
            expected = np.outer(weights @ first, weights @ second) / max(
                weights.sum(), 1e-12
            )
            gain += joint * np.log((joint + 1e-12) / (expected + 1e-12))

    parents = np.full(n_voters, -1)
    best_gain = np.zeros(n_voters)
    unvisited = np.ones(n_voters, bool)
    while unvisited.any():
        voter = np.where(unvisited, best_gain, -1).argmax()
        unvisited[voter] = False
        improved = unvisited & (gain[voter] > best_gain)
        parents[improved], best_gain[improved] = voter, gain[voter, improved]
    return parents


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """Return the vote of each voter's parent, indexed by label, row and voter."""
    return np.stack(
        [votes[:, class_parents] & (class_parents >= 0) for class_parents in parents]
    )
