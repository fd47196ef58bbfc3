"""Estimates labeler reliability from agreement alone, using expectation-maximisation.

Votes are assumed to be conditionally independent given a candidate's true class (Dawid and Skene,
1979). Only the count of each vote pattern matters, so the input is small for any corpus.
"""

from dataclasses import dataclass

import numpy as np

from parkcast.llm.training import sigmoid

NO, ABSTAIN, YES = 0, 1, 2

# Prior strength in pseudo-counts: this fraction of the candidate count, plus a fixed count.
_BELIEF_SHARE, _BELIEF_COUNT = 0.25, 20


@dataclass(frozen=True)
class LabelModel:
    """Positive class prior (`share`) and vote probabilities (`rates[labeler, class, vote]`)."""

    share: float
    rates: np.ndarray

    def reliabilities(self) -> np.ndarray:
        """Return the log-likelihood ratio (positive vs. negative) for each labeler and vote."""
        return np.log(self.rates[:, 1] / self.rates[:, 0])

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of votes."""
        log_ratio = self.reliabilities()[np.arange(len(self.rates)), votes].sum(axis=1)
        return sigmoid(np.log(self.share / (1 - self.share)) + log_ratio)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, prior: LabelModel
) -> LabelModel:
    """Fit a label model to vote patterns that occur `counts` times.

    `prior` is also the initial estimate. Its weight grows with the data, which keeps the two
    classes from swapping or collapsing under severe class imbalance.
    """
    prior_weight = _BELIEF_SHARE * counts.sum() + _BELIEF_COUNT
    pseudo_counts = (
        prior_weight * np.array([1 - prior.share, prior.share])[:, None] * prior.rates
    )
    one_hot_votes = np.eye(3)[votes]
    model = prior
    for _ in range(10_000):
        posterior = model.posterior(votes)
        class_counts = counts[:, None] * np.column_stack([1 - posterior, posterior])
        vote_counts = pseudo_counts + np.einsum(
            "pc,plv->lcv", class_counts, one_hot_votes
        )
        totals = vote_counts.sum(axis=2, keepdims=True)
        previous = model
        model = LabelModel(totals[0, 1, 0] / totals[0].sum(), vote_counts / totals)
        if (
            max(
                abs(model.share - previous.share),
                np.abs(model.rates - previous.rates).max(),
            )
            < 1e-9
        ):
            return model
    raise ArithmeticError("The label model did not converge")
