"""Shared classifier utilities: the holdout split, labelled sampling and logistic regression."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from parkcast.llm.columns import sanitize_text

MAX_TRAINING_ROWS = 20_000


def held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set, which must not be used for training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    text_col: str = "text",
) -> DataFrame:
    """Return `text` and `label` (0 or 1) for at most `max_rows` documents, sampled by ID hash.

    Rows with a null ID or label are dropped, and conflicting labels resolve to 1. The sample is
    deduplicated by ID and then by text.
    """
    sampled_labels = (
        labels.select(
            "doc_id", (col(label_col).cast("int") > 0).cast("int").alias("label")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", sanitize_text(text_col).alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )


def collect_examples(
    sample: DataFrame, features: Column, num_features: int
) -> tuple[np.ndarray, ...]:
    """Collect the feature matrix and labels, sorted so that shuffles cannot affect row order."""
    table = sample.select(features.alias("features"), "label").toArrow()
    matrix = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    labels = table["label"].to_numpy().astype(float)
    order = np.lexsort([labels, *matrix.T])
    return matrix[order], labels[order]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    prior: np.ndarray,
    strength: float,
    weights: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Fit logistic regression coefficients to targets between 0 and 1 using Newton's method.

    An L2 penalty scaled by `strength` shrinks the coefficients toward `prior`.
    """

    def loss(coefficients: np.ndarray) -> float:
        log_odds = features @ coefficients
        log_loss = np.sum(weights * (np.logaddexp(0, log_odds) - targets * log_odds))
        return log_loss + strength / 2 * np.sum((coefficients - prior) ** 2)

    coefficients = prior.astype(float)
    for _ in range(200):
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (probs - targets)) + strength * (
            coefficients - prior
        )
        hessian = (features.T * (weights * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + strength * np.eye(len(prior)), gradient)
        if gradient @ step < 1e-8:
            return coefficients
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients = coefficients - step
    raise ArithmeticError("Logistic regression did not converge")
