"""Shared training utilities for the small models: bounded sampling and gradient descent."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(
    df: DataFrame, id_column: str, sample_size: int, row_count: int
) -> pa.Table:
    """Collect at most `sample_size` of about `row_count` rows, deterministically and independently of partitioning."""
    sample_key = F.xxhash64(id_column, F.lit("sample")) / 2.0**64 + 0.5
    # Filter first; otherwise every task would return `sample_size` rows.
    return (
        df.filter(sample_key <= 2 * sample_size / max(row_count, 1))
        .orderBy(sample_key, *df.columns)
        .limit(sample_size)
        .toArrow()
    )


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert each row of scores to probabilities."""
    exp_scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=-1, keepdims=True)


def minimize_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    steps: int,
    rate: float,
) -> np.ndarray:
    """Minimize a function of the weights with Adam (Kingma and Ba, 2015), using linear learning rate decay."""
    weights = initial_weights
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        gradient = gradient_fn(weights)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - rate * (1 - (step - 1) / steps) * direction
    return weights
