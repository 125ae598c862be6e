"""Shared training utilities for the NumPy models: label cleaning, bounded sampling and an optimiser."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def binary_labels(labels: DataFrame, key: str, label: str) -> DataFrame:
    """Return one ``label`` per ``id``. Values other than 0 and 1 are ignored, and conflicts resolve to 1."""
    typed_labels = labels.select(
        F.col(key).cast("bigint").alias("id"),
        F.col(label).try_cast("int").alias("label"),
    )
    return (
        typed_labels.where("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )


def bounded_sample(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Return the ``max_rows`` rows with the lowest id hashes, a uniform sample independent of partitioning.

    Rows are prefiltered by hash; otherwise every task would emit ``max_rows`` rows.
    """
    id_hash = F.xxhash64(F.lit(seed), "id")
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.where(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash, "id")
        .limit(max_rows)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]) -> None:
        self.parameters = parameters
        self.means = [np.zeros_like(parameter) for parameter in parameters]
        self.squares = [np.zeros_like(parameter) for parameter in parameters]
        self.steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one gradient descent update, changing each parameter by at most about ``learning_rate``."""
        self.steps += 1
        step_size = (
            learning_rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        )
        for parameter, mean, square, gradient in zip(
            self.parameters, self.means, self.squares, gradients, strict=True
        ):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient * gradient - square)
            parameter -= step_size * mean / (np.sqrt(square) + 1e-8)
