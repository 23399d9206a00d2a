"""Shared utilities for model training."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def deduplicate_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``. Nulls are ignored, and conflicts resolve to 1."""
    binarized = labels.select(
        "doc_id", (F.col(column).cast("int") > 0).cast("int").alias("label")
    )
    return binarized.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))


class Adam:
    """Gradient descent with per-parameter adaptive learning rates (Kingma and Ba, 2015)."""

    _MEAN_DECAY = 0.9
    _SQUARE_DECAY = 0.999

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._states = [(p, np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], lr: float) -> None:
        """Update the parameters in place."""
        self._steps += 1
        lr *= (1 - self._SQUARE_DECAY**self._steps) ** 0.5 / (
            1 - self._MEAN_DECAY**self._steps
        )
        for (parameter, first_moment, second_moment), gradient in zip(
            self._states, gradients, strict=True
        ):
            first_moment += (1 - self._MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - self._SQUARE_DECAY) * (gradient**2 - second_moment)
            parameter -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
