"""Small helpers for models trained with numpy on bounded samples."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def adam(weights: dict[str, np.ndarray], gradient: Callable[[dict, int], dict], steps: int, rate: float) -> dict[str, np.ndarray]:
    """Minimise a loss by Adam; ``gradient(weights, step)`` gives its gradient by name."""
    mean = {k: np.zeros_like(v) for k, v in weights.items()}
    square = {k: np.zeros_like(v) for k, v in weights.items()}
    for step in range(1, steps + 1):
        for k, g in gradient(weights, step).items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.999 * square[k] + 0.001 * g * g
            change = rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
            weights[k] = (weights[k] - change).astype(weights[k].dtype)
    return weights


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id as text; null ids count as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def sample(rows: DataFrame, size: int) -> DataFrame:
    """At most ``size`` rows, chosen by the hash of doc_id and so the same every time."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
