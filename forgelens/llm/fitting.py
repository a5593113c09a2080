"""Shared classifier training utilities: fold assignment, bounded sampling and gradient descent."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.scratch import Scratch


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id``, as a string, hashes to ``fold`` by CRC-32. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def collect_bounded_sample(
    df: DataFrame, sample_size: int, *columns: Column | str
) -> pa.Table:
    """Collect ``columns`` for about ``sample_size`` rows, or all rows if there are no more than that.

    Rows are sampled by a hash of ``doc_id`` and sorted by ``doc_id``. The result is capped at twice
    ``sample_size``, even with duplicate ids.
    """
    sampled = df.filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(max(df.count(), 1))) < sample_size
    )
    with Scratch(df.sparkSession) as scratch:
        materialized = scratch.save(sampled.select("doc_id", *columns))
        return materialized.limit(2 * sample_size).toArrow().sort_by("doc_id")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    num_steps: int,
    learning_rate: float,
    floor: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run Adam with linear learning rate decay to zero, clamping weights to at least ``floor``."""
    weights = initial_weights
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, num_steps + 1):
        gradient = gradient_fn(weights)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        weights = np.maximum(
            weights - learning_rate * (1 - step / num_steps) * update, floor
        )
    return weights
