"""Multinomial logistic regression trained with full-batch L-BFGS.

The cost is dominated by one exponential per row, class and pass. MLlib computes these one at a
time. Here tasks vectorize them in single precision and accumulate in double precision.
In large blocks, rows with shared feature values reuse their exponentials. If too few rows share
values, the block is sorted by label, since rows with the same label need fewer operations.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.models import factors
from basketlens.models.blocks import BLOCK_ROWS, cached_blocks, dealt_blocks

# Pickle the helper module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(factors)

_TOLERANCE = 1e-6
_REMEMBERED_STEPS = 10
# Batch size at which the margins fit in the CPU cache.
_LINES_AT_A_TIME = 2048
# Minimum rows per label for per-label processing of a block to be worth its overhead.
_LINES_PER_LABEL = 1024
# Larger blocks let more rows reuse each exponential. A table smaller than one block is not
# factorized, since its passes are already fast.
_LINES_PER_BLOCK = 400_000


@dataclass(frozen=True)
class LinearModel:
    """Linear classifier with one ``weights`` row per label: coefficients, then the intercept."""

    features: Sequence[str]
    weights: np.ndarray

    def label(self) -> Column:
        """Return a column that predicts the most probable label from the feature columns."""
        weights = self.weights.T.copy()

        def predict(*columns):
            values = [column.to_numpy() for column in columns]
            points = np.column_stack([*values, np.ones(len(values[0]))])
            # Unlike a matrix product, einsum rounds a row the same way at any batch position.
            return pa.array(
                np.einsum("nf,fk->nk", points, weights).argmax(axis=1), pa.int32()
            )

        return F.arrow_udf(predict, "int")(
            *[F.col(name).cast("double") for name in self.features]
        )


def fit_softmax(
    train_df: DataFrame,
    features: Sequence[str],
    sizes: Sequence[int],
    max_iterations: int,
    shared: int = 0,
) -> LinearModel:
    """Fit an unregularized model on a zero-based ``label``; ``sizes`` holds the class counts.

    Set ``shared`` to speed up training when many rows match on their first ``shared`` features.
    """
    moments = train_df.agg(*map(F.avg, features), *map(F.stddev, features)).first()
    means, stddevs = np.array(moments, float).reshape(2, -1)
    scales = np.divide(1, stddevs, out=np.zeros(len(features)), where=stddevs > 0)
    # Single precision is most accurate near 0. If outliers skew the mean, subtracting it would
    # lose precision in the other values, so the intercept absorbs the shift instead.
    shifts = np.where(abs(means) > stddevs, means, 0)
    scaled_features = [
        (F.col(name) - shift) * scale
        for name, shift, scale in zip(features, shifts.tolist(), scales.tolist())
    ]
    centring_matrix = _build_affine_matrix(
        np.ones(len(features)), (shifts - means) * scales
    )
    initial_weights = np.zeros((len(sizes), len(features) + 1))
    num_rows = sum(sizes)
    initial_weights[:, -1] = np.log1p(sizes) - np.log1p(sizes).mean()

    num_tasks = min(
        train_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_rows / BLOCK_ROWS),
    )
    scaled_df = train_df.select(*scaled_features, "label").toDF(*features, "label")
    has_many_blocks = num_rows > 2 * num_tasks * _LINES_PER_BLOCK
    if not has_many_blocks and scaled_df.rdd.getNumPartitions() > 2 * num_tasks:
        scaled_df = scaled_df.coalesce(num_tasks)
    can_factorize = 0 < shared < len(features) and num_rows >= _LINES_PER_BLOCK

    def prepare_block(block):
        if can_factorize and (factorized := factors.factorize(block, shared)):
            return factorized
        if block.shape[1] < len(sizes) * _LINES_PER_LABEL:
            return block
        return block.take(block[-1].argsort(kind="stable"), axis=1)

    with (
        cached_blocks(
            scaled_df, np.float32, prepare_block, _LINES_PER_BLOCK
        ) as source_blocks,
        (
            dealt_blocks(source_blocks)
            if has_many_blocks
            else nullcontext(source_blocks)
        ) as blocks,
    ):

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = summed_loss(blocks, weights @ centring_matrix)
            return loss / num_rows, gradient @ centring_matrix.T / num_rows

        weights = _minimize_lbfgs(objective, initial_weights, max_iterations)
    return LinearModel(
        features, weights @ _build_affine_matrix(scales, -means * scales)
    )


def summed_loss(blocks: RDD, weights: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the total cross-entropy of ``blocks`` and its gradient with respect to ``weights``."""
    weights_f32 = weights.astype(np.float32)
    batch_size = _LINES_AT_A_TIME

    def accumulate_mixed_labels(acc, block):
        loss, gradient = acc
        for start in range(0, block.shape[1], batch_size):
            points = block[:, start : start + batch_size].copy()
            target_indices = points[-1].astype(np.intp) * points.shape[1] + np.arange(
                points.shape[1]
            )
            points[-1] = 1
            margins = weights_f32 @ points
            margins -= margins.max(axis=0)
            target_margins = margins.take(target_indices)
            # Clip at -50: lower margins are negligible and would produce slow subnormal numbers.
            odds = np.exp(margins.clip(-50, 0, out=margins), out=margins)
            normalizers = odds.sum(axis=0)
            odds.ravel()[target_indices] -= normalizers
            loss = loss + (np.log(normalizers) - target_margins).sum(dtype=float)
            gradient = gradient + odds @ (points / normalizers).T
        return loss, gradient

    def accumulate_single_label(acc, batch, buffer):
        """Add a single-label batch's loss and gradient, using margins relative to that label."""
        label, points = int(batch[-1, 0]), batch.copy()
        points[-1] = 1
        margins = buffer[: len(weights) * points.shape[1]].reshape(len(weights), -1)
        np.matmul((weights - weights[label]).astype(np.float32), points, margins)
        if margins.min() < -50:
            margins.clip(-50, 50, out=margins)
        with np.errstate(over="ignore"):
            odds = np.exp(margins, out=margins)
            odds[label] = 0
            other_class_odds = odds.sum(axis=0)
        # Odds this large risk float32 overflow, so fall back to subtracting the maximum margin.
        if other_class_odds.max() > 2**40:
            return accumulate_mixed_labels(acc, batch)
        odds[label] = -other_class_odds
        points /= other_class_odds + 1
        return combine(
            acc, (np.log1p(other_class_odds).sum(dtype=float), odds @ points.T)
        )

    def accumulate_block(acc, block):
        if isinstance(block, tuple):
            *factorized_sums, remainder = factors.summed_loss(block, weights_f32)
            return accumulate_mixed_labels(combine(acc, factorized_sums), remainder)
        label_boundaries = np.flatnonzero(block[-1, 1:] != block[-1, :-1]) + 1
        if block.shape[1] < (len(label_boundaries) + 1) * _LINES_PER_LABEL:
            return accumulate_mixed_labels(acc, block)
        buffer = np.empty(len(weights) * batch_size, np.float32)
        for label_block in np.split(block, label_boundaries, axis=1):
            for start in range(0, label_block.shape[1], batch_size):
                acc = accumulate_single_label(
                    acc, label_block[:, start : start + batch_size], buffer
                )
        return acc

    def combine(left, right):
        return left[0] + right[0], left[1] + right[1]

    return blocks.aggregate((0.0, np.zeros(weights.shape)), accumulate_block, combine)


def _build_affine_matrix(scales: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build the matrix that scales and then translates a point in homogeneous coordinates."""
    matrix = np.diag([*scales, 1.0])
    matrix[:-1, -1] = offsets
    return matrix


def _minimize_lbfgs(
    objective: Callable, params: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Minimize with L-BFGS, stopping early only if the gradient vanishes or line search fails."""
    (loss, gradient), history = objective(params), deque(maxlen=_REMEMBERED_STEPS)
    for _ in range(max_iterations):
        if np.linalg.norm(gradient) <= _TOLERANCE * max(loss, 0.01):
            break
        direction = _compute_search_direction(gradient, history)
        for step_size in 0.25 ** np.arange(10):
            step = step_size * direction
            next_loss, next_gradient = objective(params + step)
            if next_loss < loss + 1e-4 * np.vdot(gradient, step):
                break
        else:
            break
        if np.vdot(step, grad_delta := next_gradient - gradient) > 0:
            history.append((step, grad_delta))
        params = params + step
        loss = next_loss
        gradient = next_gradient
    return params


def _compute_search_direction(
    gradient: np.ndarray, history: Sequence[tuple]
) -> np.ndarray:
    """Compute the descent direction with the L-BFGS two-loop recursion."""
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(np.vdot(step, direction) / np.vdot(step, grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= np.vdot(step, grad_delta) / np.vdot(grad_delta, grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - np.vdot(grad_delta, direction) / np.vdot(step, grad_delta)
        ) * step
    return direction
