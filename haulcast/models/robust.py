"""Huber regression on the log price: squared loss for inliers, linear loss for outliers.

Each pass over the cached feature matrices returns the loss, its gradient and two curvature matrices. Each update
interpolates between Newton's method, which converges quickly near the optimum, and iteratively reweighted least
squares (IRLS), which never increases the loss.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from haulcast.models.convergence import Convergence
from haulcast.models.features import prepare_training_data
from haulcast.models.linear import (
    DEFAULT_ALPHA,
    LOG_RATE,
    RateModel,
    principal_directions,
    summarise_training,
)
from haulcast.operators.matrices import Summary, as_blocks, as_matrix, sum_over_blocks

# A cached load takes about 350 bytes, over ten times its size on disk, so an input split can be too large for one task.
TASK_ROWS = 250_000

_STEP_TOLERANCE = 1e-9
_MIN_DAMPING = 1e-6


class _LossEvaluation(NamedTuple):
    """The penalised loss and its derivatives for a given parameter vector."""

    parameters: np.ndarray
    loss: float
    descent: np.ndarray
    curvature: np.ndarray
    outlier_curvature: np.ndarray

    def step(self, damping: float) -> np.ndarray:
        """Return the parameter update: a Newton step when ``damping`` is 0, an IRLS step when it is 1."""
        return np.linalg.solve(
            self.curvature + damping * self.outlier_curvature, self.descent
        )


def fit_huber(
    training: DataFrame,
    threshold: float = 0.1,
    alpha: float = DEFAULT_ALPHA,
    max_iterations: int = 100,
) -> tuple[RateModel, Convergence]:
    """Minimise the Huber loss, linear beyond ``threshold``, plus ``alpha`` times the squared coefficients."""
    training = prepare_training_data(training)
    summary = summarise_training(training)
    eigvals, eigvecs = principal_directions(summary.gram)
    means = summary.means
    projection = eigvecs / summary.scales[:, None]
    penalty = np.diag([0.0] + [alpha] * len(eigvals))

    def to_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for matrix in (as_matrix(batch.columns) for batch in batches):
            yield np.column_stack(
                [np.ones(len(matrix)), (matrix[:, 1:] - means) @ projection]
            ), matrix[:, 0].copy()

    if summary.rows > TASK_ROWS:
        parallelism = training.sparkSession.sparkContext.defaultParallelism
        training = training.repartition(
            max(math.ceil(summary.rows / TASK_ROWS), parallelism)
        )
    blocks = as_blocks(summary.preparation.matrix(training, LOG_RATE), to_blocks)
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ridge_solution = np.append(
            summary.label_mean, eigvecs.T @ summary.cross / (eigvals + alpha)
        )
        parameters, convergence = _minimise(
            blocks, ridge_solution, threshold, penalty, max_iterations
        )
    finally:
        blocks.unpersist()
    return summary.model(alpha, parameters[0], eigvecs @ parameters[1:]), convergence


def _minimise(
    blocks: RDD,
    start: np.ndarray,
    threshold: float,
    penalty: np.ndarray,
    max_iterations: int,
) -> tuple[np.ndarray, Convergence]:
    def evaluate(parameters: np.ndarray) -> _LossEvaluation:
        loss, descent, curvature, outlier_curvature = sum_over_blocks(
            blocks,
            lambda block: _compute_loss_and_derivatives(*block, parameters, threshold),
        )
        shrinkage = penalty @ parameters
        return _LossEvaluation(
            parameters,
            loss + parameters @ shrinkage,
            descent - shrinkage,
            curvature + penalty,
            outlier_curvature,
        )

    best, damping = evaluate(start), 0.1
    for iteration in range(1, max_iterations):
        if np.abs(best.step(_MIN_DAMPING)).max() < _STEP_TOLERANCE:
            return best.parameters, Convergence(iteration, True)
        trial = evaluate(best.parameters + best.step(damping))
        if trial.loss <= best.loss * (1 + 1e-13):
            best = trial
            damping = max(damping / 10, _MIN_DAMPING)
        else:
            damping = min(damping * 30, 1.0)
    return best.parameters, Convergence(max_iterations, False)


def _compute_loss_and_derivatives(
    design: np.ndarray, labels: np.ndarray, parameters: np.ndarray, threshold: float
) -> Summary:
    residuals = labels - design @ parameters
    clipped = residuals.clip(-threshold, threshold)
    is_outlier = clipped != residuals
    inliers = design[~is_outlier]
    outliers = design[is_outlier]
    weighted_outliers = outliers.T * (threshold / np.abs(residuals[is_outlier]))
    return (
        clipped @ (2 * residuals - clipped),
        design.T @ clipped,
        inliers.T @ inliers,
        weighted_outliers @ outliers,
    )
