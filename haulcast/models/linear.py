"""Ridge regression on the log price.

A single pass computes the means and co-moments of the features and the label. Feature scaling and the fit for any
penalty or feature subset are then derived from that 44-by-44 summary without rescanning the data.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

import numpy as np
from pyspark.sql import DataFrame

from haulcast.errors import DataQualityError, InputError
from haulcast.functions.expressions import balanced_sum, double, fitted
from haulcast.models.cleaning import Cleaner
from haulcast.models.features import (
    MODEL_FEATURES,
    Preparation,
    fit_preparation,
    prepare_training_data,
    with_features,
)
from haulcast.operators.matrices import Summary, aggregate_matrices
from haulcast.operators.metrics import Score, variance_or_null
from haulcast.runtime import run_concurrently

DEFAULT_ALPHA = 0.01
MINIMUM_RATE = 1.0
LOG_RATE = "log1p(posted_rate) AS log_rate"


def clamp_to_minimum_rate(rate_expr: str) -> str:
    """Return a SQL expression that clamps the rate to at least ``MINIMUM_RATE``, the lowest quotable price."""
    return f"greatest({rate_expr}, {double(MINIMUM_RATE)})"


@dataclass(frozen=True)
class Term:
    """One feature's contribution to the log price: coefficient * (value - mean) / scale."""

    feature: str
    mean: float
    scale: float
    coefficient: float

    @property
    def weight(self) -> float:
        """The coefficient of the unscaled feature."""
        return self.coefficient / self.scale


@dataclass(frozen=True)
class RateModel:
    """A fitted linear model of ln(1 + price), including the preprocessing needed to price a valid load."""

    preparation: Preparation
    alpha: float
    intercept: float
    terms: tuple[Term, ...]

    def price(self, loads: DataFrame) -> DataFrame:
        """Add ``predicted_rate``, leaving input columns unchanged. Needs no shuffle, so it also works on streams."""
        preserved_df = loads.selectExpr(
            "*", *(f"{column} AS _given_{column}" for column in loads.columns)
        )
        term_exprs = [
            f"{fitted(term.weight)} * {self.preparation.filled(term.feature)}"
            for term in self.terms
        ]
        rate_expr = clamp_to_minimum_rate(
            f"expm1({balanced_sum([fitted(self.offset), *term_exprs])})"
        )
        return with_features(preserved_df, self.preparation.cleaner).selectExpr(
            *(f"_given_{column} AS {column}" for column in loads.columns),
            f"{rate_expr} AS predicted_rate",
        )

    @property
    def offset(self) -> float:
        """The intercept for unscaled features, used together with each term's ``weight``."""
        return self.intercept - sum(term.weight * term.mean for term in self.terms)

    def to_document(self) -> dict[str, Any]:
        return {
            "alpha": self.alpha,
            "intercept": self.intercept,
            "terms": [asdict(term) for term in self.terms],
            "fills": self.preparation.fills,
            "cleaning": self.preparation.cleaner.to_document(),
        }

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> "RateModel":
        """Deserialize a saved model. Raise ``InputError`` if a key is missing or a feature cannot be derived."""
        missing_keys = [
            key
            for key in ("alpha", "intercept", "terms", "fills", "cleaning")
            if key not in document
        ]
        if missing_keys:
            raise InputError(f"the saved model lacks: {', '.join(missing_keys)}")
        terms = tuple(Term(**term) for term in document["terms"])
        unknown_features = [
            term.feature for term in terms if term.feature not in MODEL_FEATURES
        ]
        if unknown_features:
            raise InputError(
                f"the saved model needs features that cannot be derived: {', '.join(unknown_features)}"
            )
        preparation = Preparation(
            Cleaner.from_document(document["cleaning"]), document["fills"]
        )
        return cls(preparation, document["alpha"], document["intercept"], terms)


def score_models(loads: DataFrame, models: Mapping[Any, RateModel]) -> dict[Any, Score]:
    """Evaluate models from the same ``TrainingSummary`` on labelled loads, using one matrix product per batch."""
    preparation = next(iter(models.values())).preparation
    weights = np.array(
        [
            [model.offset, *(term.weight for term in model.terms)]
            for model in models.values()
        ]
    ).T

    def sum_errors(matrix: np.ndarray) -> Summary:
        errors = (
            np.maximum(np.expm1(weights[0] + matrix[:, 1:] @ weights[1:]), MINIMUM_RATE)
            - matrix[:, :1]
        )
        return np.abs(errors).sum(axis=0), np.square(errors).sum(axis=0)

    error_sums, (row_count, variance) = run_concurrently(
        loads.sparkSession,
        lambda: aggregate_matrices(
            preparation.matrix(loads, "posted_rate"), sum_errors
        ),
        loads.selectExpr("count(*)", variance_or_null("posted_rate")).first,
    )
    if not row_count:
        return dict.fromkeys(models, Score(0, None, None, None))
    mae_values, mse_values = ((total / row_count).tolist() for total in error_sums)
    return {
        name: Score(row_count, mae, mse**0.5, 1 - mse / variance if variance else None)
        for name, mae, mse in zip(models, mae_values, mse_values, strict=True)
    }


@dataclass(frozen=True)
class TrainingSummary:
    """Sufficient statistics of a training set. ``gram`` and ``cross`` are computed on standardised features."""

    preparation: Preparation
    rows: int
    means: np.ndarray
    scales: np.ndarray
    label_mean: float
    gram: np.ndarray
    cross: np.ndarray

    @classmethod
    def of(cls, preparation: Preparation, stats: Summary) -> "TrainingSummary":
        """Build a summary from the ``moments`` of the log rate (first column) and the prepared features."""
        row_count, means, comoments, mins, maxs = stats
        if not np.isfinite(comoments).all():
            raise DataQualityError(
                "the training loads hold numbers too large to fit a model on"
            )
        has_variance = mins < maxs
        means = np.where(has_variance, means, mins)
        comoments = comoments * np.outer(has_variance, has_variance)
        scales = np.where(has_variance, np.sqrt(np.diag(comoments) / row_count), 1.0)[
            1:
        ]
        gram = comoments[1:, 1:] / np.outer(scales, scales)
        return cls(
            preparation,
            row_count,
            means[1:],
            scales,
            means[0],
            gram,
            comoments[1:, 0] / scales,
        )

    def ridge(
        self, alpha: float = DEFAULT_ALPHA, features: Sequence[str] = MODEL_FEATURES
    ) -> RateModel:
        """Fit a model on ``features`` by minimising squared error plus ``alpha`` times the squared coefficients."""
        active_indices = [
            index
            for index in map(MODEL_FEATURES.index, features)
            if self.gram[index, index] > 0
        ]
        coefficients = np.zeros(len(MODEL_FEATURES))
        eigvals, eigvecs = principal_directions(
            self.gram[np.ix_(active_indices, active_indices)]
        )
        coefficients[active_indices] = eigvecs @ (
            eigvecs.T @ self.cross[active_indices] / (eigvals + alpha)
        )
        return self.model(alpha, self.label_mean, coefficients)

    def model(
        self, alpha: float, intercept: float, coefficients: np.ndarray
    ) -> RateModel:
        """Build a model from the given coefficients and this summary's preprocessing and scaling."""
        terms = map(
            Term,
            MODEL_FEATURES,
            self.means.tolist(),
            self.scales.tolist(),
            coefficients.tolist(),
        )
        return RateModel(self.preparation, float(alpha), float(intercept), tuple(terms))


def principal_directions(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues and eigenvectors of the Gram matrix, excluding its numerical null space.

    Several features are perfectly collinear. The penalised optimum is zero in the null space, but rounding
    error there grows with the row count and would eventually outweigh a small penalty.
    """
    eigvals, eigvecs = np.linalg.eigh(gram)
    is_nonzero = eigvals > eigvals.max(initial=0.0) * 1e-14
    return eigvals[is_nonzero], eigvecs[:, is_nonzero]


def summarise_training(
    training: DataFrame, preparation: Preparation | None = None
) -> TrainingSummary:
    """Fit the preprocessing if none is given, then compute the sufficient statistics in a single pass."""
    training = prepare_training_data(training)
    preparation = preparation or fit_preparation(training)
    matrix = preparation.matrix(training, LOG_RATE)
    return TrainingSummary.of(
        preparation, aggregate_matrices(matrix, moments, merge_moments)
    )


def fit_ridge(training: DataFrame, alpha: float = DEFAULT_ALPHA) -> RateModel:
    """Fit cleaning, imputation, scaling and ridge coefficients on valid labelled loads."""
    return summarise_training(training).ridge(alpha)


def moments(matrix: np.ndarray) -> Summary:
    """Return the row count and the column means, co-moments, minima and maxima."""
    means = matrix.mean(axis=0)
    centred = matrix - means
    return (
        len(matrix),
        means,
        centred.T @ centred,
        matrix.min(axis=0),
        matrix.max(axis=0),
    )


def merge_moments(left: Summary, right: Summary) -> Summary:
    """Merge moments with the Chan-Golub-LeVeque pairwise update, which avoids subtracting large raw sums."""
    left_count, left_means, left_comoments, left_mins, left_maxs = left
    right_count, right_means, right_comoments, right_mins, right_maxs = right
    row_count = left_count + right_count
    delta = right_means - left_means
    return (
        row_count,
        left_means + delta * (right_count / row_count),
        left_comoments
        + right_comoments
        + np.outer(delta, delta) * (left_count * right_count / row_count),
        np.minimum(left_mins, right_mins),
        np.maximum(left_maxs, right_maxs),
    )
