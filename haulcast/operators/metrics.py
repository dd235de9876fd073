"""Regression error metrics for predicted versus actual rates."""

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from haulcast.functions.expressions import alias_exprs
from haulcast.runtime import create_local_df


class Score(NamedTuple):
    """A model's error metrics. All are None for empty input; ``r2`` is also None if actual rates are constant."""

    holdout_rows: int
    mae: float | None
    rmse: float | None
    r2: float | None


def percentage_weight(actual_col: str) -> str:
    """Return the SQL factor that converts an absolute error to a percentage, treating rates below 1 as 1."""
    return f"(100D / greatest({actual_col}, 1D))"


def variance_or_null(actual_col: str) -> str:
    """Return a population variance aggregate that is null for constant values, avoiding floating-point noise."""
    return f"if(min({actual_col}) < max({actual_col}), var_pop({actual_col}), NULL)"


def error_metrics(
    *names: str, predicted: str = "predicted_rate", actual: str = "posted_rate"
) -> dict[str, str]:
    """Return SQL aggregates for the requested error metrics of one prediction column."""
    error = f"({actual} - {predicted})"
    mse = f"avg({error} * {error})"
    metrics = {
        "holdout_rows": "count(*)",
        "row_count": "count(*)",
        "mae": f"avg(abs({error}))",
        "rmse": f"sqrt({mse})",
        "r2": f"1 - try_divide({mse}, {variance_or_null(actual)})",
        "mape_percent": f"avg(abs({error}) * {percentage_weight(actual)})",
        "actual_mean": f"avg({actual})",
        "predicted_mean": f"avg({predicted})",
    }
    return {name: metrics[name] for name in names}


def score_columns(predictions: DataFrame, columns: Sequence[str]) -> dict[str, Score]:
    """Compute error metrics for several prediction columns in a single pass."""
    structs = (
        f"struct({', '.join(error_metrics(*Score._fields, predicted=column).values())})"
        for column in columns
    )
    return dict(
        zip(
            columns,
            map(Score._make, predictions.selectExpr(*structs).first()),
            strict=True,
        )
    )


def score(predictions: DataFrame) -> Score:
    """Compute error metrics for ``predicted_rate``."""
    return score_columns(predictions, ["predicted_rate"])["predicted_rate"]


def build_leaderboard(
    spark: SparkSession, scores: Mapping[Any, Score], label: str = "model string"
) -> DataFrame:
    """Rank scores by ascending MAE, breaking ties by ascending label, and store the rank in ``place``."""
    ranked = sorted(scores, key=lambda name: (scores[name].mae or 0.0, name))
    schema = (
        f"{label}, holdout_rows bigint, mae double, rmse double, r2 double, place int"
    )
    return create_local_df(
        spark,
        [(name, *scores[name], rank) for rank, name in enumerate(ranked, 1)],
        schema,
    )


def compute_errors_by_group(predictions: DataFrame, *keys: str) -> DataFrame:
    """Compute the row count, MAE, RMSE, and mean actual and predicted rates for each group."""
    metrics = error_metrics("row_count", "mae", "rmse", "actual_mean", "predicted_mean")
    return predictions.groupBy(*keys).agg(*alias_exprs(**metrics))
