"""Split conformal prediction intervals, calibrated on the model's holdout residuals."""

import math

from pyspark.sql import DataFrame, SparkSession

from haulcast.functions.expressions import double, alias_exprs
from haulcast.models.linear import DEFAULT_ALPHA, fit_ridge, clamp_to_minimum_rate
from haulcast.models.screening import DEFAULT_SPLIT, TimeSplit, usable_loads
from haulcast.operators.quantiles import Quantile, summarise
from haulcast.plans.error_analysis import with_slices
from haulcast.plans.scoring import checked_prices, price_loads
from haulcast.runtime import materialize_with_metrics
from haulcast.sources.tables import read_table


def prediction_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    coverage_percent: int = 90,
    alpha: float = DEFAULT_ALPHA,
    split: TimeSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Compute a prediction interval for each new load at the requested coverage level.

    The model is fitted on the training period only, because calibration requires out-of-sample residuals.
    """
    history = read_table(spark, data_dir, "load_history")
    model = fit_ridge(split.training(history), alpha)
    margin = _calibrate_log_margin(
        model.price(split.holdout(history)), coverage_percent
    )
    return _with_prediction_intervals(
        checked_prices(
            price_loads(model, read_table(spark, data_dir, "loads_to_score"))
        ),
        margin,
    )


def interval_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    coverage_percent: int = 90,
    alpha: float = DEFAULT_ALPHA,
    split: TimeSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Report the empirical coverage of the prediction intervals for each slice.

    Intervals are calibrated on the first half of the holdout period and evaluated on the second.
    """
    history = read_table(spark, data_dir, "load_history")
    model = fit_ridge(split.training(history), alpha)
    midpoint = split.holdout_start + (split.holdout_end - split.holdout_start) // 2
    margin = _calibrate_log_margin(
        model.price(usable_loads(history, split.holdout_start, midpoint)),
        coverage_percent,
    )
    test_intervals = _with_prediction_intervals(
        model.price(usable_loads(history, midpoint, split.holdout_end)), margin
    )
    metric_exprs = alias_exprs(
        row_count="count(*)",
        covered_percent="100 * avg(int(posted_rate BETWEEN low_rate AND high_rate))",
        above_percent="100 * avg(int(posted_rate > high_rate))",
        mean_width="avg(high_rate - low_rate)",
    )
    return (
        with_slices(test_intervals)
        .groupBy("dimension", "slice_name")
        .agg(*metric_exprs)
    )


def _calibrate_log_margin(
    predictions: DataFrame, coverage_percent: int
) -> float | None:
    """Return the conformal quantile of the absolute log residuals, or None if there are no predictions."""
    # Cap the residual of an overflowed prediction at the largest value a finite prediction could produce.
    residual_expr = (
        "least(abs(log1p(posted_rate) - log1p(predicted_rate)), 709D) AS miss"
    )
    residuals, metrics = materialize_with_metrics(
        predictions.selectExpr(residual_expr), rows="count(*)"
    )
    count = metrics["rows"]
    if not count:
        return None
    rank = min(-(-coverage_percent * (count + 1) // 100), count)
    return (
        summarise(residuals, margin=Quantile("miss", (rank - 1) / max(count - 1, 1)))
        .first()
        .margin
    )


def _with_prediction_intervals(
    predictions: DataFrame, margin: float | None
) -> DataFrame:
    """Add ``low_rate`` and ``high_rate`` at +/- ``margin`` on the log scale; both are null if ``margin`` is None."""
    low_expr = high_expr = double(None)
    if margin is not None:
        low_expr = clamp_to_minimum_rate(
            f"predicted_rate + (1 + predicted_rate) * {double(math.expm1(-margin))}"
        )
        high_expr = (
            f"predicted_rate + (1 + predicted_rate) * {double(math.expm1(margin))}"
        )
    return predictions.selectExpr(
        "*", f"{low_expr} AS low_rate", f"{high_expr} AS high_rate"
    )
