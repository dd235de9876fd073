"""Per-fold model fitting, with passes over the data shared across all folds.

Folds are zero-indexed. The result is a single model whose parameters are arrays with one entry per fold; each
load is scored with the parameters for its ``fold``.
"""

from collections.abc import Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date
from typing import Any

import numpy as np
from pyspark.sql import DataFrame

from haulcast.functions.expressions import day, fitted
from haulcast.functions.geo import great_circle_miles
from haulcast.models.cleaning import compute_daily_market_means
from haulcast.models.features import (
    NUMERIC_INPUTS,
    MEDIAN_IMPUTED_COLUMNS,
    Preparation,
    select_preparation_inputs,
)
from haulcast.models.linear import (
    LOG_RATE,
    RateModel,
    TrainingSummary,
    clamp_to_minimum_rate,
    merge_moments,
    moments,
)
from haulcast.models.screening import RATE_PER_MILE
from haulcast.operators.joins import Lookup
from haulcast.operators.matrices import aggregate_matrices
from haulcast.operators.medians import compute_cumulative_medians
from haulcast.operators.quantiles import median, summarise, summarise_large_groups
from haulcast.runtime import break_codegen_stage, run_concurrently
from haulcast.sources.schemas import COORDINATE_COLUMNS

# Only loads matching this predicate need imputation, so only their features vary across folds.
_NEEDS_IMPUTATION = " OR ".join(
    [
        *(f"{name} IS NULL" for name in NUMERIC_INPUTS),
        f"{great_circle_miles(*COORDINATE_COLUMNS)} = 0",
    ]
)


def fit_ridge_by_fold(
    loads: DataFrame, cutoff_dates: Sequence[date], alpha: float
) -> RateModel:
    """Fit the equivalent of ``fit_ridge`` on the loads before each cutoff date, for scoring loads on later dates."""
    training = loads.filter(f"load_date < {day(max(cutoff_dates))}")
    cutoff_days = [(cutoff - date(1970, 1, 1)).days for cutoff in cutoff_dates]
    medians, daily_means = run_concurrently(
        training.sparkSession,
        lambda: compute_cumulative_medians(
            select_preparation_inputs(training),
            MEDIAN_IMPUTED_COLUMNS,
            "unix_date(load_date)",
            cutoff_days,
        ),
        lambda: compute_daily_market_means(training),
    )
    preparations = [Preparation.of(row, {}) for row in medians]
    stacked = _stack_parameters(preparations)
    stacked = replace(
        stacked, cleaner=replace(stacked.cleaner, daily_market_index=daily_means)
    )

    def compute_fold_moments(matrix: np.ndarray) -> tuple:
        fold_ids = matrix[:, 0]
        days = matrix[:, 1]
        values = matrix[:, 2:].T
        fold_masks = (
            (days < cutoff) & (np.isnan(fold_ids) | (fold_ids == fold))
            for fold, cutoff in enumerate(cutoff_days)
        )
        fold_matrices = (values.compress(mask, axis=1).T for mask in fold_masks)
        return tuple(moments(rows) if len(rows) else None for rows in fold_matrices)

    def merge_fold_moments(left: tuple, right: tuple) -> tuple:
        return tuple(
            merge_moments(a, b) if a and b else a or b
            for a, b in zip(left, right, strict=True)
        )

    flagged = training.selectExpr("*", f"{_NEEDS_IMPUTATION} AS has_gap")
    exploded = flagged.selectExpr(
        "*",
        f"explode(if(has_gap, sequence(0, {len(cutoff_dates) - 1}), array(0))) AS fold",
    )
    keys = (
        "double(if(has_gap, fold, NULL)) AS own_fold",
        "double(unix_date(load_date)) AS day_no",
    )
    fold_moments = aggregate_matrices(
        stacked.matrix(break_codegen_stage(exploded), *keys, LOG_RATE),
        compute_fold_moments,
        merge_fold_moments,
    )
    return _stack_parameters(
        [
            TrainingSummary.of(*pair).ridge(alpha)
            for pair in zip(preparations, fold_moments, strict=True)
        ]
    )


def with_equipment_baseline_by_fold(training: DataFrame, loads: DataFrame) -> DataFrame:
    """Add ``equipment_rate_per_mile``, a baseline price from the median rate per mile by fold and equipment."""
    rates = training.selectExpr("fold", "equipment", f"{RATE_PER_MILE} AS per_mile")
    median_agg = median("per_mile")
    overall, by_equipment = run_concurrently(
        training.sparkSession,
        lambda: sorted(
            summarise_large_groups(rates, ["fold"], per_mile=median_agg).collect()
        ),
        lambda: Lookup.of(
            summarise(
                rates.dropna(subset="equipment"),
                ["fold", "equipment"],
                _per_mile=median_agg,
            )
        ),
    )
    price_expr = clamp_to_minimum_rate(
        f"distance * coalesce(_per_mile, {fitted(np.array([row.per_mile for row in overall]))})"
    )
    joined = by_equipment.join(loads, ["fold", "equipment"])
    return joined.selectExpr(*loads.columns, f"{price_expr} AS equipment_rate_per_mile")


def _stack_parameters(parts: Sequence[Any]) -> Any:
    """Recursively combine identically structured ``parts`` into one object, stacking numeric leaves into arrays."""
    first = parts[0]
    if is_dataclass(first):
        return type(first)(
            *(
                _stack_parameters([getattr(part, field.name) for part in parts])
                for field in fields(first)
            )
        )
    if isinstance(first, dict):
        return {key: _stack_parameters([part[key] for part in parts]) for key in first}
    if isinstance(first, tuple):
        return tuple(map(_stack_parameters, zip(*parts, strict=True)))
    return first if isinstance(first, str) else np.array(parts)
