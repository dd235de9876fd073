"""Feature attribution and out-of-distribution detection for predicted prices."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from haulcast.functions.expressions import balanced_sum, double
from haulcast.models.features import GEO_FEATURES, MODEL_FEATURES, NUMERIC_INPUTS
from haulcast.models.linear import (
    DEFAULT_ALPHA,
    TrainingSummary,
    principal_directions,
    summarise_training,
)
from haulcast.models.screening import usable_loads
from haulcast.operators.matrices import as_matrix
from haulcast.operators.quantiles import Quantile, summarise
from haulcast.plans.scoring import checked_prices
from haulcast.plans.training import final_model
from haulcast.runtime import materialize, run_concurrently
from haulcast.sources.schemas import COORDINATE_COLUMNS, LOAD_TABLES
from haulcast.sources.tables import read_table, read_tables

# Feature groups for price attribution. Each feature is assigned to the first group whose predicate matches.
_FEATURE_GROUPS = {
    "equipment": lambda feature: feature.startswith("equipment_"),
    "market": lambda feature: "market" in feature,
    "weight": lambda feature: "weight" in feature,
    "calendar": lambda feature: feature.startswith("day_"),
    "quote": lambda feature: feature == "quote_signal",
    "geography": lambda feature: feature in (*COORDINATE_COLUMNS, *GEO_FEATURES),
    "distance": lambda feature: True,
}


def explain_prices(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Decompose each new load's predicted price into a base rate and one factor per feature group.

    ``(1 + base_rate) * product(factors) = 1 + predicted_rate``. Each factor is 1 for an average load.
    """
    model = final_model(spark, data_dir, model_dir)
    loads = usable_loads(read_table(spark, data_dir, "loads_to_score"))
    contributions = {group: [] for group in _FEATURE_GROUPS}
    for term in model.terms:
        group = next(
            group for group, matches in _FEATURE_GROUPS.items() if matches(term.feature)
        )
        contributions[group].append(
            f"{double(term.weight)} * ({term.feature} - {double(term.mean)})"
        )
    passthrough_cols = ("row_no", "load_id", "predicted_rate")
    factor_exprs = (
        f"exp({balanced_sum(terms)}) AS {group}_factor"
        for group, terms in contributions.items()
    )
    features = model.preparation.matrix(model.price(loads), *passthrough_cols)
    return checked_prices(
        features.selectExpr(
            *passthrough_cols,
            f"expm1({double(model.intercept)}) AS base_rate",
            *factor_exprs,
        )
    )


def flag_unfamiliar_loads(
    spark: SparkSession,
    data_dir: str,
    *,
    alpha: float = DEFAULT_ALPHA,
    familiar_share: float = 0.99,
) -> DataFrame:
    """Flag new loads that are out of distribution, so that their predicted prices can be reviewed.

    A load is flagged if its leverage exceeds the ``familiar_share`` quantile of training leverage, or if any
    numeric input is outside its training range.
    """
    training, loads = map(
        usable_loads, read_tables(spark, data_dir, LOAD_TABLES).values()
    )
    input_bounds = training.selectExpr(
        *(f"array(min({name}), max({name}))" for name in NUMERIC_INPUTS)
    )
    summary, ranges = run_concurrently(
        spark, lambda: summarise_training(training), input_bounds.first
    )
    training_leverage = materialize(_compute_leverage(summary, alpha, training))
    leverage_limit = (
        summarise(training_leverage, limit=Quantile("leverage", familiar_share))
        .first()
        .limit
    )
    out_of_range_count_expr = " + ".join(
        f"if({name} < {double(low)} OR {name} > {double(high)}, 1, 0)"
        for name, (low, high) in zip(NUMERIC_INPUTS, ranges, strict=True)
    )
    range_checked_loads = loads.selectExpr(
        "*", f"{out_of_range_count_expr} AS outside_inputs"
    )
    return _compute_leverage(
        summary, alpha, range_checked_loads, "row_no", "load_id", "outside_inputs"
    ).selectExpr(
        "row_no",
        "load_id",
        "leverage",
        f"{double(leverage_limit)} AS leverage_limit",
        "outside_inputs",
        "leverage > leverage_limit OR outside_inputs > 0 AS unfamiliar",
    )


def _compute_leverage(
    summary: TrainingSummary, alpha: float, loads: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return ``passthrough_cols`` and each load's ridge leverage.

    Leverage is 1/n + z'(Z'Z + alpha I)^-1 z, where z is the load's scaled features and Z the scaled training matrix.
    """
    eigenvalues, eigenvectors = principal_directions(summary.gram)
    null_space_projection = np.eye(len(MODEL_FEATURES)) - eigenvectors @ eigenvectors.T
    whitening = np.hstack(
        [
            eigenvectors / np.sqrt(eigenvalues + alpha),
            null_space_projection / np.sqrt(alpha),
        ]
    )
    whitening, means, min_leverage = (
        (whitening / summary.scales[:, None]).T.copy(),
        summary.means,
        1 / summary.rows,
    )

    def compute_batch_leverage(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = np.ascontiguousarray(
                as_matrix(batch.select(MODEL_FEATURES).columns) - means
            )
            # Unlike matmul, einsum gives identical results for identical rows regardless of their batch position.
            whitened = np.einsum("lf,df->ld", centred, whitening)
            leverages = min_leverage + np.square(whitened).sum(axis=1)
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_cols}
                | {"leverage": leverages}
            )

    schema = loads.selectExpr(*passthrough_cols, "double(NULL) AS leverage").schema
    return summary.preparation.matrix(loads, *passthrough_cols).mapInArrow(
        compute_batch_leverage, schema
    )
