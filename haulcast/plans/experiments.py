"""Train candidate models on the training period and evaluate them on the holdout period."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from haulcast.models.baselines import BASELINE_NAMES, fit_baselines
from haulcast.models.binning import BinnedLoads, bin_loads
from haulcast.models.boosting import Boosting
from haulcast.models.forest import Forest
from haulcast.models.linear import (
    DEFAULT_ALPHA,
    fit_ridge,
    score_models,
    summarise_training,
)
from haulcast.models.robust import fit_huber
from haulcast.models.screening import DEFAULT_SPLIT, TimeSplit, quarantine
from haulcast.models.store import save_model
from haulcast.operators.metrics import Score, build_leaderboard, score, score_columns
from haulcast.plans.preparation import split_sizes
from haulcast.runtime import create_local_df, run_concurrently
from haulcast.sources.releases import DraftRelease, publishing
from haulcast.sources.tables import read_table

TreeModel = Forest | Boosting

RIDGE_ALPHA_GRID = (0.01, 0.1, 1.0, 3.0, 10.0, 30.0, 100.0, 300.0, 1000.0)

# Ensemble sizes for the initial comparison and for the larger follow-up experiments.
DEFAULT_TREE_MODELS = {
    "random_forest": Forest(trees=250, max_depth=18, min_leaf_rows=3),
    "extra_trees": Forest(trees=250, max_depth=20, min_leaf_rows=3, random_cuts=True),
    "gradient_boosting": Boosting(rounds=300),
}
LARGE_TREE_MODELS = {
    "random_forest": Forest(trees=350, max_depth=20, min_leaf_rows=3),
    "extra_trees": Forest(trees=350, max_depth=24, min_leaf_rows=2, random_cuts=True),
    "gradient_boosting": Boosting(rounds=400),
}

_ACTUAL_RATE_EXPR = "posted_rate AS actual_rate"


def baseline_predictions(
    spark: SparkSession, data_dir: str, *, split: TimeSplit = DEFAULT_SPLIT
) -> DataFrame:
    """Predict holdout rates with the three median baselines."""
    history = read_table(spark, data_dir, "load_history")
    return _baseline_predictions(history, split).selectExpr(
        "row_no", _ACTUAL_RATE_EXPR, *BASELINE_NAMES
    )


def baseline_leaderboard(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    split: TimeSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Rank the three median baselines by holdout error, as a benchmark for other models."""
    scores = _baseline_scores(read_table(spark, data_dir, "load_history"), split)
    with publishing(spark, output_dir) as release:
        return _publish_ranking(release, build_leaderboard(spark, scores))


def ridge_coefficients(
    spark: SparkSession,
    data_dir: str,
    *,
    alpha: float = DEFAULT_ALPHA,
    split: TimeSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Fit ridge regression on log price and return the intercept and each scaled feature's coefficient."""
    model = fit_ridge(
        split.training(read_table(spark, data_dir, "load_history")), alpha
    )
    coefficients = [
        (term.feature, position, term.coefficient)
        for position, term in enumerate(model.terms, 1)
    ]
    schema = "term string, model_position int, coefficient double"
    return create_local_df(
        spark, [("intercept", 0, model.intercept), *coefficients], schema
    )


def ridge_holdout_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    alpha: float = DEFAULT_ALPHA,
    split: TimeSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Predict holdout rates with the ridge model."""
    predictions = predict_holdout(
        read_table(spark, data_dir, "load_history"), alpha, split
    )
    return predictions.selectExpr(
        "row_no", "load_id", _ACTUAL_RATE_EXPR, "predicted_rate"
    )


def predict_holdout(history: DataFrame, alpha: float, split: TimeSplit) -> DataFrame:
    """Fit a ridge model on the training loads and return the holdout loads with ``predicted_rate``."""
    return fit_ridge(split.training(history), alpha).price(split.holdout(history))


def tune_ridge_alpha(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    strict: bool = False,
    alphas: tuple[float, ...] = RIDGE_ALPHA_GRID,
    split: TimeSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Grid-search the ridge penalty by holdout error. All candidates share the same scans of the data."""
    history = read_table(spark, data_dir, "load_history")
    with publishing(spark, output_dir) as release:
        quarantine(release, history, "load_history", strict)
        summary = summarise_training(split.training(history))
        scores = score_models(
            split.holdout(history),
            {float(alpha): summary.ridge(alpha) for alpha in alphas},
        )
        return _publish_ranking(
            release, build_leaderboard(spark, scores, "alpha double")
        )


def robust_rate_regression(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    threshold: float = 0.1,
    split: TimeSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Predict holdout rates with Huber regression on log price, which limits the influence of outliers."""
    history = read_table(spark, data_dir, "load_history")
    model, convergence = fit_huber(split.training(history), threshold)
    with publishing(spark, output_dir) as release:
        save_model(release, model)
        release.announce("convergence", convergence._asdict())
    return model.price(split.holdout(history)).selectExpr(
        "row_no", _ACTUAL_RATE_EXPR, "predicted_rate"
    )


def random_forest_holdout(
    spark: SparkSession,
    data_dir: str,
    *,
    forest: Forest = DEFAULT_TREE_MODELS["random_forest"],
    split: TimeSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Predict holdout rates with a random forest."""
    return _predict_tree_holdout(spark, data_dir, forest, split)


def extra_trees_holdout(
    spark: SparkSession,
    data_dir: str,
    *,
    forest: Forest = DEFAULT_TREE_MODELS["extra_trees"],
    split: TimeSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Predict holdout rates with extremely randomised trees."""
    return _predict_tree_holdout(spark, data_dir, forest, split)


def gradient_boosting_holdout(
    spark: SparkSession,
    data_dir: str,
    *,
    boosting: Boosting = DEFAULT_TREE_MODELS["gradient_boosting"],
    split: TimeSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Predict holdout rates with gradient-boosted trees."""
    return _predict_tree_holdout(spark, data_dir, boosting, split)


def boosting_early_stopping(
    spark: SparkSession,
    data_dir: str,
    *,
    boosting: Boosting = DEFAULT_TREE_MODELS["gradient_boosting"],
    split: TimeSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Return training and validation errors per boosting round, and flag the best round for early stopping.

    Round 0 predicts the mean. The validation set is a fixed fraction of the training data, never the holdout.
    """
    training = split.training(read_table(spark, data_dir, "load_history"))
    model = boosting.fit(bin_loads(training, training.limit(0)))
    return create_local_df(
        spark,
        [(*errors, errors.round_no == model.best_round) for errors in model.curve],
        "round_no int, training_rmse double, validation_rmse double, validation_mae double, is_best boolean",
    )


def compare_models(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    strict: bool = False,
    alpha: float = 10.0,
    ensembles: Mapping[str, TreeModel] = DEFAULT_TREE_MODELS,
    split: TimeSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Rank ridge regression and the three tree ensembles by holdout error."""
    history = read_table(spark, data_dir, "load_history")

    def score_ridge() -> dict[str, Score]:
        return {"ridge": score(predict_holdout(history, alpha, split))}

    return _compare_models(history, output_dir, strict, split, ensembles, score_ridge)


def run_model_experiments(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    strict: bool = False,
    ensembles: Mapping[str, TreeModel] = LARGE_TREE_MODELS,
    split: TimeSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Rank the three median baselines and three larger tree ensembles by holdout error."""
    history = read_table(spark, data_dir, "load_history")
    return _compare_models(
        history,
        output_dir,
        strict,
        split,
        ensembles,
        lambda: _baseline_scores(history, split),
    )


def _compare_models(
    history: DataFrame,
    output_dir: str | None,
    strict: bool,
    split: TimeSplit,
    ensembles: Mapping[str, TreeModel],
    score_baselines: Callable[[], dict[str, Score]],
) -> DataFrame:
    """Evaluate the ensembles concurrently on the same binned loads and rank them against the baseline models."""
    spark = history.sparkSession
    training = split.training(history)
    holdout = split.holdout(history)
    with publishing(spark, output_dir) as release:
        quarantine(release, history, "load_history", strict)
        release.meanwhile(release.write_report, "splits", split_sizes(history, split))
        baseline_future = release.meanwhile(score_baselines)
        binned = bin_loads(training, holdout)

        def score_ensemble(name: str) -> tuple[str, Score]:
            return name, score(_tree_predictions(ensembles[name], binned, holdout))

        scores = dict(
            run_concurrently(
                spark, *(partial(score_ensemble, name) for name in ensembles)
            )
        )
        return _publish_ranking(
            release, build_leaderboard(spark, scores | baseline_future.result())
        )


def _publish_ranking(release: DraftRelease, ranking: DataFrame) -> DataFrame:
    release.announce("best", ranking.first().asDict())
    return release.write_report("ranking", ranking)


def _baseline_predictions(history: DataFrame, split: TimeSplit) -> DataFrame:
    return fit_baselines(split.training(history)).price(split.holdout(history))


def _baseline_scores(history: DataFrame, split: TimeSplit) -> dict[str, Score]:
    return score_columns(_baseline_predictions(history, split), BASELINE_NAMES)


def _predict_tree_holdout(
    spark: SparkSession, data_dir: str, model: TreeModel, split: TimeSplit
) -> DataFrame:
    history = read_table(spark, data_dir, "load_history")
    holdout = split.holdout(history)
    predictions = _tree_predictions(
        model, bin_loads(split.training(history), holdout), holdout
    )
    return predictions.selectExpr("row_no", _ACTUAL_RATE_EXPR, "predicted_rate")


def _tree_predictions(
    model: TreeModel, binned: BinnedLoads, holdout: DataFrame
) -> DataFrame:
    """Predict holdout rates, joining the actual rates only afterwards to prevent target leakage."""
    return model.price(binned).join(holdout.select("row_no", "posted_rate"), "row_no")
