"""Backtests that refit the ridge model on subsets of the history to assess the reliability of its holdout error."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from haulcast.functions.expressions import array, day, alias_exprs, records, text
from haulcast.functions.months import Month
from haulcast.models.cities import city_mentions
from haulcast.models.features import (
    EQUIPMENT_FEATURES,
    GEO_FEATURES,
    MODEL_FEATURES,
    MODEL_INPUTS,
    prepare_training_data,
)
from haulcast.models.folds import fit_ridge_by_fold, with_equipment_baseline_by_fold
from haulcast.models.linear import (
    DEFAULT_ALPHA,
    RateModel,
    fit_ridge,
    score_models,
    summarise_training,
)
from haulcast.models.scenarios import fit_shipment_defaults
from haulcast.models.screening import DEFAULT_SPLIT, TimeSplit, usable_loads
from haulcast.operators.joins import Lookup
from haulcast.operators.metrics import error_metrics, score
from haulcast.operators.ordering import with_row_numbers
from haulcast.runtime import (
    cached,
    break_codegen_stage,
    create_local_df,
    run_concurrently,
)
from haulcast.sources.schemas import COORDINATE_COLUMNS, ROUTE_KEYS
from haulcast.sources.tables import read_table

BACKTEST_MONTHS = tuple(Month(2025, month) for month in range(5, 11))

FEATURE_GROUPS = {
    "none": (),
    "calendar": tuple(name for name in MODEL_FEATURES if name.startswith("day_")),
    "weight": tuple(name for name in MODEL_FEATURES if "weight" in name),
    "geography": (*COORDINATE_COLUMNS, *GEO_FEATURES),
    "market": tuple(name for name in MODEL_FEATURES if "market" in name),
    "quote": ("quote_signal",),
    "equipment": EQUIPMENT_FEATURES,
}
# Model inputs that scenario requests do not provide.
_MASKED_INPUTS = {
    "none": (),
    "coordinates": COORDINATE_COLUMNS,
    "market_index": ("market_index",),
    "quote_signal": ("quote_signal",),
    "all": (*COORDINATE_COLUMNS, "market_index", "quote_signal"),
}


def rolling_origin_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    alpha: float = DEFAULT_ALPHA,
    months: tuple[Month, ...] = BACKTEST_MONTHS,
) -> DataFrame:
    """Evaluate the model and the equipment baseline on each month, refitting both on all earlier loads.

    All months share the same few passes, and features for loads with no missing values are computed only once.
    """
    loads = usable_loads(
        read_table(spark, data_dir, "load_history"),
        end=max(month.end for month in months),
    )
    train_filters = {month: f"load_date < {day(month.start)}" for month in months}
    test_filters = {
        month: f"load_date >= {day(month.start)} AND load_date < {day(month.end)}"
        for month in months
    }
    counts = loads.selectExpr(
        *(
            f"array(count_if({train_filters[month]}), count_if({test_filters[month]}))"
            for month in months
        )
    )
    fold_sizes = {
        month: sizes
        for month, sizes in zip(months, counts.first(), strict=True)
        if all(sizes)
    }
    schema = "test_month string, training_rows bigint, test_rows bigint, mae double, rmse double, r2 double"

    def assign_folds(df: DataFrame, filters: dict[Month, str]) -> DataFrame:
        folds = array(
            f"if({filters[month]}, {fold}, NULL)"
            for fold, month in enumerate(fold_sizes)
        )
        return df.selectExpr("*", f"explode({folds}) AS fold").filter(
            "fold IS NOT NULL"
        )

    results = []
    if fold_sizes:
        train_df = prepare_training_data(loads)
        model = fit_ridge_by_fold(
            train_df, [month.start for month in fold_sizes], alpha
        )
        model_predictions = break_codegen_stage(
            model.price(break_codegen_stage(assign_folds(loads, test_filters)))
        )
        predictions = with_equipment_baseline_by_fold(
            assign_folds(train_df, train_filters), model_predictions
        )
        baseline_mae = error_metrics("mae", predicted="equipment_rate_per_mile")["mae"]
        metrics = predictions.groupBy("fold").agg(
            *alias_exprs(
                **error_metrics("mae", "rmse", "r2"), baseline_mae=baseline_mae
            )
        )
        results = [
            (str(month), *fold_sizes[month], *row[1:])
            for month, row in zip(fold_sizes, sorted(metrics.collect()))
        ]
    return create_local_df(spark, results, f"{schema}, baseline_mae double")


def unseen_city_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    folds: int = 5,
    alpha: float = DEFAULT_ALPHA,
    split: TimeSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Estimate the error on unseen cities by holding out each fold of cities in turn."""
    loads, city_count = _with_city_folds(
        split.both(read_table(spark, data_dir, "load_history")), folds
    )
    fold_filters = [
        f"(pickup_fold <=> {fold} OR delivery_fold <=> {fold})" for fold in range(folds)
    ]
    train_filters = [
        f"split_name = 'training' AND NOT {in_fold}" for in_fold in fold_filters
    ]
    test_filters = [f"split_name = 'holdout' AND {in_fold}" for in_fold in fold_filters]
    schema = "fold int, city_count bigint, training_rows bigint, test_rows bigint, unseen_mae double, seen_mae double"
    with cached(loads):
        count_exprs = (
            f"array(count_if({train}), count_if({test}))"
            for train, test in zip(train_filters, test_filters, strict=True)
        )
        fold_sizes = {
            fold: sizes
            for fold, sizes in enumerate(loads.selectExpr(*count_exprs).first())
            if all(sizes)
        }
        if not fold_sizes:
            return create_local_df(spark, [], schema)
        conditions = [
            "split_name = 'training'",
            *(train_filters[fold] for fold in fold_sizes),
        ]
        full_model, *fold_models = run_concurrently(
            spark,
            *(
                partial(fit_ridge, loads.filter(condition), alpha)
                for condition in conditions
            ),
        )

        def evaluate_fold(fold: int, fold_model: RateModel) -> tuple:
            maes = (
                score(model.price(loads.filter(test_filters[fold]))).mae
                for model in (fold_model, full_model)
            )
            return fold, len(range(fold, city_count, folds)), *fold_sizes[fold], *maes

        results = run_concurrently(
            spark,
            *(
                partial(evaluate_fold, *args)
                for args in zip(fold_sizes, fold_models, strict=True)
            ),
        )
    return create_local_df(spark, results, schema)


def _with_city_folds(loads: DataFrame, num_folds: int) -> tuple[DataFrame, int]:
    """Return the model inputs with pickup and delivery folds, assigned round-robin by city name, and the city count."""
    cities, city_count = with_row_numbers(
        city_mentions(loads).select("city").distinct(), ["city"]
    )
    city_folds = Lookup.of(
        cities.selectExpr("city", f"int((position - 1) % {num_folds}) AS fold")
    )
    for key in ROUTE_KEYS:
        loads = city_folds.select(f"city AS {key}", f"fold AS {key}_fold").join(
            loads, [key]
        )
    return (
        loads.select(
            "split_name", "pickup_fold", "delivery_fold", "posted_rate", *MODEL_INPUTS
        ),
        city_count,
    )


def feature_group_ablation(
    spark: SparkSession,
    data_dir: str,
    *,
    alpha: float = DEFAULT_ALPHA,
    split: TimeSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Measure each feature group's importance by refitting without it. All fits share the same passes over the data."""
    history = read_table(spark, data_dir, "load_history")
    summary = summarise_training(split.training(history))
    feature_sets = {
        group: [name for name in MODEL_FEATURES if name not in dropped]
        for group, dropped in FEATURE_GROUPS.items()
    }
    scores = score_models(
        split.holdout(history),
        {group: summary.ridge(alpha, names) for group, names in feature_sets.items()},
    )
    return create_local_df(
        spark,
        [
            (group, len(feature_sets[group]), metrics.mae, metrics.rmse, metrics.r2)
            for group, metrics in scores.items()
        ],
        "dropped_group string, feature_count int, mae double, rmse double, r2 double",
    )


def scenario_fallback_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    alpha: float = DEFAULT_ALPHA,
    split: TimeSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Measure the accuracy lost to missing scenario inputs by replacing them with defaults in the holdout set."""
    history = read_table(spark, data_dir, "load_history")
    train_df = split.training(history)
    imputed_cols = _MASKED_INPUTS["all"]
    model, defaults = run_concurrently(
        spark,
        lambda: fit_ridge(train_df, alpha),
        lambda: fit_shipment_defaults(train_df),
    )
    rename_map = {name: f"true_{name}" for name in (*imputed_cols, "predicted_rate")}
    imputed_df = defaults.complete(
        model.price(split.holdout(history)).withColumnsRenamed(rename_map)
    )
    variants = records(
        {
            "hidden_input": text(label),
            **{
                name: name if name in masked_cols else rename_map[name]
                for name in imputed_cols
            },
        }
        for label, masked_cols in _MASKED_INPUTS.items()
    )
    predictions = model.price(
        imputed_df.selectExpr(*imputed_df.drop(*imputed_cols).columns, variants)
    )
    metric_exprs = error_metrics("holdout_rows", "mae", "rmse", "predicted_mean")
    agg_exprs = alias_exprs(
        **metric_exprs, mean_shift="avg(abs(predicted_rate - true_predicted_rate))"
    )
    labels = create_local_df(spark, zip(_MASKED_INPUTS), "hidden_input string")
    metrics = labels.join(
        predictions.groupBy("hidden_input").agg(*agg_exprs), "hidden_input", "left"
    )
    return metrics.fillna({"holdout_rows": 0})
