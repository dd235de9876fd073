"""Champion/challenger model promotion, evaluated on loads that neither model was trained on."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from haulcast.functions.expressions import alias_exprs
from haulcast.functions.values import is_finite
from haulcast.models.linear import DEFAULT_ALPHA, RateModel
from haulcast.models.screening import filter_valid_loads, quarantine, usable_loads
from haulcast.models.store import load_model, save_model
from haulcast.operators.metrics import Score, error_metrics
from haulcast.plans.ingestion import ingest_load_files
from haulcast.plans.refresh import merge_feed_into_history
from haulcast.plans.training import train_final_model, train_into
from haulcast.runtime import (
    create_local_df,
    materialize,
    resolve_output_dir,
    run_concurrently,
)
from haulcast.sources.releases import (
    Release,
    latest_release,
    publishing,
    require_release,
)
from haulcast.sources.schemas import LOAD_COLUMNS, LOAD_ATTRIBUTE_COLUMNS

_RESULT_SCHEMA = "model string, training_rows bigint, test_rows bigint, mae double, rmse double, r2 double, in_force boolean"


def promote_challenger_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    test_start: date = date(2025, 12, 1),
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Train a challenger on the history, raw files and feed, and promote it only if it beats the champion's test MAE.

    ``output_dir`` is the model directory; if it has no model yet, an initial champion is trained on the history
    alone. Both models are evaluated on loads dated ``test_start`` or later that are not in the history. Every
    challenger is saved to ``challengers`` with its records, and a promoted one is also published as the next model
    version. ``decisions`` records the metrics and the active version.
    """
    model_dir = resolve_output_dir(spark, output_dir)
    champion_release, records = run_concurrently(
        spark,
        lambda: _ensure_champion_release(spark, data_dir, model_dir, alpha),
        lambda: _merge_labeled_records(spark, data_dir, model_dir),
    )
    with publishing(spark, f"{model_dir}/challengers") as challenger_release:
        quarantine(challenger_release, records, "records", strict=False)
        valid_records = challenger_release.write_table(
            "records", filter_valid_loads(records)
        )
        challenger, metadata = train_into(
            challenger_release,
            filter_valid_loads(valid_records, end=test_start),
            alpha,
            strict=False,
        )
        models = {
            "current": load_model(spark, model_dir, champion_release.version),
            "challenger": challenger,
        }
        test = usable_loads(valid_records.filter("NOT in_history"), start=test_start)
        champion_score, challenger_score = scores = run_concurrently(
            spark, *(partial(_evaluate_model, model, test) for model in models.values())
        )
    training_sizes = (
        champion_release.read_json("metadata")["training_rows"],
        metadata["training_rows"],
    )
    promoted = (
        None not in (champion_score.mae, challenger_score.mae)
        and challenger_score.mae < champion_score.mae
    )
    with publishing(spark, f"{model_dir}/decisions") as decision_release:
        decision_release.write_json(
            "measures",
            {name: score._asdict() for name, score in zip(models, scores, strict=True)},
        )
        if promoted:
            with publishing(spark, model_dir) as champion_release:
                save_model(champion_release, challenger)
                champion_release.write_json(
                    "metadata", metadata | {"version": champion_release.version}
                )
        decision_release.announce(
            "in_force",
            {
                "version": champion_release.version,
                "challenger": challenger_release.version,
                "promoted": promoted,
            },
        )
    rows = zip(models, training_sizes, scores, (not promoted, promoted), strict=True)
    return create_local_df(
        spark,
        [(name, size, *score, is_active) for name, size, score, is_active in rows],
        _RESULT_SCHEMA,
    )


def _ensure_champion_release(
    spark: SparkSession, data_dir: str, model_dir: str, alpha: float
) -> Release:
    if latest_release(spark, model_dir) is None:
        train_final_model(spark, data_dir, output_dir=model_dir, alpha=alpha)
    return require_release(spark, model_dir, "model")


def _merge_labeled_records(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Return one record per load ID with its ``source``, preferring the merged history over the last raw file line."""
    merged_history, lines = run_concurrently(
        spark,
        lambda: merge_feed_into_history(
            spark, data_dir, output_dir=f"{model_dir}/merged_history"
        ),
        lambda: ingest_load_files(spark, data_dir, output_dir=f"{model_dir}/raw_files"),
    )
    file_records = lines.filter("load_id IS NOT NULL").withColumn(
        "load_date", lines.load_date.cast("string")
    )
    versions = merged_history.selectExpr(
        *LOAD_COLUMNS,
        "1 AS rank",
        "0L AS row_no",
        "nvl2(event_id, 'feed', 'history') AS source",
        "outcome",
    ).union(
        file_records.selectExpr(*LOAD_COLUMNS, "0", "row_no", "'file'", "'inserted'")
    )
    preferred_record_expr = f"max(struct(rank, row_no, source, outcome != 'inserted' AS in_history, {', '.join(LOAD_ATTRIBUTE_COLUMNS)}))"
    deduplicated = (
        versions.groupBy("load_id")
        .agg(*alias_exprs(winner=preferred_record_expr))
        .select("load_id", "winner.*")
    )
    return materialize(deduplicated.drop("rank", "row_no"))


def _evaluate_model(model: RateModel, test: DataFrame) -> Score:
    """Evaluate the model on ``test``. The error metrics are None if any prediction is not finite."""
    metric_exprs = error_metrics(*Score._fields).values()
    *metric_values, all_finite = (
        model.price(test)
        .selectExpr(*metric_exprs, f"every({is_finite('predicted_rate')})")
        .first()
    )
    return (
        Score(*metric_values)
        if all_finite
        else Score(metric_values[0], None, None, None)
    )
