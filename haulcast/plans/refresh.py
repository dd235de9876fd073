"""Refresh the load history and the model with new prices and corrections from the feed."""

from pyspark.sql import DataFrame, SparkSession

from haulcast.functions.expressions import alias_exprs
from haulcast.functions.values import is_finite
from haulcast.models.linear import DEFAULT_ALPHA
from haulcast.models.screening import with_finite_numbers
from haulcast.models.store import load_model
from haulcast.operators.joins import Lookup
from haulcast.operators.reshape import union_all
from haulcast.plans.scoring import checked_prices, price_loads
from haulcast.plans.training import train_into
from haulcast.runtime import resolve_output_dir, run_concurrently
from haulcast.sources.changelog import ChangeLogTable
from haulcast.sources.releases import latest_release, publishing
from haulcast.sources.schemas import LOAD_COLUMNS, LOAD_ATTRIBUTE_COLUMNS
from haulcast.sources.tables import read_table

# Sort order that determines the latest version of a record. History rows have a null changed_at and
# nulls sort first, so any feed event supersedes them.
_PRECEDENCE_COLUMNS = {
    "changed_at": "timestamp_ntz",
    "event_id": "bigint",
    "row_no": "bigint",
}
_VERSION_COLUMNS = LOAD_COLUMNS | _PRECEDENCE_COLUMNS | {"in_history": "boolean"}


def merge_feed_into_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's priced events into a history table with one current record per load.

    The first run bootstraps the table in ``output_dir`` from ``load_history``; later runs need only a new
    batch of ``load_feed``. The merge is idempotent, and batches may arrive out of order.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    loads_table = ChangeLogTable(
        spark, f"{base_dir}/loads", _VERSION_COLUMNS, keys=["load_id"]
    )
    quarantine_table = ChangeLogTable(
        spark, f"{base_dir}/quarantine", _VERSION_COLUMNS, keys=["event_id", "row_no"]
    )

    events = read_table(spark, data_dir, "load_feed").filter(is_finite("posted_rate"))
    if loads_table.exists():
        existing_records = Lookup.of(events.select("load_id").distinct()).join(
            loads_table.read(), ["load_id"], "semi"
        )
    else:
        existing_records = read_table(spark, data_dir, "load_history").selectExpr(
            "*", "true AS in_history"
        )
    versions = union_all(
        [existing_records, events.selectExpr("*", "false AS in_history")]
    ).select(*_VERSION_COLUMNS)

    # Write the quarantine table first: once the loads table exists, a rerun no longer reads the history.
    quarantine_table.apply(versions.filter("load_id IS NULL").distinct())
    loads_table.apply(
        _get_latest_records(with_finite_numbers(versions.filter("load_id IS NOT NULL")))
    )
    outcome_expr = "CASE WHEN event_id IS NULL THEN 'kept' WHEN in_history THEN 'updated' ELSE 'inserted' END AS outcome"
    return loads_table.read().selectExpr(
        "load_id", outcome_expr, "event_id", *LOAD_ATTRIBUTE_COLUMNS
    )


def _get_latest_records(versions: DataFrame) -> DataFrame:
    latest_record_expr = (
        f"max(struct({', '.join([*_PRECEDENCE_COLUMNS, *LOAD_ATTRIBUTE_COLUMNS])}))"
    )
    latest_per_load = versions.groupBy("load_id").agg(
        *alias_exprs(winner=latest_record_expr, in_history="any(in_history)")
    )
    return latest_per_load.select("load_id", "in_history", "winner.*")


def retrain_and_rescore(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    history_dir: str | None = None,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Retrain on the history merged with the feed, and return each open load's old and new predicted rates.

    ``output_dir`` is the model directory. The new model and its predictions are published atomically as the next
    version, so an interrupted run changes neither. If no model exists yet, the first version is trained on the
    history alone. ``history_dir`` stores the merged history and defaults to a subdirectory of the model directory.
    """
    model_dir = resolve_output_dir(spark, output_dir)
    loads = read_table(spark, data_dir, "loads_to_score")

    def predict_with_current_model() -> DataFrame:
        if latest_release(spark, model_dir) is None:
            return _publish_version(
                model_dir, read_table(spark, data_dir, "load_history"), loads, alpha
            )
        return checked_prices(price_loads(load_model(spark, model_dir), loads))

    old_predictions, merged_history = run_concurrently(
        spark,
        predict_with_current_model,
        lambda: merge_feed_into_history(
            spark, data_dir, output_dir=history_dir or f"{model_dir}/merged_history"
        ),
    )
    new_predictions = _publish_version(
        model_dir, merged_history, loads, alpha
    ).selectExpr("row_no", "predicted_rate AS new_rate")
    return old_predictions.selectExpr(
        "row_no", "load_id", "predicted_rate AS old_rate"
    ).join(new_predictions, "row_no")


def _publish_version(
    model_dir: str, history: DataFrame, loads: DataFrame, alpha: float
) -> DataFrame:
    with publishing(history.sparkSession, model_dir) as release:
        model, _ = train_into(release, history, alpha, strict=False)
        predictions = checked_prices(price_loads(model, loads))
        return release.write_table(
            "prices", predictions.selectExpr("*", f"{release.version} AS model_version")
        )
