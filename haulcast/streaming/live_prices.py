"""Streaming jobs that score load offers and compare the predictions with actual rates."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from haulcast.functions.values import finite_or_null, is_positive
from haulcast.models.linear import RateModel
from haulcast.models.screening import filter_invalid_loads, usable_loads
from haulcast.operators.joins import Lookup
from haulcast.operators.pairing import (
    ERROR_SUMS,
    merge_error_sums,
    compute_pair_error_sums,
)
from haulcast.operators.reshape import union_all
from haulcast.plans.training import final_model
from haulcast.runtime import cached, materialize, resolve_output_dir, run_concurrently
from haulcast.sources.changelog import ChangeLogTable
from haulcast.sources.schemas import TABLE_SCHEMAS
from haulcast.sources.tables import read_feed_stream
from haulcast.streaming.feed import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_stream,
    deduplicate_events,
)

_IS_OFFER = f"{finite_or_null('posted_rate')} IS NULL"
_PRICE_COLUMNS = {"event_id": "bigint", "load_id": "string", "predicted_rate": "double"}
_BAD_EVENT_COLUMNS = TABLE_SCHEMAS["load_feed"] | dict.fromkeys(
    ("bad_date", "bad_distance", "bad_price"), "boolean"
)
# The error sums are cumulative, so only accept rates whose squares can be summed without overflow.
_MAX_MONITORED_RATE = 1e140
_RATE_LOG_COLUMNS = {
    "batch": "bigint",
    "load_id": "string",
    "at": "bigint",
    "rate": "double",
    "offer_date": "date",
}
_DAILY_ERROR_COLUMNS = {
    "offer_date": "date",
    **dict.fromkeys(ERROR_SUMS, "double"),
    "pair_count": "bigint",
}


def stream_score_loads(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Score each offer (an event with no rate) once, quarantining those with an invalid date, distance or price."""
    output_path = resolve_output_dir(spark, output_dir)
    model = final_model(spark, data_dir, model_dir, keep_in=f"{output_path}/model")
    prices = ChangeLogTable(spark, f"{output_path}/prices", _PRICE_COLUMNS)
    quarantine = ChangeLogTable(spark, f"{output_path}/quarantine", _BAD_EVENT_COLUMNS)

    def process_batch(offers: DataFrame, batch_id: int) -> None:
        scored = materialize(model.price(usable_loads(offers)))
        is_valid_price = is_positive("predicted_rate")
        rejected = union_all(
            [
                filter_invalid_loads(offers),
                _with_bad_price(scored.filter(f"NOT {is_valid_price}")),
            ]
        )
        run_concurrently(
            spark,
            lambda: prices.apply(scored.filter(is_valid_price), batch_id),
            lambda: quarantine.apply(
                rejected.fillna(False).withColumn("posted_rate", lit(None)), batch_id
            ),
        )

    feed = read_feed_stream(spark, data_dir, pace.files_per_batch)
    run_stream(
        deduplicate_events(feed.filter(_IS_OFFER).drop("posted_rate")),
        output_path,
        pace,
        process_batch,
    )
    return prices.read()


def stream_error_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    window_hours: int = 168,
) -> DataFrame:
    """Track daily prediction error over all (offer, actual rate) pairs for the same load within the window.

    Offers and actual rates are stored in a log. Each micro-batch adds the pairs that include at least one of
    its events, and reads only the log entries within the window of those events. Events whose predicted or
    actual rate would overflow the error sums are written to ``quarantine``.
    """
    output_path = resolve_output_dir(spark, output_dir)
    model = final_model(spark, data_dir, model_dir, keep_in=f"{output_path}/model")
    window_micros = timedelta(hours=window_hours) // timedelta(microseconds=1)
    rate_log = ChangeLogTable(
        spark, f"{output_path}/rate_log", _RATE_LOG_COLUMNS, sorted_by=["at"]
    )
    daily_errors = ChangeLogTable(
        spark, f"{output_path}/daily_errors", _DAILY_ERROR_COLUMNS, keys=["offer_date"]
    )
    quarantine = ChangeLogTable(spark, f"{output_path}/quarantine", _BAD_EVENT_COLUMNS)

    def aggregate_errors(
        offer_source: DataFrame, actual_source: DataFrame
    ) -> DataFrame:
        offers = offer_source.filter("offer_date IS NOT NULL")
        actuals = actual_source.filter("offer_date IS NULL")
        return compute_pair_error_sums(offers, actuals, window_micros, "offer_date")

    def process_batch(events: DataFrame, batch_id: int) -> None:
        rated = materialize(_with_rates(events, model))
        in_range = col("rate") <= _MAX_MONITORED_RATE
        quarantine.apply(_with_bad_price(rated.filter(~in_range)), batch_id)
        rate_log.apply(
            rated.filter(in_range).withColumn("batch", lit(batch_id)), batch_id
        )
        log_df = rate_log.read()
        batch_df = log_df.filter(f"batch = {batch_id}")
        with cached(
            _filter_join_candidates(
                log_df.filter(f"batch < {batch_id}"), batch_df, window_micros
            )
        ) as prior_df:
            error_sums = [
                daily_errors.read(),
                aggregate_errors(batch_df, prior_df.unionByName(batch_df)),
            ]
            if not prior_df.isEmpty():
                error_sums.append(aggregate_errors(prior_df, batch_df))
            daily_errors.apply(
                merge_error_sums(union_all(error_sums), "offer_date"), batch_id
            )

    is_relevant = (
        f"load_id IS NOT NULL AND ({_IS_OFFER} OR {is_positive('posted_rate')})"
    )
    run_stream(
        deduplicate_events(
            read_feed_stream(spark, data_dir, pace.files_per_batch).filter(is_relevant)
        ),
        output_path,
        pace,
        process_batch,
    )
    return daily_errors.read().selectExpr(
        "offer_date",
        "pair_count",
        "absolute_sum / pair_count AS mae",
        "sqrt(squared_sum / pair_count) AS rmse",
        "percentage_sum / pair_count AS mape_percent",
    )


def _with_rates(events: DataFrame, model: RateModel) -> DataFrame:
    """Add ``rate`` (predicted for offers, else actual), ``offer_date`` (offers only) and ``at`` (in microseconds)."""
    offers = model.price(usable_loads(events.filter(_IS_OFFER).drop("posted_rate")))
    offer_columns = {
        "load_date": "string(load_date)",
        "rate": "predicted_rate",
        "offer_date": "date(changed_at)",
    }
    actuals = events.filter(is_positive("posted_rate")).selectExpr(
        "*", "posted_rate AS rate"
    )
    rated = union_all(
        [
            offers.withColumns(
                {name: F.expr(expr) for name, expr in offer_columns.items()}
            ),
            actuals,
        ]
    )
    return rated.selectExpr(
        "*", "timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01', changed_at) AS at"
    )


def _with_bad_price(events: DataFrame) -> DataFrame:
    flagged = events.selectExpr(
        "*", "false AS bad_date", "false AS bad_distance", "true AS bad_price"
    )
    return flagged.withColumn("load_date", col("load_date").cast("string"))


def _filter_join_candidates(
    log_df: DataFrame, batch_df: DataFrame, window_micros: int
) -> DataFrame:
    min_ts, max_ts = batch_df.agg(F.min("at"), F.max("at")).first()
    if min_ts is None:
        return log_df.limit(0)
    candidates = log_df.filter(
        f"at BETWEEN {min_ts - window_micros} AND {max_ts + window_micros}"
    )
    return Lookup.of(batch_df.select("load_id").distinct()).join(
        candidates, ["load_id"], "semi"
    )
