"""Streaming monitors for data quality issues and routes missing from the training history."""

from pyspark.sql import DataFrame, SparkSession

from haulcast.functions.expressions import alias_exprs
from haulcast.functions.values import is_positive, real_day
from haulcast.models.cities import KnownCities
from haulcast.models.features import IS_KNOWN_EQUIPMENT
from haulcast.models.screening import with_finite_numbers
from haulcast.operators.joins import Lookup
from haulcast.operators.reshape import union_all
from haulcast.runtime import resolve_output_dir
from haulcast.sources.changelog import ChangeLogTable
from haulcast.sources.schemas import ROUTE_KEYS
from haulcast.sources.tables import read_table, read_feed_stream
from haulcast.streaming.feed import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_stream,
    deduplicate_events,
)

_EVENT_COUNT_CONDITIONS = {
    "event_count": "true",
    "late_events": "received_at > changed_at + INTERVAL 1 HOUR",
    "invalid_dates": f"{real_day('load_date')} IS NULL",
    "bad_distances": f"NOT {is_positive('distance')}",
    "missing_weights": "weight IS NULL",
    "negative_weights": "weight < 0",
    "missing_market_indexes": "market_index IS NULL",
    "unknown_equipment": f"NOT {IS_KNOWN_EQUIPMENT}",
}
_NEW_ROUTE_COLUMNS = {
    "pickup": "string",
    "delivery": "string",
    "new_pickup": "boolean",
    "new_delivery": "boolean",
    "event_count": "bigint",
    "first_event_id": "bigint",
}


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count message deliveries, distinct events, late events and each data quality issue by received date."""
    output_path = resolve_output_dir(spark, output_dir)
    metrics = ("deliveries", *_EVENT_COUNT_CONDITIONS)
    schema = {"received_date": "date", **dict.fromkeys(metrics, "bigint")}
    daily_quality = ChangeLogTable(
        spark, f"{output_path}/daily_quality", schema, keys=["received_date"]
    )

    feed = read_feed_stream(spark, data_dir, pace.files_per_batch).selectExpr(
        "*", "date(received_at) AS received_date"
    )
    deliveries = feed.selectExpr("received_date", "true AS deliveries")
    events = deduplicate_events(
        with_finite_numbers(feed).select(
            "event_id", "received_date", *alias_exprs(**_EVENT_COUNT_CONDITIONS)
        )
    )
    agg_exprs = alias_exprs(**{metric: f"count_if({metric})" for metric in metrics})
    run_stream(
        union_all([deliveries, events]).groupBy("received_date").agg(*agg_exprs),
        output_path,
        pace,
        daily_quality.apply,
    )
    return daily_quality.read()


def stream_new_routes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of feed routes missing from the load history, flagging new pickup and delivery cities."""
    output_path = resolve_output_dir(spark, output_dir)
    new_routes = ChangeLogTable(
        spark, f"{output_path}/new_routes", _NEW_ROUTE_COLUMNS, keys=ROUTE_KEYS
    )
    known_routes = Lookup.of(
        read_table(spark, data_dir, "load_history").select(*ROUTE_KEYS).distinct()
    )
    known_cities = KnownCities.of(known_routes.table)

    # Aggregate by route before joining, so that a high-volume route enters the joins as a single row.
    feed = read_feed_stream(spark, data_dir, pace.files_per_batch)
    events = feed.select("event_id", "changed_at", *ROUTE_KEYS).dropna(
        subset=list(ROUTE_KEYS)
    )
    agg_exprs = alias_exprs(
        event_count="count(*)",
        first_event_id="min(struct(changed_at, event_id)).event_id",
    )

    def process_batch(routes: DataFrame, batch_id: int) -> None:
        new_routes.apply(
            known_cities.flag_new(known_routes.join(routes, ROUTE_KEYS, "anti")),
            batch_id,
        )

    run_stream(
        deduplicate_events(events).groupBy(*ROUTE_KEYS).agg(*agg_exprs),
        output_path,
        pace,
        process_batch,
    )
    return new_routes.read()
