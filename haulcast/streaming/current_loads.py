"""Streaming tables based on each load's latest version by ``changed_at``, with ties broken by highest event ID."""

import math
import pickle
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from haulcast.functions.expressions import alias_exprs
from haulcast.functions.values import finite_or_null, real_day
from haulcast.models.screening import with_finite_numbers
from haulcast.runtime import resolve_output_dir, run_concurrently
from haulcast.sources.changelog import ChangeLogTable
from haulcast.sources.schemas import LOAD_ATTRIBUTE_COLUMNS, TABLE_SCHEMAS
from haulcast.sources.tables import read_feed_stream
from haulcast.streaming.feed import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_stream,
    deduplicate_events,
)

# Number of hash buckets for load state. Must not change while an existing checkpoint is in use.
STATE_BUCKETS = 16_384

_LATEST_COLUMNS = {
    "load_id": "string",
    "event_id": "bigint",
    "version_count": "bigint",
    **LOAD_ATTRIBUTE_COLUMNS,
}
_STATE_FIELDS = ("at", "event_id", "day", "market")
_DELTA_SCHEMA = "day double, market double, sign bigint"
_SUM_KEYS = {"load_date": "date", "exponent": "int"}
_SUM_COLUMNS = {
    "load_count": "bigint",
    "value_count": "bigint",
    "mantissa_sum": "decimal(38, 0)",
}
_DAILY_COLUMNS = {
    "load_date": "date",
    "load_count": "bigint",
    "value_count": "bigint",
    "market_index_mean": "double",
}


def stream_latest_loads(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each load's latest version into ``latest_loads``; events without a load ID go to ``quarantine``."""
    base_dir = resolve_output_dir(spark, output_dir)
    latest_table = ChangeLogTable(
        spark, f"{base_dir}/latest_loads", _LATEST_COLUMNS, keys=["load_id"]
    )
    quarantine_table = ChangeLogTable(
        spark, f"{base_dir}/quarantine", TABLE_SCHEMAS["load_feed"]
    )

    # Events with a null load_id are grouped by event_id, so each passes through the aggregation unchanged.
    version_struct = f"struct(changed_at, event_id, received_at, {', '.join(LOAD_ATTRIBUTE_COLUMNS)})"
    updates_df = (
        deduplicate_events(read_feed_stream(spark, data_dir, pace.files_per_batch))
        .groupBy(
            "load_id", *alias_exprs(lone_event="if(load_id IS NULL, event_id, NULL)")
        )
        .agg(*alias_exprs(current=f"max({version_struct})", version_count="count(*)"))
        .select("load_id", "version_count", "current.*")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: latest_table.apply(
                with_finite_numbers(batch_df.where("load_id IS NOT NULL")), batch_id
            ),
            lambda: quarantine_table.apply(batch_df.where("load_id IS NULL"), batch_id),
        )

    run_stream(updates_df, base_dir, pace, write_batch)
    return latest_table.read()


def stream_daily_market_index(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally maintain the daily mean market index as loads are added, updated or moved to another date.

    The state holds each load's current day and value. An update retracts the old value from its day's sums and adds
    the new one, so the work scales with batch size. Sums are stored as integers, one per binary exponent, so
    retractions are exact. Loads are hashed into buckets, since a Python call costs far more than updating one load.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    sums_table = ChangeLogTable(
        spark, f"{base_dir}/daily_sums", _SUM_KEYS | _SUM_COLUMNS, keys=list(_SUM_KEYS)
    )
    daily_table = ChangeLogTable(
        spark, f"{base_dir}/daily_market_index", _DAILY_COLUMNS, keys=["load_date"]
    )

    state_exprs = alias_exprs(
        at="timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01', changed_at)",
        event_id="event_id",
        day=f"coalesce(double(unix_date({real_day('load_date')})), double('nan'))",
        market=f"coalesce({finite_or_null('market_index')}, double('nan'))",
    )
    keys = alias_exprs(
        bucket=f"pmod(xxhash64(load_id), {STATE_BUCKETS})", load_id="load_id"
    )
    events = (
        read_feed_stream(spark, data_dir, pace.files_per_batch)
        .where("load_id IS NOT NULL")
        .select(*keys, *state_exprs)
    )
    # Deduplicate map-side before the shuffle to reduce skew from loads with many events.
    buckets = events.mapInPandas(
        lambda frames: map(_latest_event_per_load, frames), events.schema
    ).groupBy("bucket")
    deltas_df = buckets.applyInPandasWithState(
        _compute_deltas,
        _DELTA_SCHEMA,
        "versions binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sum_deltas_df = batch_df.selectExpr(
            "date_from_unix_date(int(day)) AS load_date",
            "int(greatest(floor(log2(abs(market))) - 54, -1074)) AS exponent",
            "sign AS load_count",
            "nvl2(market, sign, 0) AS value_count",
            "coalesce(sign * bigint(market / pow(2, exponent)), 0) AS mantissa_sum",
        )
        affected_days_df = sum_deltas_df.select("load_date").distinct()
        sum_exprs = {name: f"sum({name})" for name in _SUM_COLUMNS}
        combined_df = (
            sums_table.read()
            .join(affected_days_df, "load_date", "semi")
            .unionByName(sum_deltas_df)
        )
        sums_table.apply(
            combined_df.groupBy(*_SUM_KEYS).agg(*alias_exprs(**sum_exprs)), batch_id
        )
        daily_exprs = alias_exprs(
            **sum_exprs,
            market_index_mean="try_divide(sum(mantissa_sum * pow(2, exponent)), sum(value_count))",
        )
        daily_table.apply(
            sums_table.read()
            .join(affected_days_df, "load_date", "semi")
            .groupBy("load_date")
            .agg(*daily_exprs),
            batch_id,
        )

    run_stream(deltas_df, base_dir, pace, write_batch)
    return daily_table.read().where("load_count > 0")


def _latest_event_per_load(events: pd.DataFrame) -> pd.DataFrame:
    return events.sort_values(["at", "event_id"]).drop_duplicates(
        "load_id", keep="last"
    )


def _compute_deltas(
    _: tuple[int], frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a bucket's state and emit deltas: sign -1 retracts a load's old day and value, and +1 adds the new ones."""
    stored = pickle.loads(state.get[0]) if state.exists else {}
    updates = {}
    for frame in frames:
        for load_id, version in zip(
            frame["load_id"].tolist(),
            zip(*(frame[name].tolist() for name in _STATE_FIELDS)),
        ):
            current = updates.get(load_id) or stored.get(load_id)
            if current is None or version[:2] > current[:2]:
                updates[load_id] = version
    if updates:
        state.update((pickle.dumps(stored | updates),))
        deltas = [(version, 1) for version in updates.values()] + [
            (stored[key], -1) for key in updates if key in stored
        ]
        if rows := [
            (day, market, sign)
            for (_, _, day, market), sign in deltas
            if not math.isnan(day)
        ]:
            yield pd.DataFrame(rows, columns=["day", "market", "sign"])
