"""Run streaming jobs over the load feed with exactly-once semantics."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from haulcast.runtime import materialize

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_settings_lock = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger interval. With ``poll_seconds`` above 0 the job runs until it is stopped."""

    files_per_batch: int = 1000
    poll_seconds: int = 0


AVAILABLE_NOW = TriggerConfig()


def deduplicate_events(events_df: DataFrame) -> DataFrame:
    """Deduplicate events by ``event_id``; only the IDs are kept in the state store."""
    return events_df.dropDuplicates(["event_id"])


def run_stream(
    stream_df: DataFrame,
    base_dir: str,
    config: TriggerConfig,
    write_batch: Callable[[DataFrame, int], None],
) -> None:
    """Run the stream, passing each micro-batch of new or updated rows and its batch ID to ``write_batch``.

    On restart, Spark replays an interrupted batch with the same ID, which the tables use to make writes idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize so every partition's state is updated exactly once, even if the tables then skip the batch.
        write_batch(materialize(batch_df), batch_id)

    trigger = (
        {"processingTime": f"{config.poll_seconds} seconds"}
        if config.poll_seconds
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _state_store_defaults(stream_df.sparkSession):
        query = writer.option("checkpointLocation", f"{base_dir}/progress").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings, so a query can copy them at startup."""
    with _settings_lock:
        unset_keys = [
            key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
