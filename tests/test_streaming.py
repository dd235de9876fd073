"""Test that streaming jobs produce the same tables regardless of arrival order, batch size and failures."""

import math

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from haulcast.errors import InputError
from haulcast.jobs import all_jobs
from haulcast.sources import changelog
from haulcast.sources.changelog import ChangeLogTable
from haulcast.streaming import current_loads
from haulcast.streaming.current_loads import stream_daily_market_index
from haulcast.streaming.feed import TriggerConfig
from haulcast.streaming.live_prices import stream_error_monitor, stream_score_loads
from tests import brute_force, made_up
from tests.support import assert_same_rows, run_reference_sql

JOBS_WITH_REFERENCE_SQL = (
    "stream_daily_market_index",
    "stream_quality_monitor",
    "stream_new_routes",
)


@pytest.fixture
def run_with_mishaps(spark, rough_tables, tmp_path, monkeypatch):
    """Run a job over the feed in three batches, newest first, failing the second right after its first write."""
    deliveries = sorted(
        rough_tables["load_feed"], key=lambda event: event["changed_at"], reverse=True
    )
    events = list({event["event_id"]: event for event in deliveries}.values())
    duplicates = [
        current
        for previous, current in zip(deliveries, deliveries[1:])
        if previous is current
    ]
    data_dir = made_up.write_tables(
        tmp_path / "in", load_history=rough_tables["load_history"]
    )
    monkeypatch.setattr(changelog, "PARTS_PER_MERGE", 2)
    original_apply = ChangeLogTable.apply

    def apply_and_fail(table, rows, batch):
        original_apply(table, rows, batch)
        raise OSError("a failure made up for the test")

    def run(job, **options):
        def run_stream():
            return all_jobs()[job](
                spark,
                data_dir,
                output_dir=str(tmp_path / "out"),
                pace=TriggerConfig(1),
                **options,
            )

        made_up.write_part(data_dir, "load_feed", events[:100], "first")
        run_stream()
        made_up.write_part(data_dir, "load_feed", events[100::2], "second")
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made up"
        ):
            patch.setattr(ChangeLogTable, "apply", apply_and_fail)
            run_stream()
        made_up.write_part(data_dir, "load_feed", events[101::2] + duplicates, "third")
        return run_stream()

    return run


@pytest.fixture(scope="module")
def events(rough_tables):
    return brute_force.to_pandas(rough_tables["load_feed"]).drop_duplicates("event_id")


@pytest.fixture(scope="module")
def offers(rough_tables, events):
    model = brute_force.Ridge(
        brute_force.filter_valid_loads(rough_tables["load_history"])
    )
    return model.price(
        brute_force.filter_valid_loads(
            events[events.posted_rate.isna()].copy(), priced=False
        )
    )


def make_event(event_id, **overrides):
    timestamp = pd.Timestamp("2025-11-01")
    return made_up.load(
        event_id=event_id, changed_at=timestamp, received_at=timestamp, **overrides
    )


def quarantined_events(spark, tmp_path):
    table = ChangeLogTable(
        spark, str(tmp_path / "out" / "quarantine"), {"event_id": "bigint"}
    )
    return sorted(row.event_id for row in table.read().collect())


@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
def test_tables_match_sql_after_failure_recovery(job, run_with_mishaps, rough_dir):
    assert_same_rows(run_with_mishaps(job), run_reference_sql(job, rough_dir))


def test_each_event_is_upserted_or_quarantined_once(
    spark, run_with_mishaps, rough_dir, events, tmp_path
):
    assert_same_rows(
        run_with_mishaps("stream_latest_loads"),
        run_reference_sql("stream_latest_loads", rough_dir),
    )
    assert quarantined_events(spark, tmp_path) == sorted(
        events.event_id[events.load_id.isna()]
    )


@pytest.fixture
def daily_means_after(spark, tmp_path):
    def process_events(*events):
        made_up.write_part(
            tmp_path, "load_feed", events, f"event-{events[0]['event_id']}"
        )
        daily_df = stream_daily_market_index(
            spark, str(tmp_path), output_dir=str(tmp_path / "out")
        )
        return {str(row.load_date): row.market_index_mean for row in daily_df.collect()}

    return process_events


def test_daily_row_is_deleted_when_its_only_load_changes_date(daily_means_after):
    assert daily_means_after(make_event(1, load_date="2025-11-05")) == {
        "2025-11-05": 1.0
    }
    assert daily_means_after(
        make_event(2, load_date="0025-11-06", market_index=None)
    ) == {"0025-11-06": None}
    assert daily_means_after(make_event(3, load_date="TBD")) == {}


def test_update_retracts_extreme_value_without_precision_loss(daily_means_after):
    other_events = (
        make_event(n, load_id=str(n), market_index=value)
        for n, value in ((2, 0.1), (3, 5e-324))
    )
    assert daily_means_after(make_event(1, market_index=-1.5e308), *other_events) == {
        "2025-03-03": -5e307
    }
    assert daily_means_after(make_event(4, market_index=0.0)) == {"2025-03-03": 0.1 / 3}


def test_loads_in_same_state_bucket_are_versioned_independently(
    spark, daily_means_after, tmp_path, monkeypatch
):
    monkeypatch.setattr(current_loads, "STATE_BUCKETS", 2)
    assert daily_means_after(
        *(make_event(10 + n, load_id=str(n)) for n in range(20))
    ) == {"2025-03-03": 1.0}
    updated = make_event(40, load_id="3", market_index=21.0)
    stale = make_event(1, load_id="4", market_index=99.0)
    assert daily_means_after(updated, stale) == {"2025-03-03": 2.0}
    assert (
        spark.read.format("statestore").load(str(tmp_path / "out" / "progress")).count()
        == 2
    )


def test_scoring_fails_without_saved_model(spark, rough_dir, tmp_path):
    with pytest.raises(InputError, match="no saved model"):
        stream_score_loads(spark, rough_dir, model_dir=str(tmp_path))


def test_feed_allows_empty_input_but_rejects_missing_columns(spark, tmp_path):
    (tmp_path / "load_feed.parquet").mkdir()
    assert stream_daily_market_index(spark, str(tmp_path)).isEmpty()
    pd.DataFrame([made_up.load(event_id=1)]).drop(columns="weight").to_parquet(
        tmp_path / "load_feed.parquet" / "part"
    )
    with pytest.raises(
        InputError,
        match="load_feed lacks required columns: changed_at, received_at, weight",
    ):
        stream_daily_market_index(spark, str(tmp_path))
