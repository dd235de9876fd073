"""Test the physical plan properties that jobs need in order to scale to very large inputs."""

import re

import pytest
from haulcast.jobs import all_jobs
from haulcast.models.screening import DEFAULT_SPLIT
from haulcast.operators.joins import Lookup
from haulcast.sources.tables import read_table
from tests.support import as_if_huge


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_date_range_and_validation_filters_are_pushed_down(spark, sample_dir, plan_of):
    plan = plan_of(DEFAULT_SPLIT.holdout(read_table(spark, sample_dir, "load_history")))
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    for predicate in (
        "OrEqual(load_date,2025-09-01)",
        "LessThan(load_date,2025-11-01)",
        "GreaterThan(distance,0.0)",
    ):
        assert predicate in pushed_filters


def test_lookup_is_broadcast_only_within_size_threshold(spark, plan_of):
    lookup = Lookup.of(spark.range(50))
    df = spark.range(500)
    assert "BroadcastHashJoin" in plan_of(lookup.join(df, ["id"]))
    with as_if_huge(spark):
        assert "Broadcast" not in plan_of(lookup.join(df, ["id"]))


@pytest.mark.parametrize("job", ["nearest_known_city", "lane_target_encoding"])
def test_plan_has_no_cartesian_or_nested_loop_join(spark, sample_dir, plan_of, job):
    assert not re.search(
        "Cartesian|NestedLoop", plan_of(all_jobs()[job](spark, sample_dir))
    )


@pytest.fixture
def counted_history(spark, sample_dir):
    """Return the load history and a function that reports the number of full scans since it was last called."""
    history_df = read_table(spark, sample_dir, "load_history")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def get_and_reset_scan_count():
        row_count, rows_read.value = rows_read.value, 0
        return row_count / history_df.count()

    return (
        history_df.mapInArrow(count_rows, history_df.schema),
        get_and_reset_scan_count,
    )
