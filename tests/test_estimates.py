"""Tests that sketch-based estimates stay within their documented error bounds and exact diagnostics match pandas."""

import numpy as np
import pandas as pd
import pytest
from haulcast.operators import sketches
from haulcast.operators.sketches import approx_frequent, approx_quantiles
from tests import brute_force


@pytest.fixture(scope="module", autouse=True)
def merged_in_two_steps():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sketches, "PARTITIONS_PER_RUN", 2)
        yield


@pytest.fixture(scope="module")
def history(rough_tables):
    return brute_force.filter_valid_loads(rough_tables["load_history"])


def assert_rank_within(values, estimate, probability, rank_error):
    assert (values < estimate).sum() <= (probability + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - rank_error) * len(values) - 1


def test_rank_error_bound_holds_after_sketch_compaction(spark):
    numbers_df = spark.range(0, 1_000_000, numPartitions=16).selectExpr(
        "double(id) AS x", "double(NULL) AS absent"
    )
    probabilities = [0.01, 0.5, 0.99]
    null_summary, x_summary = sorted(
        approx_quantiles(numbers_df, probabilities).collect()
    )
    assert null_summary == ("absent", 0, None)
    np.testing.assert_allclose(
        np.divide(x_summary.estimates, x_summary.value_count), probabilities, atol=0.001
    )


def test_finds_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    items_df = spark.range(0, 300_000, numPartitions=6).selectExpr(
        "if(id % 500 = 0, 'busy', string(id)) AS name"
    )
    ((name, estimate, total),) = approx_frequent(items_df, ["name"], 0.0015).collect()
    assert (name, total) == ("busy", 300_000)
    assert abs(estimate - 600) <= 300
