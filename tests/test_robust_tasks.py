"""Test that the Huber fit limits the rows cached per task, regardless of the input file layout."""

import pytest

from haulcast.models import robust
from haulcast.models.screening import DEFAULT_SPLIT
from haulcast.operators.matrices import as_blocks
from haulcast.sources.tables import read_table


def test_large_partition_is_split_into_bounded_partitions(
    spark, sample_dir, monkeypatch
):
    train_df = DEFAULT_SPLIT.training(
        read_table(spark, sample_dir, "load_history")
    ).coalesce(1)
    partition_sizes = []
    baseline, _ = robust.fit_huber(train_df)

    def as_blocks_spy(rows, convert):
        partition_sizes.extend(rows.rdd.glom().map(len).collect())
        return as_blocks(rows, convert)

    monkeypatch.setattr(robust, "as_blocks", as_blocks_spy)
    monkeypatch.setattr(robust, "TASK_ROWS", 200)
    model, convergence = robust.fit_huber(train_df)
    assert (
        max(partition_sizes) <= 200 < sum(partition_sizes) == train_df.count()
        and convergence.converged
    )
    assert [term.coefficient for term in model.terms] == pytest.approx(
        [t.coefficient for t in baseline.terms], abs=1e-6
    )
