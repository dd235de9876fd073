from collections import Counter

import pyarrow as pa
import pytest
from pyspark import TaskContext

from haulcast.llm import blocks


@pytest.mark.parametrize(
    ("max_tasks", "blocks_per_task"), [(100, [1] * 12), (6, [2] * 6), (1, [3] * 4)]
)
def test_blocks_are_partitioned_evenly_without_splitting(
    spark, monkeypatch, max_tasks, blocks_per_task
):
    def describe_block(block):
        return pa.table(
            {"task": [TaskContext.get().partitionId()], "size": [len(block)]}
        )

    monkeypatch.setattr(blocks, "MAX_TASKS", max_tasks)
    df = spark.range(120).selectExpr("int(id % 12) AS block")
    block_stats = (
        blocks.group_by_block(df, "block", 12)
        .applyInArrow(describe_block, "task bigint, size bigint")
        .collect()
    )
    assert [block.size for block in block_stats] == [10] * 12
    assert (
        list(Counter(block.task for block in block_stats).values()) == blocks_per_task
    )
