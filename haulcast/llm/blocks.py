"""Partition rows across tasks by block ID."""

from pyspark.sql import DataFrame, GroupedData

from haulcast.runtime import shuffle_partitions

MAX_TASKS = 8192


def group_by_block(rows: DataFrame, block_col: str, num_blocks: int) -> GroupedData:
    """Group rows by a zero-based INT block ID, distributing ``num_blocks`` blocks evenly across partitions.

    Blocks have a fixed size, so a large corpus has millions, too many for one shuffle partition each. The partition
    count is capped at the larger of ``MAX_TASKS`` and the session's shuffle partitions; above that, a task processes
    multiple blocks sequentially.
    """
    num_partitions = min(
        num_blocks, max(MAX_TASKS, shuffle_partitions(rows.sparkSession))
    )
    return rows.repartitionById(num_partitions, block_col).groupBy(block_col)
