"""Aggregations over numeric columns that are cheapest to compute as matrix operations within each task.

Each task returns a fixed-size summary. Summaries are merged by tree reduction, so neither a task nor the driver
receives more than ``FAN_IN`` of them.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame

Summary = tuple[np.ndarray | float, ...]
MergeFn = Callable[[Summary, Summary], Summary]
ConvertFn = Callable[[Iterator[pa.RecordBatch]], Iterable[Any]]

FAN_IN = 64


def as_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Convert Arrow DOUBLE columns to a rows-by-columns matrix, with nulls as NaN."""
    return np.stack([column.to_numpy(zero_copy_only=False) for column in columns]).T


def rebatch_to_tables(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    """Combine small Arrow batches into tables of about ``rows`` rows."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if any(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def add_summaries(left: Summary, right: Summary) -> Summary:
    """Merge two summaries by element-wise addition."""
    return tuple(a + b for a, b in zip(left, right, strict=True))


def aggregate_matrices(
    numeric_df: DataFrame,
    summarise: Callable[[np.ndarray], Summary],
    merge: MergeFn = add_summaries,
) -> Summary | None:
    """Summarise each Arrow batch of DOUBLE columns as a matrix and merge the results. Return None for empty input."""
    return aggregate_batches(
        numeric_df, lambda batch: summarise(as_matrix(batch.columns)), merge
    )


def aggregate_batches(
    rows: DataFrame,
    summarise: Callable[[pa.RecordBatch], Summary],
    merge: MergeFn = add_summaries,
) -> Summary | None:
    """Summarise each Arrow batch of any DataFrame and merge the results. Return None for empty input."""

    def reduce_summaries(summaries: Iterator[Summary]) -> list[Summary]:
        first = next(summaries, None)
        return [] if first is None else [reduce(merge, summaries, first)]

    def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[Summary]:
        return (
            pickle.loads(item)
            for batch in batches
            for item in batch["item"].to_pylist()
        )

    partials_df = _serialize_partitions(
        rows, lambda batches: reduce_summaries(map(summarise, batches))
    )
    num_partitions = partials_df.rdd.getNumPartitions()
    while num_partitions > FAN_IN:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        partials_df = _serialize_partitions(
            partials_df.repartition(num_partitions),
            lambda batches: reduce_summaries(deserialize(batches)),
        )
    return next(
        iter(reduce_summaries(pickle.loads(row.item) for row in partials_df.collect())),
        None,
    )


def as_blocks(rows: DataFrame, convert: ConvertFn) -> RDD:
    """Convert each partition's Arrow batches to blocks of NumPy arrays that an iterative fit can cache.

    A pass over a cached RDD skips query planning and conversion, which would cost more than the computation itself.
    """
    return _serialize_partitions(rows, convert).rdd.map(
        lambda row: pickle.loads(row.item)
    )


def sum_over_blocks(blocks: RDD, summarise: Callable[[Any], Summary]) -> Summary:
    """Summarise each block and sum the results in a single pass."""
    depth = math.ceil(math.log(max(blocks.getNumPartitions(), 2), FAN_IN))
    return blocks.map(summarise).treeReduce(add_summaries, depth)


def _serialize_partitions(rows: DataFrame, convert: ConvertFn) -> DataFrame:
    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for item in convert(batch for batch in batches if batch.num_rows):
            yield pa.record_batch({"item": [cloudpickle.dumps(item)]})

    return rows.mapInArrow(serialize, "item binary")
