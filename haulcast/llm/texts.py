"""Working on many texts at once inside a task, in pieces of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from haulcast.llm.corpus import to_valid_utf8

PIECE_BYTES = 3 << 20
# However short a row is, it counts as this many bytes, so that the rows of a piece are bounded too.
_MIN_ROW_BYTES = 1024


def chunk_slices(sizes: np.ndarray, limit: int | None = None) -> Iterator[slice]:
    """Runs of rows that hold about ``limit`` bytes each, by default ``PIECE_BYTES``; a row is never divided."""
    piece = row_offsets(np.maximum(sizes, _MIN_ROW_BYTES))[:-1] // (
        limit or PIECE_BYTES
    )
    firsts = np.flatnonzero(np.diff(piece, prepend=-1)).tolist()
    return (slice(first, last) for first, last in pairwise([*firsts, len(sizes)]))


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``PIECE_BYTES`` in one text or binary column."""
    return (
        batch[rows]
        for batch in batches
        for rows in chunk_slices(byte_lengths(batch[column]))
    )


def map_values_in_chunks(
    compute: Callable[[pa.Array], pa.Array], values: Column, result_type: str
) -> Column:
    """The column that ``compute`` derives, piece by piece, from a text or binary column without nulls."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            compute(batch[rows])
            for batch in batches
            for rows in chunk_slices(byte_lengths(batch))
        )

    return arrow_udf(run, result_type)(values)


def map_texts_in_chunks(
    compute: Callable[[pa.Array], pa.Array], text: str, result_type: str
) -> Column:
    """The column that ``compute`` derives from the ``readable`` form of the named text column."""
    return map_values_in_chunks(compute, to_valid_utf8(text), result_type)


def byte_lengths(values: pa.Array) -> np.ndarray:
    """The size of each text or binary value."""
    return pc.binary_length(values).to_numpy().astype(np.int64)


def raw_bytes(values: pa.Array) -> np.ndarray:
    """The bytes of all texts or binary values, end to end."""
    wide = values.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    first, last = np.frombuffer(offsets, np.int64)[
        [wide.offset, wide.offset + len(wide)]
    ]
    return np.frombuffer(data or b"", np.uint8)[first:last]


def as_binary(numbers: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One binary value per row, made of the bytes of its next ``counts[row]`` numbers."""
    buffers = [
        None,
        pa.py_buffer(row_offsets(counts) * numbers.itemsize),
        pa.py_buffer(np.ascontiguousarray(numbers)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers).cast(
        pa.binary()
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in order, and how many each has. Spaces and characters 9 to 13 part words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return lists.flatten(), pc.list_value_length(lists).fill_null(0).to_numpy().astype(
        np.int64
    )


def join_parts(parts: pa.Array, counts: np.ndarray, separator: str) -> pa.Array:
    """One text per row, made of its next ``counts[row]`` parts."""
    lists = pa.LargeListArray.from_arrays(row_offsets(counts), parts)
    return pc.binary_join(lists, pa.scalar(separator, parts.type))


def row_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each row starts among the items of all rows, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_row_indices(counts: np.ndarray) -> np.ndarray:
    """The row to which each item belongs."""
    return np.repeat(np.arange(len(counts)), counts)


def positions_in_row(counts: np.ndarray) -> np.ndarray:
    """Each item's place within its row, from 0."""
    return np.arange(counts.sum()) - np.repeat(row_offsets(counts)[:-1], counts)


def row_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of each row's items; 0 for a row without any."""
    sums = np.zeros(len(counts), np.float64 if values.dtype.kind == "f" else np.int64)
    sums[counts > 0] = np.add.reduceat(
        values, row_offsets(counts)[:-1][counts > 0], dtype=sums.dtype
    )
    return sums
