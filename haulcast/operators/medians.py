"""Exact medians of many columns over overlapping subsets of a table, without duplicating or shuffling rows.

Each pass builds a fixed-size histogram of the range containing each median rank, and the next pass searches only the
bucket holding that rank. Once few enough values remain, they are collected. Most tables need two or three passes.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from haulcast.operators.matrices import Summary, aggregate_matrices

GATHERED_VALUES = 32_768

_BUCKET_BITS = 12
_SIGN_BIT = 1 << 63
_MAX_KEY = (1 << 64) - 1


class _Search(NamedTuple):
    """The sort key range ``[low, high]`` for one column and subset. ``is_few`` marks it small enough to collect."""

    subset: int
    column: int
    low: int = 0
    high: int = _MAX_KEY
    is_few: bool = False

    @property
    def shift(self) -> int:
        return max((self.high - self.low).bit_length() - _BUCKET_BITS, 0)

    def describe(self, keys: np.ndarray) -> Summary:
        """Return the keys in range if ``is_few`` is set, otherwise their min, max and bucket counts."""
        keys = keys[(keys >= self.low) & (keys <= self.high)]
        if self.is_few or not len(keys):
            return keys, 0
        counts = np.bincount(
            (keys - self.low >> self.shift).astype(int), minlength=1 << _BUCKET_BITS
        )
        return np.array([keys.min(), keys.max()]), counts

    def merge(self, left: Summary, right: Summary) -> Summary:
        keys = np.concatenate([left[0], right[0]])
        return (
            keys if self.is_few or not len(keys) else np.array([keys.min(), keys.max()])
        ), left[1] + right[1]

    def narrowed(self, rank: int, found: Summary) -> tuple["_Search", int]:
        """Return the narrower search range containing the key at ``rank``, and the key's rank within that range."""
        keys, counts = found
        if self.is_few:
            key = int(np.partition(keys, rank)[rank])
            return self._replace(low=key, high=key), 0
        bucket = int(counts.cumsum().searchsorted(rank, "right"))
        start, end = (
            self.low + (index << self.shift) for index in (bucket, bucket + 1)
        )
        next_range = (
            max(start, int(keys[0])),
            min(end - 1, int(keys[1])),
            bool(counts[bucket] <= GATHERED_VALUES),
        )
        return _Search(self.subset, self.column, *next_range), rank - int(
            counts[:bucket].sum()
        )


def compute_cumulative_medians(
    rows: DataFrame, columns: Sequence[str], order_expr: str, cutoffs: Sequence[float]
) -> list[dict]:
    """For each cutoff, return each column's median over rows with ``order_expr`` below it, or None if it has no values.

    The columns must contain only finite doubles or nulls.
    """
    numeric_df = rows.selectExpr(*columns, f"double({order_expr}) AS _number")
    initial_searches = [
        _Search(subset, column)
        for subset in range(len(cutoffs))
        for column in range(len(columns))
    ]
    median_searches = {}
    for search, result in _run_search_pass(
        numeric_df, cutoffs, initial_searches
    ).items():
        if total := int(np.sum(result[1])):
            median_searches |= {
                (search, side): search.narrowed((total - 1 + side) // 2, result)
                for side in (0, 1)
            }
    while pending := {
        target: state
        for target, state in median_searches.items()
        if state[0].low < state[0].high
    }:
        result = _run_search_pass(
            numeric_df, cutoffs, list({search for search, _ in pending.values()})
        )
        median_searches |= {
            target: search.narrowed(rank, result[search])
            for target, (search, rank) in pending.items()
        }

    def get_median(search: _Search) -> float | None:
        if (search, 0) not in median_searches:
            return None
        lower, upper = (
            _from_sort_key(median_searches[search, side][0].low) for side in (0, 1)
        )
        return lower if lower == upper else lower / 2 + upper / 2

    return [
        {name: get_median(_Search(subset, i)) for i, name in enumerate(columns)}
        for subset in range(len(cutoffs))
    ]


def _run_search_pass(
    numeric_df: DataFrame, cutoffs: Sequence[float], searches: list[_Search]
) -> dict[_Search, Summary]:
    def summarise(matrix: np.ndarray) -> tuple:
        keys = _to_sort_keys(matrix.T)
        not_null = ~np.isnan(matrix.T)
        subset_masks = [matrix[:, -1] < cutoff for cutoff in cutoffs]
        return tuple(
            search.describe(
                keys[search.column][
                    not_null[search.column] & subset_masks[search.subset]
                ]
            )
            for search in searches
        )

    def merge(left: tuple, right: tuple) -> tuple:
        return tuple(map(_Search.merge, searches, left, right))

    return dict(zip(searches, aggregate_matrices(numeric_df, summarise, merge) or ()))


def _to_sort_keys(values: np.ndarray) -> np.ndarray:
    """Encode doubles as order-preserving unsigned integers, mapping 0 and -0 to the same key."""
    bits = (values + 0.0).view(np.uint64)
    return np.where(bits >= _SIGN_BIT, ~bits, bits | _SIGN_BIT)


def _from_sort_key(key: int) -> float:
    return float(
        np.uint64(key - _SIGN_BIT if key >= _SIGN_BIT else _MAX_KEY - key).view(
            np.float64
        )
    )
