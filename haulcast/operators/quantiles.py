"""Exact quantiles for arbitrarily large groups, without sorting them or collecting them in a single task.

Spark's ``percentile`` buffers every distinct value of a group. However, a quantile is unchanged when values
are clamped to a bracket (a lower and upper bound) around it. Large groups are therefore first aggregated
into histograms, with map-side combining, which are refined until the bucket containing each quantile is small.
``percentile`` then runs on the clamped values and buffers at most ``GROUP_LIMIT`` of them.

Global quantiles do not need ``percentile``: later passes count only the values inside the brackets, until each
bracket converges to the two values adjacent to its quantile.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from haulcast.functions.bands import magnitude_bucket
from haulcast.functions.expressions import array, double, alias_exprs
from haulcast.operators.joins import Lookup
from haulcast.operators.reshape import stack_values

GROUP_LIMIT = 200_000
_SUBDIVISIONS = 4096


class Quantile(NamedTuple):
    """The value at sorted position level*(n-1) of a DOUBLE column containing only finite values or nulls."""

    column: str
    level: float


def median(column: str) -> Quantile:
    """Return the ``Quantile`` for a column's median, which averages the middle two values for even counts."""
    return Quantile(column, 0.5)


def quartiles(column: str, prefix: str = "") -> dict[str, Quantile]:
    """Return the three quartiles, keyed by ``<prefix>p25``, ``<prefix>p50`` and ``<prefix>p75``."""
    return {
        f"{prefix}p{percent}": Quantile(column, percent / 100)
        for percent in (25, 50, 75)
    }


def summarise(
    rows: DataFrame, keys: Sequence[str] = (), /, **statistics: Quantile | str
) -> DataFrame:
    """Run ``groupBy(keys).agg(...)``, where each statistic is an exact ``Quantile`` or an SQL aggregate."""
    quantiles = list(
        dict.fromkeys(
            stat for stat in statistics.values() if isinstance(stat, Quantile)
        )
    )
    if not keys:
        exprs = _compute_global_quantiles(rows, quantiles)
        if all(stat in exprs for stat in statistics.values()):
            rows = rows.limit(0)
    elif (large_groups := _find_large_groups(rows, keys)).is_empty:
        exprs = _build_percentile_exprs(quantiles)
    else:
        large_group_rows = large_groups.join(rows, keys, "semi", nulls_match=True)
        rows, exprs = _with_group_brackets(
            rows, keys, large_group_rows, quantiles
        ), _build_clamped_percentile_exprs(quantiles)
    return rows.groupBy(*keys).agg(
        *alias_exprs(
            **{name: exprs.get(stat, stat) for name, stat in statistics.items()}
        )
    )


def summarise_large_groups(
    rows: DataFrame, keys: Sequence[str], /, **statistics: Quantile
) -> DataFrame:
    """Like ``summarise``, but skip the group-size pass. Use for a few groups that are all expected to be large."""
    quantiles = list(dict.fromkeys(statistics.values()))
    rows = _with_group_brackets(rows, keys, rows, quantiles)
    exprs = _build_clamped_percentile_exprs(quantiles)
    return rows.groupBy(*keys).agg(
        *alias_exprs(**{name: exprs[quantile] for name, quantile in statistics.items()})
    )


def _build_percentile_exprs(quantiles: list[Quantile]) -> dict[Quantile, str]:
    """Build expressions that share one ``percentile`` aggregate per column, so Spark evaluates it only once."""
    levels = sorted({quantile.level for quantile in quantiles})
    return {
        quantile: f"percentile({quantile.column}, {array(map(double, levels))})[{levels.index(quantile.level)}]"
        for quantile in quantiles
    }


def _build_clamped_percentile_exprs(quantiles: list[Quantile]) -> dict[Quantile, str]:
    exprs = {}
    for target, quantile in enumerate(quantiles):
        value = quantile.column
        low = f"_brackets[{target}].low"
        high = f"_brackets[{target}].high"
        clamped = f"CASE WHEN {value} < {low} THEN {low} WHEN {value} > {high} THEN {high} ELSE {value} + 0D END"
        exprs[quantile] = f"percentile({clamped}, {double(quantile.level)})"
    return exprs


def _find_large_groups(rows: DataFrame, keys: Sequence[str]) -> Lookup:
    group_sizes = rows.groupBy(*keys).agg(*alias_exprs(_rows="count(*)"))
    return Lookup.of(group_sizes.filter(f"_rows > {GROUP_LIMIT}").drop("_rows"))


def _compute_global_quantiles(
    rows: DataFrame, quantiles: list[Quantile]
) -> dict[Quantile, str]:
    """Compute each quantile over the entire DataFrame and return it as an SQL literal."""
    literals, brackets = (
        dict.fromkeys(quantiles, double(None)),
        _compute_initial_brackets(rows, (), quantiles).collect(),
    )
    while True:
        literals |= {
            quantiles[row.target]: double(
                _interpolate_quantile(row, quantiles[row.target].level)
            )
            for row in brackets
        }
        if not (brackets := [row for row in brackets if row.unresolved]):
            return literals
        brackets = _refine_global_brackets(rows, quantiles, brackets).collect()


def _interpolate_quantile(bracket: Row, level: float) -> float:
    """Interpolate between the two values adjacent to a quantile, with the same rounding as ``percentile``."""
    position = level * (bracket.total - 1)
    if bracket.low == bracket.high:
        return bracket.low
    return (math.ceil(position) - position) * bracket.low + (
        position - math.floor(position)
    ) * bracket.high


def _refine_global_brackets(
    rows: DataFrame, quantiles: list[Quantile], brackets: list[Row]
) -> DataFrame:
    """Narrow each bracket by counting its values in equal-width buckets, or by distinct value once it is small."""
    value_exprs, cases, levels = [], [], []
    for series, bracket in enumerate(brackets):
        (column, level), low, high = (
            quantiles[bracket.target],
            double(bracket.low),
            double(bracket.high),
        )
        value_exprs.append(
            f"if({column} >= {low} AND {column} <= {high}, {column}, NULL)"
        )
        cases.append(
            f"WHEN {series} THEN {_subdivision_index(low, high) if bracket.unresolved > GROUP_LIMIT else 'value'}"
        )
        levels.append({bracket.target: level})
    offsets, totals = (
        array(f"{bracket[name]}L" for bracket in brackets)
        for name in ("before", "total")
    )
    counts = _bucket_counts(
        stack_values(rows, value_exprs), (), f"CASE series {' '.join(cases)} END"
    ).selectExpr(
        "series",
        "size",
        "low",
        "high",
        f"before + {offsets}[series] AS before",
        f"{totals}[series] AS total",
    )
    return _find_enclosing_buckets(counts, (), levels)


def _subdivision_index(low: str, high: str) -> str:
    return f"floor((value - {low}) / ({high} - {low}) * {_SUBDIVISIONS})"


def _with_group_brackets(
    rows: DataFrame,
    keys: Sequence[str],
    large_group_rows: DataFrame,
    quantiles: list[Quantile],
) -> DataFrame:
    """Add ``_brackets`` to rows in large groups. It is null for other groups, which disables clamping."""
    brackets = _compute_initial_brackets(large_group_rows, keys, quantiles)
    bracket_map = "map_from_entries(collect_list(struct(target, struct(low, high))))"
    bracket_array = array(
        f"{bracket_map}[{target}]" for target in range(len(quantiles))
    )
    agg_exprs = alias_exprs(_brackets=bracket_array, _unresolved="max(unresolved)")
    while True:
        bracket_lookup = Lookup.of(brackets.groupBy(*keys).agg(*agg_exprs))
        if bracket_lookup.table.filter(f"_unresolved > {GROUP_LIMIT}").isEmpty():
            return bracket_lookup.join(rows, keys, nulls_match=True)
        brackets = _refine_group_brackets(
            bracket_lookup.join(rows, keys, "inner", nulls_match=True), keys, quantiles
        )


def _compute_initial_brackets(
    rows: DataFrame, keys: Sequence[str], quantiles: list[Quantile]
) -> DataFrame:
    """Compute initial brackets from magnitude buckets, which are shared by all quantiles of a column."""
    levels: dict[str, dict[int, float]] = {}
    for target, quantile in enumerate(quantiles):
        levels.setdefault(quantile.column, {})[target] = quantile.level
    values = stack_values(rows, list(levels), keys)
    return _find_enclosing_buckets(
        _bucket_counts(values, keys, magnitude_bucket("value")),
        keys,
        list(levels.values()),
    )


def _refine_group_brackets(
    bracketed_rows: DataFrame, keys: Sequence[str], quantiles: list[Quantile]
) -> DataFrame:
    """Narrow each bracket using equal-width buckets. Four passes exhaust a double's 53 bits of precision."""
    values = stack_values(
        bracketed_rows,
        [quantile.column for quantile in quantiles],
        [*keys, "_brackets"],
    )
    low = "_brackets[series].low"
    high = "_brackets[series].high"
    bucket = (
        f"CASE WHEN value < {low} THEN -1 WHEN value > {high} THEN {_SUBDIVISIONS + 1} WHEN value = {low} THEN 0 "
        f"ELSE {_subdivision_index(low, high)} END"
    )
    levels = [{target: quantile.level} for target, quantile in enumerate(quantiles)]
    return _find_enclosing_buckets(_bucket_counts(values, keys, bucket), keys, levels)


def _bucket_counts(values: DataFrame, keys: Sequence[str], bucket: str) -> DataFrame:
    """Build a histogram per series with ``size``, ``low``, ``high``, ``before`` (count in lower buckets) and ``total``."""
    counts = (
        values.selectExpr(*keys, "series", "value", f"{bucket} AS bucket")
        .groupBy(*keys, "series", "bucket")
        .agg(*alias_exprs(size="count(*)", low="min(value)", high="max(value)"))
    )
    window_prefix = f"PARTITION BY {', '.join([*keys, 'series'])} ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING"
    return counts.selectExpr(
        "*",
        f"sum(size) OVER ({window_prefix} AND CURRENT ROW) - size AS before",
        f"sum(size) OVER ({window_prefix} AND UNBOUNDED FOLLOWING) AS total",
    )


def _find_enclosing_buckets(
    counts: DataFrame, keys: Sequence[str], levels: list[Mapping[int, float]]
) -> DataFrame:
    """Return ``low`` and ``high`` bounds on each quantile's two adjacent values, and the ``unresolved`` value count.

    ``levels`` maps quantile index to level for each series. If the adjacent values fall in different buckets,
    they are the lower bucket's maximum and the upper bucket's minimum, so no further refinement is needed.
    """
    targets_by_series = array(
        array(
            f"struct({target} AS target, {double(level)} AS level)"
            for target, level in series.items()
        )
        for series in levels
    )
    position = "level * (total - 1)"
    return (
        counts.selectExpr("*", f"inline({targets_by_series}[series])")
        .filter(f"before <= ceil({position}) AND before + size > floor({position})")
        .groupBy(*keys, "series", "target")
        .agg(
            *alias_exprs(
                low="least(max(low), min(high)) + 0D",
                high="greatest(max(low), min(high)) + 0D",
                unresolved="if(max(low) < min(high), max(size), 0)",
                before="min(before)",
                total="min(total)",
            )
        )
    )
