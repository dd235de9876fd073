"""Single-pass approximate aggregations using Spark's mergeable sketches.

Table-wide sketches are merged in two stages, first within ranges of adjacent partitions, so that
no single task has to read a sketch from every partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData

from haulcast.functions.expressions import array, double, alias_exprs
from haulcast.operators.profiling import count_values
from haulcast.operators.reshape import stack_values
from haulcast.runtime import create_local_df

PARTITIONS_PER_RUN = 1024

# These sizes give a rank error of about 0.03%, a distinct-count error of about 0.8%, and a frequency error of at
# most 0.03% of the row count, respectively.
_QUANTILE_SKETCH_SIZE = 8192
_DISTINCT_SKETCH_BITS = 14
_TRACKED_ITEMS = 10_000


def _group_by_partition_range(rows: DataFrame, *keys: str) -> GroupedData:
    return rows.selectExpr(
        "*", f"spark_partition_id() div {PARTITIONS_PER_RUN} AS _run"
    ).groupBy("_run", *keys)


def quantile_sketches(
    rows: DataFrame, keys: Sequence[str], column: str, size: int
) -> DataFrame:
    """Compute the exact ``row_count`` and a KLL ``sketch`` of a DOUBLE column for each group."""
    partial_sketches = _group_by_partition_range(rows, *keys).agg(
        *alias_exprs(
            row_count="count(*)", sketch=f"kll_sketch_agg_double({column}, {size})"
        )
    )
    merge_aggs = alias_exprs(
        row_count="sum(row_count)", sketch=f"kll_merge_agg_double(sketch, {size})"
    )
    return partial_sketches.groupBy(*keys).agg(*merge_aggs)


def approx_quantiles(numeric_df: DataFrame, levels: Sequence[float]) -> DataFrame:
    """Return the exact ``value_count`` and quantile ``estimates`` (one per level) for each column of finite doubles."""
    columns = create_local_df(
        numeric_df.sparkSession,
        enumerate(numeric_df.columns),
        "series int, column_name string",
    )
    sketches = quantile_sketches(
        stack_values(numeric_df, numeric_df.columns),
        ["series"],
        "value",
        _QUANTILE_SKETCH_SIZE,
    )
    return columns.join(sketches, "series", "left").selectExpr(
        "column_name",
        "coalesce(row_count, 0) AS value_count",
        f"kll_sketch_get_quantile_double(sketch, {array(map(double, levels))}) AS estimates",
    )


def approx_distinct(rows: DataFrame) -> DataFrame:
    """Return each column's exact ``missing_count`` and a ``distinct_estimate`` that counts missing as one value."""
    sketch = (
        f"hll_sketch_agg(nvl2(value, xxhash64(value), NULL), {_DISTINCT_SKETCH_BITS})"
    )
    partial_aggs = alias_exprs(missing="count(*) - count(value)", sketch=sketch)
    estimate = "hll_sketch_estimate(hll_union_agg(sketch)) + least(sum(missing), 1)"
    merge_aggs = alias_exprs(missing_count="sum(missing)", distinct_estimate=estimate)
    return count_values(
        rows,
        lambda values: _group_by_partition_range(values, "series")
        .agg(*partial_aggs)
        .groupBy("series")
        .agg(*merge_aggs),
    )


def approx_frequent(
    rows: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find string value combinations with an estimated relative frequency of at least ``min_support``, ignoring nulls."""
    items = rows.dropna(subset=list(columns)).selectExpr(
        f"to_json({array(columns)}) AS item"
    )
    partial_sketches = _group_by_partition_range(items).agg(
        *alias_exprs(
            size="count(*)", sketch=f"approx_top_k_accumulate(item, {_TRACKED_ITEMS})"
        )
    )
    return (
        partial_sketches.agg(
            *alias_exprs(
                total="sum(size)",
                sketch=f"approx_top_k_combine(sketch, {_TRACKED_ITEMS})",
            )
        )
        .selectExpr(
            "total",
            f"inline(approx_top_k_estimate(sketch, {min(int(2 / min_support), _TRACKED_ITEMS)}))",
        )
        .filter(f"count >= {double(min_support)} * total")
        .selectExpr(
            *(
                f"from_json(item, 'array<string>')[{index}] AS {column}"
                for index, column in enumerate(columns)
            ),
            "count AS estimate",
            "total",
        )
    )
