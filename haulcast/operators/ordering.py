"""Distributed row numbers and running totals for arbitrarily large groups.

A plain window function would sort each group in a single task. These operators range-partition the rows, process
each partition independently, and then add the totals of the preceding partitions as an offset.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr

from haulcast.functions.expressions import alias_exprs
from haulcast.operators.joins import equi_join
from haulcast.runtime import create_local_df, materialize


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers, and its total row count."""

    rows: DataFrame
    length: int


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str = "position"
) -> NumberedRows:
    """Assign global 1-based row numbers in the given order, using a single shuffle."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned_df = materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _serial",
        )
    )
    offsets, row_count = [], 0
    for partition_id, min_id, size in sorted(
        partitioned_df.groupBy("_slice").agg(F.min("_serial"), count("*")).collect()
    ):
        offsets.append((partition_id, row_count + 1 - min_id))
        row_count += size
    offsets_df = create_local_df(df.sparkSession, offsets, "_slice int, _shift bigint")
    numbered_df = partitioned_df.join(broadcast(offsets_df), "_slice").withColumn(
        output_col, expr("_serial + _shift")
    )
    return NumberedRows(numbered_df.drop("_slice", "_serial", "_shift"), row_count)


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Add ``<col>_through`` (inclusive running total) and ``<col>_total`` per group for each of ``sum_cols``."""
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).selectExpr(
            "*", "spark_partition_id() AS _slice"
        )
    )
    window_prefix = f"PARTITION BY _slice, {', '.join(keys)} ORDER BY {', '.join(order_by)} ROWS BETWEEN UNBOUNDED PRECEDING"
    local_totals = partitioned_df.repartitionById(
        max(partitioned_df.rdd.getNumPartitions(), 1), "_slice"
    ).selectExpr(
        "*",
        *(
            f"sum({col}) OVER ({window_prefix} AND CURRENT ROW) AS _{col}_through"
            for col in sum_cols
        ),
        *(
            f"sum({col}) OVER ({window_prefix} AND UNBOUNDED FOLLOWING) AS _{col}_inside"
            for col in sum_cols
        ),
    )
    offsets_df = broadcast(
        _compute_cross_partition_totals(partitioned_df, keys, sum_cols)
    )
    return equi_join(
        local_totals, offsets_df, ["_slice", *keys], "left", nulls_match=True
    ).selectExpr(
        *df.columns,
        *(
            f"_{col}_through + coalesce(_{col}_before, 0) AS {col}_through"
            for col in sum_cols
        ),
        *(
            f"coalesce(_{col}_overall, _{col}_inside) AS {col}_total"
            for col in sum_cols
        ),
    )


def _compute_cross_partition_totals(
    partitioned_df: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Compute totals for groups that span partitions: at most two rows per partition, its first and last groups."""
    subtotals = partitioned_df.groupBy("_slice", *keys).agg(
        *alias_exprs(**{col: f"sum({col})" for col in sum_cols})
    )
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING"
    totals = subtotals.selectExpr(
        "_slice",
        *keys,
        f"count(*) OVER ({window_prefix} AND UNBOUNDED FOLLOWING) AS _slices",
        *(
            f"sum({col}) OVER ({window_prefix} AND 1 PRECEDING) AS _{col}_before"
            for col in sum_cols
        ),
        *(
            f"sum({col}) OVER ({window_prefix} AND UNBOUNDED FOLLOWING) AS _{col}_overall"
            for col in sum_cols
        ),
    )
    return totals.filter("_slices > 1")
