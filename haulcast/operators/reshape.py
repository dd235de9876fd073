"""Helpers for unioning DataFrames and unpivoting columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from haulcast.functions.expressions import array, text


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(
    dfs: Mapping[str, DataFrame], label_col: str = "dataset"
) -> DataFrame:
    """Union DataFrames, adding each one's name as a leading column."""
    return union_all(
        df.selectExpr(f"{text(name)} AS {label_col}", "*") for name, df in dfs.items()
    )


def stack_values(
    df: DataFrame,
    value_exprs: Sequence[str],
    id_cols: Sequence[str] = (),
    keep_nulls: bool = False,
) -> DataFrame:
    """Unpivot expressions into rows, with the expression's index in ``series`` and its result in ``value``."""
    unpivoted_df = df.selectExpr(
        *id_cols, f"posexplode({array(value_exprs)}) AS (series, value)"
    )
    return unpivoted_df if keep_nulls else unpivoted_df.filter("value IS NOT NULL")


def series_name(names: Iterable[str]) -> str:
    """Return an SQL expression that maps the ``series`` index from ``stack_values`` to its name."""
    return f"{array(map(text, names))}[series]"
