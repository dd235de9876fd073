"""Connected components for graphs with arbitrarily skewed node degrees."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from haulcast.runtime import materialize_with_metrics, shuffle_partitions


def salt_column(df: DataFrame, value_col: str) -> Column:
    """Return a salt that spreads a key's distinct values across half of the shuffle partitions."""
    return pmod(
        xxhash64(value_col), lit(max(shuffle_partitions(df.sparkSession) // 2, 2))
    )


def with_group_minimum(
    df: DataFrame, key_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the minimum ``value_col`` for each non-null ``key_col``.

    Keys are salted to avoid skew; only the per-salt minimums of a key are shuffled to a single task.
    """
    salted_df = df.withColumn("_slot", salt_column(df, value_col))
    partial_min_df = salted_df.groupBy(key_col, "_slot").agg(
        F.min(value_col).alias(output_col)
    )
    group_min_df = partial_min_df.withColumn(
        output_col, F.min(output_col).over(Window.partitionBy(key_col))
    )
    return salted_df.join(group_min_df.hint("merge"), [key_col, "_slot"]).drop("_slot")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node ID in its connected component.

    ``edges`` has numeric ``node`` and ``other`` columns and no self-loops. Root nodes get no output row.
    Alternates the large-star and small-star steps of Kiveris et al. (2014) until every component is a star, which
    takes only a few iterations even for long chains. Each iteration is checkpointed.
    """
    while True:
        symmetric_edges = edges.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        neighbors_df, metrics = materialize_with_metrics(
            with_group_minimum(symmetric_edges.distinct(), "node", "other", "root"),
            unsettled="count_if(root < node AND other != root)",
        )
        if not metrics["unsettled"]:
            return neighbors_df.filter("root < node").select("node", "root")
        large_star_df = neighbors_df.filter("other > node").selectExpr(
            "other AS node", "least(node, root) AS other"
        )
        edges = with_group_minimum(large_star_df, "node", "other", "root").selectExpr(
            "if(other = root, node, other) AS node", "root AS other"
        )


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node ID for each node in ``range(num_nodes)``, computed within a single task."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
    return roots
