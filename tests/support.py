"""Test helpers for comparing results and exercising the code paths used for very large inputs."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest

from haulcast.check_sql import build_check_sql
from haulcast.jobs import all_jobs
from haulcast.operators import joins, nearest, pairing, quantiles
from haulcast.sources.schemas import TABLE_SCHEMAS


def as_arrow(data):
    if isinstance(data, pd.DataFrame):
        return pa.Table.from_pandas(data, preserve_index=False)
    return data if isinstance(data, pa.Table) else data.toArrow()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that columns and rows match, ignoring row order; floats may differ by ``tolerance``."""
    actual = as_arrow(actual)
    expected = as_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_columns = sorted(
        actual.schema, key=lambda column: pa.types.is_floating(column.type)
    )

    def sort_rows(table):
        return sorted(
            table.to_pylist(),
            key=lambda row: [(row[c.name] is None, row[c.name]) for c in sort_columns],
        )

    def values_match(left, right):
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        assert all(
            map(values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} differs from {expected_row}"


def run_reference_sql(job_name, data_dir):
    """Run the job's reference SQL in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                conn.execute(
                    f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return conn.sql(build_check_sql(job_name)).to_arrow_table()


def run_jobs(spark, data_dir, job_names):
    """Run jobs concurrently. Return a function that gets a job's result by name or re-raises its exception."""
    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(
                lambda job: job(spark, data_dir).toArrow(), all_jobs()[name]
            )
            for name in job_names
        }
    return lambda name: futures[name].result()


@contextmanager
def as_if_huge(spark):
    """Lower the size thresholds so that a few hundred rows exercise the code paths meant for billions."""
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "BROADCAST_BYTES", 0)
        patch.setattr(joins, "HOT_KEY_ROWS", 20)
        patch.setattr(joins, "MAX_HOT_KEYS", 3)
        patch.setattr(quantiles, "GROUP_LIMIT", 3)
        patch.setattr(nearest, "LEAF_POINTS", 4)
        patch.setattr(pairing, "DIRECT_PAIRS_PER_LOAD", 4)
        for name, value in spark_conf.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name in spark_conf:
                spark.conf.unset(name)


def latest_release_dir(output_dir):
    """Return the directory of the latest published release."""
    return max(marker.parent for marker in Path(output_dir).glob("v*/_PUBLISHED"))


def read_csv(path, **options):
    """Read a CSV file, or a directory of CSV part files in name order, into a pandas DataFrame."""
    parts = sorted(path.glob("part-*")) if path.is_dir() else [path]
    return pd.concat(
        (pd.read_csv(part, float_precision="round_trip", **options) for part in parts),
        ignore_index=True,
    )
