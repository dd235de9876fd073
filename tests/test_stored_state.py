"""Test the state that jobs persist and how later runs and other processes use it."""

import json

import numpy as np
import pandas as pd
import pytest
from haulcast.models.regions import Regions, fit_regions, refine_centroids
from haulcast.plans import refresh
from haulcast.plans.geography import load_regions, market_regions
from haulcast.runtime import create_local_df
from haulcast.sources.changelog import ChangeLogTable
from tests import made_up
from tests.support import assert_same_rows, run_reference_sql, read_csv

POINTS_SCHEMA = "lat double, lon double, load_count bigint"


def test_merging_late_and_duplicate_batches_gives_same_history(
    spark, rough_tables, rough_dir, tmp_path
):
    feed = sorted(rough_tables["load_feed"], key=lambda event: event["changed_at"])
    batches = [{"load_history": rough_tables["load_history"], "load_feed": feed[300:]}]
    batches += [{"load_feed": feed[:300]}, {"load_feed": feed[100:400]}]
    for batch_index, tables in enumerate(batches):
        data_dir = made_up.write_tables(tmp_path / f"portion-{batch_index}", **tables)
        merged_df = refresh.merge_feed_into_history(
            spark, data_dir, output_dir=str(tmp_path / "out")
        )
    assert_same_rows(merged_df, run_reference_sql("merge_feed_into_history", rough_dir))

    priced_events = [
        event for event in feed if np.isfinite(np.float64(event["posted_rate"]))
    ]
    null_id_rows = [
        row
        for row in priced_events + rough_tables["load_history"]
        if row["load_id"] is None
    ]
    keys = {"event_id": "bigint", "row_no": "bigint"}
    quarantine_df = ChangeLogTable(
        spark, str(tmp_path / "out" / "quarantine"), keys, list(keys)
    ).read()
    assert quarantine_df.count() == len(
        {(row.get("event_id"), row.get("row_no")) for row in null_id_rows}
    )


def assert_converged(assigned_df, num_regions):
    points = (
        assigned_df.toArrow()
        .to_pandas()
        .set_axis(["lat", "lon", "loads", "region", "y", "x"], axis=1)
    )
    centroids = points[["region", "y", "x"]].drop_duplicates().sort_values(["x", "y"])
    assert list(centroids.region) == list(range(num_regions))
    distances = np.linalg.norm(
        points[["lat", "lon"]].to_numpy()[:, None] - centroids[["y", "x"]].to_numpy(),
        axis=2,
    )
    assert list(distances.argmin(axis=1)) == list(points.region)
    for centroid, members in points.groupby(["y", "x"]):
        assert (
            np.linalg.norm(
                np.average(members[["lat", "lon"]], axis=0, weights=members.loads)
                - centroid
            )
            < 0.01
        )


def test_market_regions_converge_and_assign_new_points(spark, sample_dir, tmp_path):
    assert_converged(market_regions(spark, sample_dir, output_dir=str(tmp_path)), 12)
    regions = load_regions(spark, str(tmp_path))
    lon, lat = regions.centres[7]
    new_points_df = create_local_df(
        spark, [(lat + 0.01, lon, 1), (None, lon, 1)], POINTS_SCHEMA
    )
    assert [row.region_no for row in regions.assign(new_points_df).collect()] == [
        7,
        None,
    ]


def test_empty_regions_are_reseeded(spark):
    points_df = create_local_df(
        spark, [(n % 5, n * 1.5, n + 1) for n in range(12)], POINTS_SCHEMA
    )
    assert_converged(
        refine_centroids(points_df, Regions(((0.0, 0.0), (900.0, 0.0))), 4).assign(
            points_df
        ),
        4,
    )


def test_fewer_points_than_regions_gives_one_region_per_point(spark):
    points_df = create_local_df(spark, [(1.0, 5.0, 3), (2.0, 4.0, 1)], POINTS_SCHEMA)
    assert_converged(fit_regions(points_df, 12).assign(points_df), 2)
