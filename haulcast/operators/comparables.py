"""Exact k-nearest-neighbour search over earlier loads, using equi-joins instead of a cross join.

Reference loads are partitioned into tiles of nearby lanes, where a lane is an equipment type and two endpoints. Each
query load first searches its own tile to bound the distance to its nearest neighbours, then every tile whose bounding
box is within that radius. A load is shuffled only a few times, and only the final candidate pairs are materialized.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps

from haulcast.functions.expressions import double, alias_exprs
from haulcast.functions.geo import EARTH_RADIUS_MILES, great_circle_miles, unit_vector
from haulcast.operators.joins import Lookup
from haulcast.runtime import break_codegen_stage, materialize_as_parquet
from haulcast.sources.schemas import COORDINATE_COLUMNS, ROUTE_KEYS

LOADS_PER_TILE = 8192
LOADS_PER_SHARD = 100_000

_LANE_KEYS = ("equipment", *COORDINATE_COLUMNS)
_TILE_KEYS = ["equipment", "tile"]
_AXES = {
    f"{side}_{axis}": value
    for side in ROUTE_KEYS
    for axis, value in unit_vector(f"{side}_lat", f"{side}_lon").items()
}
_BITS_PER_LEVEL = 3
_SAMPLES_PER_TILE = 16
_MAX_SAMPLES = 1_000_000
_DISTANCES_PER_BATCH = 1 << 17
_ROUNDING_TOLERANCE_MILES = 1e-3


def find_nearest_earlier_loads(
    query_df: DataFrame, reference_df: DataFrame, k: int
) -> DataFrame:
    """Match each query load to up to ``k`` nearest reference loads with the same equipment and an earlier date.

    Both inputs need non-null ``row_no``, ``load_date``, ``equipment`` and coordinates. The result adds ``place`` (the
    rank, nearest first), ``gap_miles`` (the great-circle miles between pickups plus those between deliveries) and the
    reference load as the struct ``other``. Ties are broken by latest date, then by lowest row number.
    """

    def add_search_radius(queries: pa.Table, references: pa.Table) -> pa.Table:
        radius = np.full(len(queries), np.inf)
        if len(references):
            radius, _, _ = _search_tile(queries, references, radius, k)
        return queries.drop_columns(["tile", "shard"]).append_column(
            "reach", pa.array(radius)
        )

    def find_candidates(queries: pa.Table, references: pa.Table) -> pa.Table:
        _, query_idx, ref_idx = _search_tile(
            queries, references, queries["reach"].to_numpy(), k
        )
        matches = references.drop_columns([*_TILE_KEYS, "shard"]).take(ref_idx)
        match_structs = pa.StructArray.from_arrays(
            [column.combine_chunks() for column in matches.columns],
            matches.column_names,
        )
        return (
            queries.drop_columns(["tile", "shard", "reach"])
            .take(query_idx)
            .append_column("other", match_structs)
        )

    kd_tree = _build_kd_tree(reference_df)
    tiles_df = materialize_as_parquet(
        _with_tiles(_limit_loads_per_lane_day(reference_df, query_df, k), kd_tree)
    )
    radius_schema = query_df.selectExpr("*", "double(NULL) AS reach").schema
    radius_df = materialize_as_parquet(
        _cogroup_by_tile(_with_tiles(query_df, kd_tree), tiles_df).applyInArrow(
            add_search_radius, radius_schema
        )
    )
    query_tiles_df = _find_tiles_within_radius(radius_df, tiles_df, len(kd_tree))
    pair_schema = f"{query_df.schema.toDDL()}, other {reference_df.drop('equipment').schema.simpleString()}"

    ref_coords = [f"other.{name}" for name in COORDINATE_COLUMNS]
    distance_expr = f"{great_circle_miles(*COORDINATE_COLUMNS[:2], *ref_coords[:2])} + {great_circle_miles(*COORDINATE_COLUMNS[2:], *ref_coords[2:])}"
    ref_fields = ", ".join(
        f"other.{name} AS {name}" for name in reference_df.drop(*_LANE_KEYS).columns
    )
    rank_expr = "row_number() OVER (PARTITION BY row_no ORDER BY gap_miles, other.load_date DESC, other.row_no) AS place"
    return (
        _cogroup_by_tile(query_tiles_df, tiles_df)
        .applyInArrow(find_candidates, pair_schema)
        .selectExpr(
            *query_df.columns,
            f"{distance_expr} AS gap_miles",
            f"struct({ref_fields}) AS other",
        )
        .selectExpr("*", rank_expr)
        .where(f"place <= {k}")
    )


def _limit_loads_per_lane_day(
    reference_df: DataFrame, query_df: DataFrame, k: int
) -> DataFrame:
    """Keep the first ``k`` loads per lane and day. Days before the earliest query form one group, latest first."""
    (cutoff_day,) = query_df.selectExpr(
        "coalesce(min(unix_date(load_date)) - 1, 0)"
    ).first()
    partition_keys = (
        f"{', '.join(_LANE_KEYS)}, greatest(unix_date(load_date), {cutoff_day})"
    )
    rank_expr = f"row_number() OVER (PARTITION BY {partition_keys} ORDER BY load_date DESC, row_no) AS turn"
    return reference_df.selectExpr("*", rank_expr).where(f"turn <= {k}").drop("turn")


def _with_lane_points(loads: DataFrame) -> DataFrame:
    """Add the lane vector ``point``. Its first axis has a much larger range, which separates equipment types."""
    return loads.selectExpr(
        "*", f"array(double(hash(equipment)), {', '.join(_AXES.values())}) AS point"
    )


def _to_point_matrix(points: pa.Array) -> np.ndarray:
    return points.flatten().to_numpy().reshape(-1, 1 + len(_AXES))


def _build_kd_tree(reference_df: DataFrame) -> np.ndarray:
    """Build a k-d tree by splitting a bounded sample on its widest axis. Leaves are tiles and point to themselves.

    The sample only balances tile sizes and does not affect the search results.
    """
    fraction = min(
        _SAMPLES_PER_TILE / LOADS_PER_TILE,
        _MAX_SAMPLES / max(reference_df.count(), 1),
        1.0,
    )
    sample = (
        _with_lane_points(reference_df.sample(fraction, seed=0))
        .select("point")
        .toArrow()["point"]
        .combine_chunks()
    )
    nodes = []
    stack = [(_to_point_matrix(sample), None)]
    while stack:
        (points, parent_id), node_id = stack.pop(), len(nodes)
        if parent_id is not None:
            nodes[parent_id] = (*nodes[parent_id][:3], node_id)
        if len(points) <= _SAMPLES_PER_TILE or not np.ptp(points, axis=0).any():
            nodes.append((0, 0.0, node_id, node_id))
            continue
        axis = np.abs(points - np.median(points, axis=0)).sum(axis=0).argmax()
        values, counts = np.unique(points[:, axis], return_counts=True)
        split_value = values[np.abs(2 * counts.cumsum()[:-1] - len(points)).argmin()]
        nodes.append((axis, split_value, node_id + 1, node_id))
        stack += [
            (points[points[:, axis] > split_value], node_id),
            (points[points[:, axis] <= split_value], None),
        ]
    return np.array(
        nodes, [("axis", int), ("cut", float), ("below", int), ("above", int)]
    )


def _with_tiles(loads: DataFrame, kd_tree: np.ndarray) -> DataFrame:
    def add_tile(batch: pa.RecordBatch) -> pa.RecordBatch:
        points = _to_point_matrix(batch["point"])
        node_ids = np.zeros(len(batch), np.int64)
        active_idx = np.arange(len(batch))
        while len(active_idx):
            nodes = kd_tree.take(node_ids[active_idx])
            node_ids[active_idx] = np.where(
                points[active_idx, nodes["axis"]] > nodes["cut"],
                nodes["above"],
                nodes["below"],
            )
            active_idx = active_idx[nodes["above"] != nodes["below"]]
        return batch.drop_columns("point").append_column("tile", pa.array(node_ids))

    return _with_lane_points(loads).mapInArrow(
        partial(map, add_tile), loads.selectExpr("*", "bigint(NULL) AS tile").schema
    )


def _cogroup_by_tile(
    query_tiles_df: DataFrame, tiles_df: DataFrame
) -> PandasCogroupedOps:
    """Cogroup query and reference loads by tile, sharding a hot tile's queries and replicating it to each shard."""
    shard_counts = Lookup.of(
        query_tiles_df.groupBy(*_TILE_KEYS).agg(
            *alias_exprs(shards=f"ceil(count(*) / {LOADS_PER_SHARD})")
        )
    )
    query_groups, reference_groups = (
        shard_counts.join(df, _TILE_KEYS, "inner")
        .selectExpr(*df.columns, f"{shard_expr} AS shard")
        .groupBy(*_TILE_KEYS, "shard")
        for df, shard_expr in (
            (query_tiles_df, "pmod(xxhash64(row_no), shards)"),
            (tiles_df, "explode(sequence(0, shards - 1))"),
        )
    )
    return query_groups.cogroup(reference_groups)


def _find_tiles_within_radius(
    radius_df: DataFrame, tiles_df: DataFrame, node_count: int
) -> DataFrame:
    """Return one row per query load and tile to search, by traversing a bounding-box hierarchy with fan-out 8."""

    def build_box_distance_expr(side: str) -> str:
        offsets = (
            f"greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0D)"
            for axis in _AXES
            if axis.startswith(side)
        )
        sum_of_squares = " + ".join(f"pow({offset}, 2)" for offset in offsets)
        return f"{double(2 * EARTH_RADIUS_MILES)} * asin(least(sqrt({sum_of_squares}) / 2, 1))"

    bounds = [(bound, axis) for bound in ("min", "max") for axis in _AXES]
    tile_box_aggs = alias_exprs(
        first_day="min(load_date)",
        **{f"{bound}_{axis}": f"{bound}({axis})" for bound, axis in bounds},
    )
    merged_box_aggs = alias_exprs(
        first_day="min(first_day)",
        **{f"{bound}_{axis}": f"{bound}({bound}_{axis})" for bound, axis in bounds},
    )
    boxes = Lookup.of(
        tiles_df.select("*", *alias_exprs(**_AXES))
        .groupBy(*_TILE_KEYS)
        .agg(*tile_box_aggs)
    )
    is_candidate = f"first_day < load_date AND {' + '.join(map(build_box_distance_expr, ROUTE_KEYS))} <= reach + {double(_ROUNDING_TOLERANCE_MILES)}"
    query_tiles_df = radius_df.select("*", *alias_exprs(**_AXES, tile="0L"))
    for level in reversed(range(math.ceil(node_count.bit_length() / _BITS_PER_LEVEL))):
        box_groups = boxes.table.groupBy(
            "equipment",
            *alias_exprs(child=f"shiftright(tile, {_BITS_PER_LEVEL * level})"),
        )
        children_df = box_groups.agg(*merged_box_aggs).selectExpr(
            "*", f"shiftright(child, {_BITS_PER_LEVEL}) AS tile"
        )
        candidates_df = (
            Lookup.of(children_df)
            .join(query_tiles_df, _TILE_KEYS, "inner")
            .where(is_candidate)
        )
        query_tiles_df = break_codegen_stage(
            candidates_df.selectExpr(*radius_df.columns, *_AXES, "child AS tile")
        )
    return query_tiles_df.drop(*_AXES)


def _get_distinct_endpoints(
    loads: pa.Table, side: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pickup or delivery points as unit vectors, and each load's index into them."""
    points, point_idx = np.unique_inverse(
        loads[f"{side}_lat"].to_numpy() + 1j * loads[f"{side}_lon"].to_numpy()
    )
    lat = np.radians(points.real)
    lon = np.radians(points.imag)
    return (
        np.column_stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        ),
        point_idx,
    )


def _search_tile(
    queries: pa.Table, references: pa.Table, radius: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Search one tile and return the tightened radii and the query and reference indices of pairs within them."""
    query_days, ref_days = (
        loads["load_date"].cast(pa.int32()).to_numpy()
        for loads in (queries, references)
    )
    query_endpoints, ref_endpoints = (
        [_get_distinct_endpoints(loads, side) for side in ROUTE_KEYS]
        for loads in (queries, references)
    )
    (_, pickup_idx), (_, delivery_idx) = ref_endpoints
    _, lane_first_idx, lane_ids, lane_sizes = np.unique_all(
        pickup_idx * len(references) + delivery_idx
    )
    sort_order = np.lexsort((references["row_no"].to_numpy(), -ref_days, lane_ids))
    lane_day_keys = ((lane_ids << 32) - ref_days)[sort_order]
    lane_end_offsets = lane_sizes.cumsum()
    first_days = ref_days[sort_order[lane_end_offsets - 1]]
    lane_point_indices = [point_idx[lane_first_idx] for _, point_idx in ref_endpoints]

    radius = radius / EARTH_RADIUS_MILES
    pairs = []
    tolerance = _ROUNDING_TOLERANCE_MILES / EARTH_RADIUS_MILES
    for batch_idx in np.array_split(
        np.arange(len(queries)),
        len(queries) * len(lane_sizes) // _DISTANCES_PER_BATCH + 1,
    ):
        is_earlier = first_days < query_days[batch_idx, None]
        angles = np.where(is_earlier, 0.0, np.inf)
        for (query_points, query_point_idx), (ref_points, _), point_idx in zip(
            query_endpoints, ref_endpoints, lane_point_indices, strict=True
        ):
            angles += np.arccos(
                (query_points[query_point_idx[batch_idx]] @ ref_points.T).clip(-1, 1)
            ).take(point_idx, axis=1)
        if len(lane_sizes) >= k:
            radius[batch_idx] = np.minimum(
                radius[batch_idx], np.partition(angles, k - 1)[:, k - 1]
            )
        query_idx, lane_idx = divmod(
            np.flatnonzero(
                is_earlier & (angles <= radius[batch_idx, None] + tolerance)
            ),
            len(lane_sizes),
        )
        positions = lane_day_keys.searchsorted(
            (lane_idx << 32) - query_days[batch_idx[query_idx]], "right"
        )[:, None] + np.arange(k)
        pair_idx, rank_in_lane = np.nonzero(
            positions < lane_end_offsets[lane_idx, None]
        )
        pair_angles = angles[query_idx, lane_idx][pair_idx]
        query_idx = batch_idx[query_idx[pair_idx]]
        ref_idx = sort_order[positions[pair_idx, rank_in_lane]]
        kth_idx = np.lexsort((pair_angles, query_idx))[
            np.arange(len(query_idx)) - query_idx.searchsorted(query_idx) == k - 1
        ]
        radius[query_idx[kth_idx]] = np.minimum(
            radius[query_idx[kth_idx]], pair_angles[kth_idx]
        )
        pairs.append(
            np.stack([query_idx, ref_idx])[
                :, pair_angles <= radius[query_idx] + tolerance
            ]
        )
    return radius * EARTH_RADIUS_MILES, *np.concatenate(pairs, axis=1)
