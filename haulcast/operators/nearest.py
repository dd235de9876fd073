"""Exact geospatial nearest-neighbour search using equi-joins instead of a cross join.

Reference points are indexed in a hierarchical grid around the unit sphere. Each query point traverses the grid
top-down, pruning cells that cannot contain a point closer than its best candidate so far.
"""

from pyspark.sql import DataFrame

from haulcast.functions.expressions import array, alias_exprs, text
from haulcast.functions.geo import great_circle_miles, unit_vector
from haulcast.operators.joins import Lookup, estimate_row_bytes
from haulcast.runtime import materialize

LEAF_POINTS = 32

# Each level divides the cell edge length by four; cells at the deepest level are a few centimetres wide.
_LEVELS = 14
_AXES = ("x", "y", "z")
_ROUNDING_TOLERANCE = "1e-12D"


def _grid_cell_key(level: str) -> str:
    indices = (f"floor(site_{axis} * shiftleft(1L, 2 * ({level})))" for axis in _AXES)
    return f"concat_ws(',', {', '.join(indices)})"


def _euclidean_norm(template: str) -> str:
    return f"sqrt({' + '.join(f'pow({template.format(axis)}, 2)' for axis in _AXES)})"


def find_nearest_points(
    query_points: DataFrame, reference_points: DataFrame
) -> DataFrame:
    """Return the ``nearest`` reference point and its distance in ``miles`` for each query ``name``.

    Both inputs need ``name``, ``lat`` and ``lon``. Rows missing a coordinate are dropped; ties use the smallest name.
    """
    sites = Lookup.of(
        reference_points.dropna(subset=["lat", "lon"])
        .groupBy(*alias_exprs(site_lat="lat", site_lon="lon"))
        .agg(*alias_exprs(nearest="min(name)"))
        .selectExpr(
            "*",
            *(
                f"{value} AS site_{axis}"
                for axis, value in unit_vector("site_lat", "site_lon").items()
            ),
        )
    )
    cells = materialize(_build_grid_index(sites.table))
    agg_exprs = alias_exprs(
        fullest="max(points)",
        size=f"sum({estimate_row_bytes(cells.schema)})",
        roots="collect_set(if(level = 1, cell, NULL))",
    )
    level_stats = sorted(cells.groupBy("level").agg(*agg_exprs).collect())
    depth = next(
        (row.level for row in level_stats if row.fullest <= LEAF_POINTS),
        len(level_stats),
    )

    roots = array(text(root) for row in level_stats for root in row.roots)
    coordinate_exprs = (
        f"{value} AS {axis}" for axis, value in unit_vector("lat", "lon").items()
    )
    candidates = query_points.dropna(subset=["lat", "lon"]).selectExpr(
        "name",
        "lat",
        "lon",
        *coordinate_exprs,
        f"explode(CAST({roots} AS array<string>)) AS cell",
    )
    for row in level_stats[:depth]:
        candidates = materialize(
            _descend_grid_level(
                candidates, Lookup(cells.filter(f"level = {row.level}"), row.size)
            )
        )
    miles = great_circle_miles("lat", "lon", "site_lat", "site_lon")
    return (
        sites.select(
            "nearest", "site_lat", "site_lon", f"{_grid_cell_key(str(depth))} AS cell"
        )
        .join(candidates, ["cell"], "inner")
        .groupBy("name")
        .agg(*alias_exprs(best=f"min(struct({miles} AS miles, nearest))"))
        .select("name", "best.nearest", "best.miles")
    )


def _build_grid_index(sites: DataFrame) -> DataFrame:
    """Return each non-empty ``child`` of each ``cell`` with its point count, bounding box and a representative point."""
    bbox_exprs = {
        f"{bound}_{axis}": f"{bound}(site_{axis})"
        for bound in ("min", "max")
        for axis in _AXES
    }
    return (
        sites.selectExpr("*", f"explode(sequence(1, {_LEVELS})) AS level")
        .groupBy(
            "level",
            *alias_exprs(
                cell=_grid_cell_key("level - 1"), child=_grid_cell_key("level")
            ),
        )
        .agg(
            *alias_exprs(
                points="count(*)",
                member="min(struct(site_x, site_y, site_z))",
                **bbox_exprs,
            )
        )
    )


def _descend_grid_level(candidates: DataFrame, child_cells: Lookup) -> DataFrame:
    bbox_distance = _euclidean_norm("greatest(min_{0} - {0}, {0} - max_{0}, 0D)")
    member_distance = _euclidean_norm("member.site_{0} - {0}")
    return (
        child_cells.join(candidates, ["cell"], "inner")
        .selectExpr(
            "name",
            "lat",
            "lon",
            *_AXES,
            "child",
            f"{bbox_distance} AS to_box",
            f"{member_distance} AS to_member",
        )
        .selectExpr("*", "min(to_member) OVER (PARTITION BY name) AS nearest_seen")
        .filter(f"to_box <= nearest_seen + {_ROUNDING_TOLERANCE}")
        .selectExpr("name", "lat", "lon", *_AXES, "child AS cell")
    )
