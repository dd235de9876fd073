"""Market regions: weighted k-means over pickup coordinates, in degrees."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from haulcast.errors import DataQualityError
from haulcast.functions.expressions import array, double, alias_exprs

_TOLERANCE_DEGREES = 1e-3
_MAX_ITERATIONS = 300


@dataclass(frozen=True)
class Regions:
    """Region centroids as (lon, lat), in ascending order. A region's number is the index of its centroid."""

    centres: tuple[tuple[float, float], ...]

    def assign(
        self, points: DataFrame, lat: str = "lat", lon: str = "lon"
    ) -> DataFrame:
        """Add the nearest centroid's ``region_no``, ``centre_lat`` and ``centre_lon``; null without coordinates."""
        sq_distances = array(
            f"pow({lon} - {double(x)}, 2) + pow({lat} - {double(y)}, 2)"
            for x, y in self.centres
        )
        lons, lats = (
            array(double(centroid[axis]) for centroid in self.centres)
            for axis in (0, 1)
        )
        return (
            points.selectExpr("*", f"CAST({sq_distances} AS array<double>) AS _gaps")
            .selectExpr(
                *points.columns,
                "int(array_position(_gaps, array_min(_gaps))) - 1 AS region_no",
            )
            .selectExpr(
                "*",
                f"double({lats}[region_no]) AS centre_lat",
                f"double({lons}[region_no]) AS centre_lon",
            )
        )


def fit_regions(points: DataFrame, k: int, seed: int = 42) -> Regions:
    """Cluster distinct points (``lat``, ``lon``, ``load_count``) into ``k`` regions, or one per point if fewer."""
    first_points = points.select("lon", "lat").take(k + 1)
    if len(first_points) <= k:
        return Regions(tuple(sorted(map(tuple, first_points))))
    features_df = points.select(
        array_to_vector(F.array("lon", "lat")).alias("features"), "load_count"
    )
    kmeans = KMeans(
        k=k,
        weightCol="load_count",
        seed=seed,
        tol=_TOLERANCE_DEGREES / 10,
        maxIter=_MAX_ITERATIONS,
    )
    centroids = [
        tuple(centroid.tolist())
        for centroid in kmeans.fit(features_df).clusterCenters()
    ]
    return refine_centroids(points, Regions(tuple(sorted(centroids))), k)


def refine_centroids(points: DataFrame, regions: Regions, k: int) -> Regions:
    """Run weighted Lloyd iterations until convergence, reseeding empty clusters, which MLlib may leave."""
    means = alias_exprs(
        lon="sum(lon * load_count) / sum(load_count)",
        lat="sum(lat * load_count) / sum(load_count)",
    )
    distance = expr("hypot(lon - centre_lon, lat - centre_lat)")
    for _ in range(_MAX_ITERATIONS):
        assigned_df = regions.assign(points)
        centroids = (
            assigned_df.groupBy("centre_lon", "centre_lat")
            .agg(*means)
            .withColumn("shift", distance)
            .collect()
        )
        if len(centroids) < k:
            centroids += assigned_df.orderBy(distance.desc(), "lon", "lat").take(
                k - len(centroids)
            )
        elif all(centroid.shift <= _TOLERANCE_DEGREES for centroid in centroids):
            return regions
        regions = Regions(
            tuple(sorted((centroid.lon, centroid.lat) for centroid in centroids))
        )
    raise DataQualityError(
        f"the regions did not settle within {_MAX_ITERATIONS} iterations"
    )
