"""City coordinates, market region clustering and city-level price effects."""

from pyspark.sql import DataFrame, SparkSession

from haulcast.functions.expressions import alias_exprs
from haulcast.functions.values import finite_or_null
from haulcast.models.cities import city_points
from haulcast.models.city_effects import fit_city_effects
from haulcast.models.regions import Regions, fit_regions
from haulcast.models.screening import usable_loads
from haulcast.operators.nearest import find_nearest_points
from haulcast.plans.training import final_model
from haulcast.runtime import materialize, run_concurrently
from haulcast.sources.releases import publishing, require_release
from haulcast.sources.schemas import ROUTE_KEYS
from haulcast.sources.tables import read_table


def city_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city-to-coordinates lookup table used for scenario pricing."""
    return city_points(read_table(spark, data_dir, "load_history")).drop("load_count")


def nearest_known_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest known city for each city that appears in the new loads but not in the history."""
    known_cities, scoring_cities = run_concurrently(
        spark,
        lambda: materialize(city_coordinates(spark, data_dir)),
        lambda: materialize(city_points(read_table(spark, data_dir, "loads_to_score"))),
    )
    unseen_cities = materialize(scoring_cities.join(known_cities, "city", "anti"))
    nearest = find_nearest_points(
        *(
            cities.selectExpr("city AS name", "lat", "lon")
            for cities in (unseen_cities, known_cities)
        )
    )
    return unseen_cities.select("city", "load_count").join(
        nearest.toDF("city", "nearest_city", "miles"), "city", "left"
    )


def market_regions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    region_count: int = 12,
) -> DataFrame:
    """Cluster pickup points into regions, weighted by load count, and save the centroids for assigning new points."""
    history = read_table(spark, data_dir, "load_history")
    pickup_coords = history.select(
        *alias_exprs(lat=finite_or_null("pickup_lat"), lon=finite_or_null("pickup_lon"))
    ).dropna()
    points = materialize(
        pickup_coords.groupBy("lat", "lon").agg(*alias_exprs(load_count="count(*)"))
    )
    regions = fit_regions(points, region_count)
    with publishing(spark, output_dir) as release:
        release.write_json(
            "regions", [{"lon": lon, "lat": lat} for lon, lat in regions.centres]
        )
    return regions.assign(points).withColumnsRenamed(
        {"lat": "pickup_lat", "lon": "pickup_lon"}
    )


def load_regions(spark: SparkSession, regions_dir: str) -> Regions:
    """Load the centroids that ``market_regions`` saved in ``regions_dir``."""
    centres = require_release(spark, regions_dir, "regions").read_json("regions")
    return Regions(tuple((centre["lon"], centre["lat"]) for centre in centres))


def city_rate_effects(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    penalty: float = 10.0,
) -> DataFrame:
    """Estimate each city's origin and destination effects from the model's log-price residuals."""
    loads = usable_loads(read_table(spark, data_dir, "load_history")).dropna(
        subset=list(ROUTE_KEYS)
    )
    predictions = final_model(spark, data_dir, model_dir).price(loads)
    residuals = predictions.selectExpr(
        *ROUTE_KEYS, "log1p(posted_rate) - log1p(predicted_rate) AS residual"
    )
    effects, convergence = fit_city_effects(residuals, penalty)
    with publishing(spark, output_dir) as release:
        release.announce("convergence", convergence._asdict())
        return release.write_table("city_effects", effects)
