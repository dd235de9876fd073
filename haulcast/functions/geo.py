"""Geospatial SQL expressions. Coordinates are in degrees."""

from haulcast.functions.expressions import double

EARTH_RADIUS_MILES = 3958.7613


def great_circle_miles(from_lat: str, from_lon: str, to_lat: str, to_lon: str) -> str:
    """Return the haversine distance in miles: exactly 0 for identical points, null if any coordinate is null."""
    lat_term = f"pow(sin(radians({to_lat} - {from_lat}) * 0.5D), 2)"
    lon_term = f"pow(sin(radians({to_lon} - {from_lon}) * 0.5D), 2)"
    haversine = (
        f"{lat_term} + cos(radians({from_lat})) * cos(radians({to_lat})) * {lon_term}"
    )
    miles = f"{double(2 * EARTH_RADIUS_MILES)} * asin(sqrt(least(greatest({haversine}, 0D), 1D)))"
    return f"if({from_lat} + {from_lon} + {to_lat} + {to_lon} IS NULL, NULL, {miles})"


def unit_vector(lat: str, lon: str) -> dict[str, str]:
    """Return x, y and z on the unit sphere, where Euclidean distance preserves great-circle distance ordering."""
    return {
        "x": f"cos(radians({lat})) * cos(radians({lon}))",
        "y": f"cos(radians({lat})) * sin(radians({lon}))",
        "z": f"sin(radians({lat}))",
    }
