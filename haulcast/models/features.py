"""The 43 model features. All are computed row-wise, and none depends on the target price."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from haulcast.functions.expressions import fitted, text
from haulcast.functions.geo import great_circle_miles
from haulcast.functions.values import finite_or_null
from haulcast.models.cleaning import (
    FILLED_COLUMNS,
    Cleaner,
    compute_medians_and_daily_means,
)
from haulcast.runtime import repartition_small_scan
from haulcast.sources.schemas import COORDINATE_COLUMNS
from haulcast.sources.tables import require_columns

# Equipment types with their own one-hot indicator; any other value is encoded as unknown.
EQUIPMENT_TYPES = {"dry_van": "Dry Van", "reefer": "Reefer", "flatbed": "Flatbed"}
IS_KNOWN_EQUIPMENT = (
    f"coalesce(equipment IN ({', '.join(map(text, EQUIPMENT_TYPES.values()))}), false)"
)

_EQUIPMENT_INDICATORS = {
    **{
        f"equipment_{name}": f"if(equipment = {text(label)}, 1, 0)"
        for name, label in EQUIPMENT_TYPES.items()
    },
    "equipment_unknown": f"if({IS_KNOWN_EQUIPMENT}, 0, 1)",
}
_EQUIPMENT_INTERACTIONS = {
    f"{indicator}_{factor}": f"{indicator} * {factor}"
    for indicator in _EQUIPMENT_INDICATORS
    for factor in ("log_distance", "market_index")
}
_BASE_LOAD_FEATURES = {
    "day_of_week": "weekday(load_date)",
    "day_of_month": "dayofmonth(load_date)",
    "day_of_year": "dayofyear(load_date)",
    "log_distance": "log1p(distance)",
    "log_weight": "log1p(greatest(weight, 0D))",
    "weight_distance_ratio": "weight_absolute / distance",
}
_LOAD_INTERACTIONS = {
    "market_distance_interaction": "market_index * log_distance",
    "weight_distance_interaction": "weight_absolute * log_distance",
}
_DIRECTION_FEATURES = {
    "latitude_difference": "delivery_lat - pickup_lat",
    "longitude_difference": "delivery_lon - pickup_lon",
    "latitude_difference_abs": "abs(delivery_lat - pickup_lat)",
    "longitude_difference_abs": "abs(delivery_lon - pickup_lon)",
    "haversine_distance": great_circle_miles(*COORDINATE_COLUMNS),
}
_DETOUR_FEATURES = {
    "distance_haversine_ratio": "try_divide(distance, haversine_distance)",
    "distance_haversine_difference": "distance - haversine_distance",
}

LOAD_FEATURES = (*_BASE_LOAD_FEATURES, *_LOAD_INTERACTIONS)
GEO_FEATURES = (*_DIRECTION_FEATURES, *_DETOUR_FEATURES)
EQUIPMENT_FEATURES = (*_EQUIPMENT_INDICATORS, *_EQUIPMENT_INTERACTIONS)
NUMERIC_INPUTS = (
    *COORDINATE_COLUMNS,
    "distance",
    "weight",
    "market_index",
    "quote_signal",
)
MODEL_INPUTS = (*NUMERIC_INPUTS, "equipment", "load_date")

# Column order of the feature matrix.
MODEL_FEATURES = (
    *NUMERIC_INPUTS,
    "distance_invalid",
    "weight_missing",
    "weight_negative",
    "weight_at_positive_cap",
    "weight_at_negative_cap",
    "weight_raw",
    "weight_absolute",
    "market_index_missing",
    *_BASE_LOAD_FEATURES,
    *GEO_FEATURES,
    *_LOAD_INTERACTIONS,
    *EQUIPMENT_FEATURES,
)
_NULLABLE_FEATURES = (*COORDINATE_COLUMNS, "quote_signal", *GEO_FEATURES)
MEDIAN_IMPUTED_COLUMNS = (*FILLED_COLUMNS, *_NULLABLE_FEATURES)


def prepare_training_data(training: DataFrame, *passthrough: str) -> DataFrame:
    """Select the columns needed for training and repartition small scans for the repeated passes of a fit."""
    return repartition_small_scan(
        training.selectExpr(*passthrough, *MODEL_INPUTS, "posted_rate")
    )


def _with_derived_columns(
    loads: DataFrame, *projections: Mapping[str, str]
) -> DataFrame:
    for projection in projections:
        loads = loads.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in projection.items())
        )
    return loads


def with_geo_features(loads: DataFrame) -> DataFrame:
    """Add direction, great-circle distance and road detour features, which do not require cleaned input."""
    return _with_derived_columns(loads, _DIRECTION_FEATURES, _DETOUR_FEATURES)


def with_features(loads: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Clean valid loads and add all model features. Raises if a required input column is missing."""
    require_columns(loads, MODEL_INPUTS, "the input of the model features")
    return _with_derived_columns(
        cleaner.clean(loads),
        _BASE_LOAD_FEATURES | _DIRECTION_FEATURES | _EQUIPMENT_INDICATORS,
        _LOAD_INTERACTIONS | _DETOUR_FEATURES | _EQUIPMENT_INTERACTIONS,
    )


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessing that transforms a valid load into a feature vector with no missing values.

    ``fills`` holds the training median of each feature that can still be null after cleaning.
    """

    cleaner: Cleaner
    fills: dict[str, float]

    @classmethod
    def of(
        cls, medians: Mapping[str, float | None], daily_means: dict[date, float]
    ) -> "Preparation":
        """Build from ``MEDIAN_IMPUTED_COLUMNS`` medians and daily market means. All-null features are imputed with 0."""
        fill_values = {
            feature: medians[feature] or 0.0 for feature in _NULLABLE_FEATURES
        }
        return cls(
            Cleaner.of(medians, daily_means),
            fill_values | {"weight_raw": medians["weight"]},
        )

    def filled(self, feature: str) -> str:
        """Return a SQL expression that imputes nulls in a feature produced by ``with_features``."""
        return (
            f"coalesce({feature}, {fitted(self.fills[feature])})"
            if feature in self.fills
            else feature
        )

    def matrix(self, loads: DataFrame, *passthrough: str) -> DataFrame:
        """Select the ``passthrough`` expressions, then the imputed features as doubles in ``MODEL_FEATURES`` order."""
        features = (
            f"double({self.filled(feature)}) AS {feature}" for feature in MODEL_FEATURES
        )
        return with_features(loads, self.cleaner).selectExpr(*passthrough, *features)


def fit_preparation(training: DataFrame) -> Preparation:
    """Fit the cleaner and feature imputation together, since the nullable features do not depend on cleaning."""
    return Preparation.of(
        *compute_medians_and_daily_means(
            select_preparation_inputs(training), MEDIAN_IMPUTED_COLUMNS
        )
    )


def select_preparation_inputs(training: DataFrame, *passthrough: str) -> DataFrame:
    """Select ``load_date`` and the ``MEDIAN_IMPUTED_COLUMNS``, with values that are finite or null."""
    geo_exprs = (f"{finite_or_null(feature)} AS {feature}" for feature in GEO_FEATURES)
    return with_geo_features(training).selectExpr(
        *passthrough, "load_date", *NUMERIC_INPUTS, *geo_exprs
    )
