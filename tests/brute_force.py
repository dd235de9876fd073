"""Reference pandas implementation of the pricing model, fitted by least squares on the full design matrix."""

import re
from datetime import date

import numpy as np
import pandas as pd

from haulcast.models.features import MODEL_FEATURES
from haulcast.sources.schemas import LOAD_NUMERIC_COLUMNS


def real_day(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text or "")
            else None
        )
    except ValueError:
        return None


def to_pandas(rows):
    """Convert load rows to a pandas DataFrame, replacing infinite values with NaN."""
    loads = pd.DataFrame(rows)
    numeric_columns = [name for name in LOAD_NUMERIC_COLUMNS if name in loads]
    loads[numeric_columns] = (
        loads[numeric_columns].astype(float).replace([np.inf, -np.inf], np.nan)
    )
    return loads


def filter_valid_loads(rows, priced=True):
    loads = to_pandas(rows)
    loads["load_date"] = loads.load_date.map(real_day)
    return loads[
        loads.load_date.notna()
        & (loads.distance > 0)
        & (loads.posted_rate > 0 if priced else True)
    ]


def split(loads):
    is_training = loads.load_date < date(2025, 9, 1)
    return (
        loads[is_training],
        loads[~is_training & (loads.load_date < date(2025, 11, 1))],
    )


def great_circle_miles(lat1, lon1, lat2, lon2):
    """Compute great-circle distance from the chord length, independently of the library's formula."""

    def to_unit_vector(lat, lon):
        lat = np.radians(np.asarray(lat))
        lon = np.radians(np.asarray(lon))
        return np.stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=-1
        )

    return (
        2
        * 3958.7613
        * np.arcsin(
            np.linalg.norm(
                to_unit_vector(lat1, lon1) - to_unit_vector(lat2, lon2), axis=-1
            )
            / 2
        )
    )


def features(loads, training):
    """Build the model features for ``loads``, imputing missing values with statistics from ``training``."""
    dates = loads.load_date.astype("datetime64[s]").dt
    daily_market_mean = loads.load_date.map(
        training.groupby("load_date").market_index.mean()
    )
    weight = loads.weight.fillna(training.weight.median())
    market_index = loads.market_index.fillna(daily_market_mean).fillna(
        training.market_index.median()
    )
    direct_miles = great_circle_miles(
        loads.pickup_lat, loads.pickup_lon, loads.delivery_lat, loads.delivery_lon
    )
    dlat = loads.delivery_lat - loads.pickup_lat
    dlon = loads.delivery_lon - loads.pickup_lon
    log_distance = np.log1p(loads.distance)
    equipment_flags = [
        loads.equipment == equipment for equipment in ("Dry Van", "Reefer", "Flatbed")
    ]
    equipment_flags.append(sum(equipment_flags) == 0)
    columns = [
        *(loads.pickup_lat, loads.pickup_lon, loads.delivery_lat, loads.delivery_lon),
        *(
            loads.distance,
            weight,
            market_index,
            loads.quote_signal,
            loads.distance <= 0,
        ),
        *(
            loads.weight.isna(),
            loads.weight < 0,
            loads.weight >= 47500,
            loads.weight <= -47500,
        ),
        *(
            loads.weight,
            weight.abs(),
            loads.market_index.isna(),
            dates.weekday,
            dates.day,
            dates.dayofyear,
        ),
        *(
            log_distance,
            np.log1p(weight.clip(0)),
            weight.abs() / loads.distance,
            dlat,
            dlon,
            dlat.abs(),
            dlon.abs(),
        ),
        *(
            direct_miles,
            loads.distance / np.where(direct_miles == 0, np.nan, direct_miles),
            loads.distance - direct_miles,
        ),
        *(market_index * log_distance, weight.abs() * log_distance, *equipment_flags),
        *(
            flag * factor
            for flag in equipment_flags
            for factor in (log_distance, market_index)
        ),
    ]
    return pd.DataFrame(dict(zip(MODEL_FEATURES, columns, strict=True))).astype(float)


class Ridge:
    def __init__(self, training, alpha=0.01, kept=MODEL_FEATURES):
        self.training = training
        self.kept = list(kept)
        self.alpha = alpha
        raw_features = features(training, training)[self.kept]
        self.fills = raw_features.median().fillna(0)
        imputed = raw_features.fillna(self.fills)
        self.means = imputed.mean()
        self.scales = imputed.std(ddof=0).where(imputed.nunique() > 1, 1)
        self.design = self.scaled(training)
        self.labels = np.log1p(training.posted_rate.to_numpy())
        self.solve(np.ones(len(training)))

    def scaled(self, loads):
        imputed = features(loads, self.training)[self.kept].fillna(self.fills)
        return np.column_stack(
            [np.ones(len(loads)), (imputed - self.means) / self.scales]
        )

    def solve(self, sample_weights):
        penalty = np.sqrt(self.alpha) * np.eye(len(self.kept) + 1)[1:]
        sqrt_weights = np.sqrt(sample_weights)
        system = np.vstack([self.design * sqrt_weights[:, None], penalty])
        self.parameters = np.linalg.lstsq(
            system, np.append(self.labels * sqrt_weights, np.zeros(len(penalty)))
        )[0]

    def make_robust(self, threshold):
        for _ in range(300):
            self.solve(
                threshold
                / np.maximum(
                    np.abs(self.labels - self.design @ self.parameters), threshold
                )
            )
        return self

    def price(self, loads):
        return loads.assign(
            predicted_rate=np.maximum(np.expm1(self.scaled(loads) @ self.parameters), 1)
        )


def compute_error_metrics(priced, *metric_names):
    abs_error = (priced.posted_rate - priced.predicted_rate).abs()
    metrics = {
        "rows": lambda: len(priced),
        "mae": abs_error.mean,
        "rmse": lambda: np.sqrt((abs_error**2).mean()),
        "r2": lambda: 1 - (abs_error**2).mean() / priced.posted_rate.var(ddof=0),
        "mape": lambda: (100 * abs_error / priced.posted_rate.clip(1)).mean(),
        "actual_mean": priced.posted_rate.mean,
        "predicted_mean": priced.predicted_rate.mean,
    }
    return [metrics[name]() for name in metric_names]


def enrich_shipments(shipments, history_rows):
    """Add city coordinates and median market inputs from the load history to the shipments."""
    history = to_pandas(history_rows).sort_values("row_no")
    city_coords = {}
    for side in ("pickup", "delivery"):
        for city, lat, lon in (
            history[[side, f"{side}_lat", f"{side}_lon"]].dropna(subset=side).to_numpy()
        ):
            city_coords.setdefault(city, (lat, lon))
    loads = shipments.assign(
        market_index=history.market_index.median(),
        quote_signal=history.quote_signal.median(),
    )
    for side in ("pickup", "delivery"):
        loads[[f"{side}_lat", f"{side}_lon"]] = [
            city_coords.get(city, (np.nan, np.nan)) for city in loads[side]
        ]
    return loads
