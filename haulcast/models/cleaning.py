"""Imputation and data quality flags for weight and market index, fitted on training loads only."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import avg

from haulcast.errors import DataQualityError
from haulcast.functions.expressions import fitted
from haulcast.operators.joins import Lookup
from haulcast.operators.quantiles import median, summarise
from haulcast.runtime import create_local_df, run_concurrently

WEIGHT_CAP_POUNDS = 47_500
FILLED_COLUMNS = ("weight", "market_index")
_BYTES_PER_DAY = 32

# Flags are evaluated on the raw values, before imputation.
FLAGS = {
    "distance_invalid": "distance <= 0",
    "weight_missing": "weight IS NULL",
    "weight_negative": "weight < 0",
    "weight_at_positive_cap": f"weight >= {WEIGHT_CAP_POUNDS}",
    "weight_at_negative_cap": f"weight <= -{WEIGHT_CAP_POUNDS}",
    "market_index_missing": "market_index IS NULL",
}


@dataclass(frozen=True)
class Cleaner:
    """Fitted imputation values. ``daily_market_index`` has one entry per calendar day, regardless of load count."""

    weight_median: float
    market_index_median: float
    daily_market_index: dict[date, float]

    @classmethod
    def of(
        cls, medians: Mapping[str, float | None], daily_means: dict[date, float]
    ) -> "Cleaner":
        """Build a cleaner, raising ``DataQualityError`` if weight or market_index is entirely null."""
        for column in FILLED_COLUMNS:
            if medians[column] is None:
                raise DataQualityError(
                    f"the training loads have no {column} value to learn from"
                )
        return cls(medians["weight"], medians["market_index"], daily_means)

    def daily_table(self, spark: SparkSession) -> DataFrame:
        return create_local_df(
            spark,
            self.daily_market_index.items(),
            "load_date date, market_index_mean double",
        )

    def clean(self, loads: DataFrame) -> DataFrame:
        """Impute ``weight`` and ``market_index`` for valid loads and add row-level data quality flags."""
        weight_expr = f"coalesce(weight, {fitted(self.weight_median)})"
        column_exprs = {
            **{name: name for name in loads.columns},
            "weight": weight_expr,
            "market_index": f"coalesce(market_index, market_index_mean, {fitted(self.market_index_median)})",
            "weight_raw": "weight",
            "weight_absolute": f"abs({weight_expr})",
            **{flag: f"if({condition}, 1, 0)" for flag, condition in FLAGS.items()},
        }
        daily_lookup = Lookup(
            self.daily_table(loads.sparkSession),
            _BYTES_PER_DAY * len(self.daily_market_index),
        )
        return daily_lookup.join(loads, ["load_date"]).selectExpr(
            *(f"{expr} AS {name}" for name, expr in column_exprs.items())
        )

    def to_document(self) -> dict[str, Any]:
        return {
            "weight_median": self.weight_median,
            "market_index_median": self.market_index_median,
            "daily_market_index": {
                load_date.isoformat(): mean
                for load_date, mean in self.daily_market_index.items()
            },
        }

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> "Cleaner":
        daily_means = {
            date.fromisoformat(load_date): mean
            for load_date, mean in document["daily_market_index"].items()
        }
        return cls(
            document["weight_median"], document["market_index_median"], daily_means
        )


def fit_cleaner(training: DataFrame) -> Cleaner:
    """Fit imputation values on valid loads. Raises ``DataQualityError`` if weight or market_index is entirely null."""
    return Cleaner.of(*compute_medians_and_daily_means(training, FILLED_COLUMNS))


def compute_medians_and_daily_means(
    training: DataFrame, columns: Sequence[str]
) -> tuple[Row, dict[date, float]]:
    """Compute the column medians and daily market index means concurrently."""
    median_aggs = {column: median(column) for column in columns}
    medians, daily_means = run_concurrently(
        training.sparkSession,
        lambda: summarise(training, **median_aggs).first(),
        lambda: compute_daily_market_means(training),
    )
    return medians, daily_means


def compute_daily_market_means(training: DataFrame) -> dict[date, float]:
    """Return the mean market index per day, sorted by date. Days with only nulls are omitted."""
    means = training.groupBy("load_date").agg(avg("market_index").alias("mean"))
    return dict(sorted(means.filter("mean IS NOT NULL").collect()))
