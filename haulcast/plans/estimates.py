"""Sketch-based versions of the exact reports that trade a small, known error for much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from haulcast.functions.expressions import array, alias_exprs
from haulcast.models.screening import get_loads_with_rate_per_mile, with_finite_numbers
from haulcast.operators.correlation import approx_spearman
from haulcast.operators.reshape import union_labelled
from haulcast.operators.sketches import (
    approx_distinct,
    approx_frequent,
    approx_quantiles,
    quantile_sketches,
)
from haulcast.plans.exploration import CORRELATED_MEASURES
from haulcast.plans.preparation import history_features
from haulcast.sources.releases import publishing
from haulcast.sources.schemas import LOAD_NUMERIC_COLUMNS, LOAD_TABLES, ROUTE_KEYS
from haulcast.sources.tables import read_table, read_tables

_PERCENTILES = (1, 25, 50, 75, 99)

# A sketch of this size takes at most about 25 kB and has a rank error of about 0.25%.
_ROLLUP_SKETCH_SIZE = 1024


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles, p1 and p99 of each numeric load column in a single pass, within 0.1% rank error."""
    levels = [percent / 100 for percent in _PERCENTILES]
    summaries = {}
    for name, loads in read_tables(spark, data_dir, LOAD_TABLES).items():
        numeric_df = loads.select(
            *(column for column in LOAD_NUMERIC_COLUMNS if column in loads.columns)
        )
        summaries[name] = approx_quantiles(with_finite_numbers(numeric_df), levels)
    return (
        union_labelled(summaries)
        .selectExpr(
            "*",
            f"posexplode({array(map(str, _PERCENTILES))}) AS (place, percent_level)",
        )
        .selectExpr(
            "dataset",
            "column_name",
            "percent_level",
            "value_count",
            "estimates[place] AS estimate",
        )
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each feature column to within 5%, using one small sketch per column."""
    features = history_features(read_table(spark, data_dir, "load_history"))
    return approx_distinct(features).withColumnRenamed("column_name", "feature")


def approx_rate_rollups(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a small rate-per-mile sketch for each origin and month, and estimate medians from the sketches alone."""
    loads = get_loads_with_rate_per_mile(
        read_table(spark, data_dir, "load_history")
    ).dropna(subset=["pickup", "rate_per_mile"])
    monthly_rates = loads.selectExpr(
        "pickup", "trunc(load_date, 'month') AS month", "rate_per_mile"
    )
    with publishing(spark, output_dir) as release:
        sketches = quantile_sketches(
            monthly_rates, ["pickup", "month"], "rate_per_mile", _ROLLUP_SKETCH_SIZE
        )
        stored_sketches = release.write_table("monthly_sketches", sketches)
    month_expr = "date_format(month, 'yyyy-MM')"
    quarter_expr = "date_format(month, 'yyyy') || '-Q' || quarter(month)"
    return roll_up_medians(stored_sketches, [month_expr, quarter_expr, "'all'"])


def roll_up_medians(monthly_sketches: DataFrame, period_exprs: list[str]) -> DataFrame:
    """Merge sketches to estimate medians per origin and period. Each expression maps ``month`` to a period name."""
    estimate = f"kll_sketch_get_quantile_double(kll_merge_agg_double(sketch, {_ROLLUP_SKETCH_SIZE}), 0.5D)"
    return (
        monthly_sketches.selectExpr(
            "*", f"explode({array(period_exprs)}) AS period_name"
        )
        .groupBy("pickup", "period_name")
        .agg(*alias_exprs(load_count="sum(row_count)", median_estimate=estimate))
    )


def approx_frequent_routes(
    spark: SparkSession, data_dir: str, *, share: float = 0.0015
) -> DataFrame:
    """Find routes whose estimated fraction of historical loads is at least ``share``, in a single pass."""
    frequent_routes = approx_frequent(
        read_table(spark, data_dir, "load_history"), ROUTE_KEYS, share
    )
    return frequent_routes.toDF(*ROUTE_KEYS, "estimated_loads", "total_loads")


def approx_spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Spearman rank correlations between the price and its numeric predictors, to within 0.01."""
    return approx_spearman(
        get_loads_with_rate_per_mile(
            read_table(spark, data_dir, "load_history")
        ).select(*CORRELATED_MEASURES)
    )
