"""Market rate analytics by lane. A lane is an ordered pair of pickup and delivery cities."""

from pyspark.sql import DataFrame, SparkSession

from haulcast.functions.expressions import double, alias_exprs
from haulcast.functions.months import SCENARIO_MONTH, Month
from haulcast.models.screening import get_loads_with_rate_per_mile, usable_loads
from haulcast.operators.comparables import find_nearest_earlier_loads
from haulcast.operators.joins import Lookup
from haulcast.operators.quantiles import median, quartiles, summarise
from haulcast.plans.scoring import checked_prices, scenario_pricing
from haulcast.runtime import materialize, run_concurrently
from haulcast.sources.releases import publishing
from haulcast.sources.schemas import COORDINATE_COLUMNS, LOAD_TABLES, ROUTE_KEYS
from haulcast.sources.tables import read_table, read_tables

_LANE_EQUIPMENT_KEYS = [*ROUTE_KEYS, "equipment"]


def lane_rate_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median rate and rate-per-mile quartiles for each lane and equipment type."""
    return summarise(
        get_loads_with_rate_per_mile(
            read_table(spark, data_dir, "load_history")
        ).dropna(subset=_LANE_EQUIPMENT_KEYS),
        _LANE_EQUIPMENT_KEYS,
        load_count="count(*)",
        last_date="max(load_date)",
        median_rate=median("posted_rate"),
        **quartiles("rate_per_mile", "per_mile_"),
    )


def lane_rate_calendar(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    month: Month = SCENARIO_MONTH,
    min_loads: int = 5,
) -> DataFrame:
    """Publish the month's daily predicted rates for a median shipment on each lane with at least ``min_loads`` loads."""
    loads = get_loads_with_rate_per_mile(
        read_table(spark, data_dir, "load_history")
    ).dropna(subset=_LANE_EQUIPMENT_KEYS)

    def build_median_shipments() -> DataFrame:
        lane_stats = summarise(
            loads,
            _LANE_EQUIPMENT_KEYS,
            load_count="count(*)",
            distance=median("distance"),
            weight=median("weight"),
        )
        return materialize(lane_stats.filter(f"load_count >= {min_loads}"))

    (model, defaults), shipments = run_concurrently(
        spark,
        lambda: scenario_pricing(spark, data_dir, model_dir),
        build_median_shipments,
    )
    daily_shipments = defaults.complete(shipments).selectExpr(
        "*", f"explode({month.days()}) AS load_date"
    )
    calendar = checked_prices(
        model.price(daily_shipments).select(
            *_LANE_EQUIPMENT_KEYS, "load_date", "distance", "weight", "predicted_rate"
        )
    )
    with publishing(spark, output_dir) as release:
        return release.write_table("lane_rate_calendar", calendar)


def matched_lane_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained monthly price index over matched lanes, to separate price changes from load mix changes.

    Each month's ratio is the geometric mean of the changes in median rate per mile for lanes also present in the
    previous month, weighted by their load count across both months. Window inputs are pre-aggregated to one row
    per month, or per lane and month.
    """
    loads = get_loads_with_rate_per_mile(
        read_table(spark, data_dir, "load_history")
    ).dropna(subset=_LANE_EQUIPMENT_KEYS)
    loads_with_month = loads.selectExpr("*", "left(string(load_date), 7) AS load_month")
    lane_window = (
        f"OVER (PARTITION BY {', '.join(_LANE_EQUIPMENT_KEYS)} ORDER BY load_month)"
    )
    lane_changes = summarise(
        loads_with_month,
        [*_LANE_EQUIPMENT_KEYS, "load_month"],
        loads="count(*)",
        rate=median("rate_per_mile"),
    ).selectExpr(
        "*",
        f"lag(load_month) {lane_window} AS since",
        f"loads + lag(loads) {lane_window} AS weight",
        f"ln(rate) - ln(lag(rate) {lane_window}) AS change",
    )
    month_pair_changes = lane_changes.groupBy("load_month", "since").agg(
        *alias_exprs(
            loads="sum(loads)",
            lanes="count(*)",
            change="sum(weight * change) / sum(weight)",
        )
    )
    monthly_stats = month_pair_changes.groupBy("load_month").agg(
        *alias_exprs(load_count="sum(loads)", link="max(struct(since, lanes, change))")
    )
    monthly_change_expr = "if(link.since = lag(load_month) OVER (ORDER BY load_month), link, NULL) AS step"
    return monthly_stats.selectExpr("*", monthly_change_expr).selectExpr(
        "load_month",
        "load_count",
        "coalesce(step.lanes, 0) AS matched_lanes",
        "exp(step.change) AS price_ratio",
        "100 * exp(sum(coalesce(step.change, 0)) OVER (ORDER BY load_month)) AS price_index",
    )


def comparable_loads(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """For each new load, find the nearest earlier loads with the same equipment type and their implied rates."""
    history, loads = read_tables(spark, data_dir, LOAD_TABLES).values()
    required_cols = ["row_no", "load_date", "equipment", *COORDINATE_COLUMNS]
    candidates = (
        get_loads_with_rate_per_mile(history)
        .select(*required_cols, "rate_per_mile")
        .dropna(subset=required_cols)
    )
    return find_nearest_earlier_loads(
        usable_loads(loads).select(*required_cols, "distance").dropna(),
        candidates,
        count,
    ).selectExpr(
        "row_no",
        "place",
        "other.row_no AS history_row_no",
        "other.load_date AS history_date",
        "gap_miles",
        "other.rate_per_mile * distance AS implied_rate",
    )


def rate_outliers(
    spark: SparkSession, data_dir: str, *, low: float = 1.0, high: float = 5.0
) -> DataFrame:
    """Return rate-per-mile outliers with their lane's median, to distinguish data errors from expensive lanes."""
    loads = get_loads_with_rate_per_mile(read_table(spark, data_dir, "load_history"))
    outliers = loads.filter(
        f"rate_per_mile < {double(low)} OR rate_per_mile > {double(high)}"
    )
    outlier_lane_loads = Lookup.of(outliers.select(*ROUTE_KEYS).distinct()).join(
        loads, ROUTE_KEYS, "semi", nulls_match=True
    )
    lane_stats = summarise(
        outlier_lane_loads,
        ROUTE_KEYS,
        lane_loads="count(*)",
        lane_median=median("rate_per_mile"),
    )
    return (
        Lookup.of(lane_stats)
        .join(outliers, ROUTE_KEYS, "inner", nulls_match=True)
        .selectExpr(
            "row_no",
            "load_id",
            f"if(rate_per_mile > {double(high)}, 'high', 'low') AS direction",
            "rate_per_mile",
            "lane_loads",
            "lane_median",
            "try_divide(rate_per_mile, lane_median) AS times_median",
        )
    )


def lane_target_encoding(
    spark: SparkSession, data_dir: str, *, smoothing: float = 20.0
) -> DataFrame:
    """Target-encode each load's lane as its historical mean rate per mile, smoothed towards the global prior mean.

    Only strictly earlier days are used, to prevent target leakage. The running sums are computed over one row per
    lane and day, so window partition size is bounded by the number of days regardless of lane volume.
    """
    loads = get_loads_with_rate_per_mile(read_table(spark, data_dir, "load_history"))
    keys = [*ROUTE_KEYS, "load_date"]
    prior_days_window = "OVER (PARTITION BY pickup, delivery ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    lane_running_totals = (
        _aggregate_rates(loads, keys)
        .selectExpr(
            *keys,
            f"sum(loads) {prior_days_window} AS lane_loads",
            f"sum(total) {prior_days_window} AS lane_total",
        )
        .filter("lane_loads > 0")
    )
    lane_lookup, prior_lookup = run_concurrently(
        spark, lambda: Lookup.of(lane_running_totals), lambda: _prior_mean_rates(loads)
    )
    prior_weight = double(smoothing)
    loads_with_totals = lane_lookup.join(
        loads.select("row_no", *keys), keys, nulls_match=True
    )
    return prior_lookup.join(
        loads_with_totals.fillna({"lane_loads": 0, "lane_total": 0.0}), ["load_date"]
    ).selectExpr(
        "row_no",
        "lane_loads",
        "prior_mean",
        f"try_divide(lane_total + {prior_weight} * prior_mean, lane_loads + {prior_weight}) AS encoded_rate",
    )


def _aggregate_rates(loads: DataFrame, keys: list[str]) -> DataFrame:
    return loads.groupBy(*keys).agg(
        *alias_exprs(loads="count(*)", total="coalesce(sum(rate_per_mile), 0D)")
    )


def _prior_mean_rates(loads: DataFrame) -> Lookup:
    """Build a lookup from load date to the mean rate per mile over all earlier dates. The first date has no mean."""
    prior_days_window = (
        "OVER (ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    daily_totals = _aggregate_rates(loads, ["load_date"])
    return Lookup.of(
        daily_totals.selectExpr(
            "load_date",
            f"sum(total) {prior_days_window} / sum(loads) {prior_days_window} AS prior_mean",
        )
    )
