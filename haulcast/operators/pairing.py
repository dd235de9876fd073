"""Error sums over all offer-outcome pairs for the same load within a time window.

Loads with few events are joined directly. A skewed load would produce a quadratic number of pairs in a single
task, so its sums are computed from running totals without materializing the pairs.
"""

from pyspark.sql import DataFrame

from haulcast.functions.expressions import alias_exprs, records
from haulcast.operators.joins import Lookup
from haulcast.operators.metrics import percentage_weight
from haulcast.operators.ordering import with_running_totals
from haulcast.operators.reshape import union_all

DIRECT_PAIRS_PER_LOAD = 4096
ERROR_SUMS = ("pair_count", "absolute_sum", "squared_sum", "percentage_sum")


def compute_pair_error_sums(
    offers: DataFrame, outcomes: DataFrame, window: int, group_col: str
) -> DataFrame:
    """Compute ``ERROR_SUMS`` grouped by the offers' ``group_col``, omitting groups with no pairs.

    Both inputs need ``load_id``, an integer timestamp ``at`` and a ``rate``. An outcome matches an offer if it
    occurs between 0 and ``window`` time units later, inclusive.
    """
    events = union_all(
        [
            offers.selectExpr("load_id", "true AS offered"),
            outcomes.selectExpr("load_id", "false AS offered"),
        ]
    )
    pair_counts = events.groupBy("load_id").agg(
        *alias_exprs(pairs="double(count_if(offered)) * count_if(NOT offered)")
    )
    skew_flags = Lookup.of(
        pair_counts.filter("pairs > 0").selectExpr(
            "load_id", f"pairs > {DIRECT_PAIRS_PER_LOAD} AS crowded"
        )
    )
    offers, outcomes = (
        skew_flags.join(df, ["load_id"], "inner") for df in (offers, outcomes)
    )
    partial_sums = [
        _sum_errors_by_join(
            offers.filter("NOT crowded"),
            outcomes.filter("NOT crowded"),
            window,
            group_col,
        )
    ]
    if not skew_flags.table.filter("crowded").isEmpty():
        partial_sums.append(
            _sum_errors_by_running_totals(
                offers.filter("crowded"), outcomes.filter("crowded"), window, group_col
            )
        )
    return merge_error_sums(union_all(partial_sums), group_col).filter("pair_count > 0")


def merge_error_sums(parts: DataFrame, group_col: str) -> DataFrame:
    """Merge partial ``ERROR_SUMS`` into totals per group."""
    return parts.groupBy(group_col).agg(
        *alias_exprs(**{name: f"sum({name})" for name in ERROR_SUMS})
    )


def _sum_errors_by_join(
    offers: DataFrame, outcomes: DataFrame, window: int, group_col: str
) -> DataFrame:
    actuals = outcomes.selectExpr("load_id", "at AS outcome_at", "rate AS actual")
    return (
        offers.join(actuals, "load_id")
        .filter(f"outcome_at BETWEEN at AND at + {window}")
        .selectExpr(
            group_col,
            "1L AS pair_count",
            "abs(actual - rate) AS absolute_sum",
            "pow(actual - rate, 2) AS squared_sum",
            f"abs(actual - rate) * {percentage_weight('actual')} AS percentage_sum",
        )
    )


def _sum_errors_by_running_totals(
    offers: DataFrame, outcomes: DataFrame, window: int, group_col: str
) -> DataFrame:
    """Sum errors by splitting each offer's window into aligned power-of-two intervals, at most two per length.

    Within an interval, offers and outcomes are sorted by rate. The outcome totals below and above an
    offer's rate then give its summed absolute error without a pairwise comparison.
    """
    levels_expr = f"explode(sequence(0, {window.bit_length()})) AS level"
    sum_terms = {
        "events": "1L",
        "rates": "rate",
        "squares": "rate * rate",
        "weights": percentage_weight("rate"),
        "weighted": f"rate * {percentage_weight('rate')}",
    }
    offer_intervals = (
        offers.selectExpr("*", levels_expr)
        .selectExpr(
            "*",
            "-shiftright(-at, level) AS opening",
            f"shiftright(at + {window} + 1, level) AS closing",
        )
        .selectExpr(
            "*",
            records(
                [
                    {"edge": "opening", "cell": "opening"},
                    {"edge": "closing", "cell": "closing - 1"},
                ]
            ),
        )
        .filter("opening < closing AND (edge & 1) = 1")
        .selectExpr(
            "load_id",
            "level",
            "cell",
            "rate",
            group_col,
            *(f"0 AS {name}" for name in sum_terms),
        )
    )
    outcome_intervals = outcomes.selectExpr("*", levels_expr).selectExpr(
        "load_id",
        "level",
        "shiftright(at, level) AS cell",
        "rate",
        *(f"{expr} AS {name}" for name, expr in sum_terms.items()),
    )
    totals = with_running_totals(
        union_all([offer_intervals, outcome_intervals]),
        ["load_id", "level", "cell"],
        ["rate"],
        list(sum_terms),
    )
    above_minus_below = {
        name: f"({name}_total - 2 * {name}_through)" for name in sum_terms
    }
    return totals.filter("events = 0").selectExpr(
        group_col,
        "events_total AS pair_count",
        f"abs({above_minus_below['rates']} - rate * {above_minus_below['events']}) AS absolute_sum",
        "abs(squares_total - 2 * rate * rates_total + rate * rate * events_total) AS squared_sum",
        f"abs({above_minus_below['weighted']} - rate * {above_minus_below['weights']}) AS percentage_sum",
    )
