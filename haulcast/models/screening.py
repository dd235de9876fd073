"""Load validation for training and pricing, and the time-based training/holdout split."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from haulcast.errors import DataQualityError
from haulcast.functions.expressions import day, alias_exprs, text
from haulcast.functions.values import finite_or_null, is_positive, real_day
from haulcast.sources.releases import DraftRelease
from haulcast.sources.schemas import LOAD_NUMERIC_COLUMNS

RATE_PER_MILE = finite_or_null("try_divide(posted_rate, distance)")


def _get_validation_rules(loads: DataFrame) -> dict[str, str]:
    """Map each violation name to the SQL predicate a valid load satisfies. Unlabelled loads skip the rate check."""
    return {
        "bad_date": f"{real_day('load_date')} IS NOT NULL",
        "bad_distance": is_positive("distance"),
        "bad_rate": (
            is_positive("posted_rate") if "posted_rate" in loads.columns else "true"
        ),
    }


def is_valid_load(loads: DataFrame) -> str:
    """Return a SQL predicate that checks all validation rules and never evaluates to null."""
    return f"({' AND '.join(_get_validation_rules(loads).values())})"


def filter_valid_loads(
    loads: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return the valid rows unchanged, optionally limited to the date range ``[start, end)``.

    Valid ISO dates sort lexicographically, so the range filter uses the raw string column to allow predicate pushdown.
    """
    if start is not None:
        loads = loads.filter(f"load_date >= {text(start.isoformat())}")
    if end is not None:
        loads = loads.filter(f"load_date < {text(end.isoformat())}")
    return loads.filter(is_valid_load(loads))


def with_finite_numbers(loads: DataFrame) -> DataFrame:
    """Replace NaN and infinite values in the numeric load columns with null."""
    return loads.selectExpr(
        *(
            (
                f"{finite_or_null(name)} AS {name}"
                if name in LOAD_NUMERIC_COLUMNS
                else name
            )
            for name in loads.columns
        )
    )


def usable_loads(
    loads: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return the valid loads with ``load_date`` cast to DATE and every numeric value finite or null."""
    conversions = {
        name: finite_or_null(name)
        for name in LOAD_NUMERIC_COLUMNS
        if name not in ("distance", "posted_rate")
    }
    conversions["load_date"] = "try_cast(load_date AS DATE)"
    select_exprs = (
        f"{conversions.get(name, name)} AS {name}" for name in loads.columns
    )
    return filter_valid_loads(loads, start, end).selectExpr(*select_exprs)


def get_loads_with_rate_per_mile(history: DataFrame) -> DataFrame:
    """Return valid historical loads with ``rate_per_mile``, which derives from the label and is never a feature."""
    return usable_loads(history).selectExpr("*", f"{RATE_PER_MILE} AS rate_per_mile")


def filter_invalid_loads(loads: DataFrame) -> DataFrame:
    """Return the invalid rows with their original columns and one violation flag per rule."""
    flags = (
        f"NOT ({rule}) AS {violation}"
        for violation, rule in _get_validation_rules(loads).items()
    )
    return loads.filter(f"NOT {is_valid_load(loads)}").selectExpr("*", *flags)


def require_valid_loads(tables: Mapping[str, DataFrame]) -> None:
    """Raise ``DataQualityError`` with violation counts per table and rule if any load is invalid."""
    errors = []
    for table_name, loads in tables.items():
        count_exprs = {
            violation: f"count_if(NOT ({rule}))"
            for violation, rule in _get_validation_rules(loads).items()
        }
        counts = loads.agg(*alias_exprs(**count_exprs)).first().asDict()
        if any(counts.values()):
            errors.append(
                f"{table_name} has unusable rows: {', '.join(f'{k}={n}' for k, n in counts.items())}"
            )
    if errors:
        raise DataQualityError("; ".join(errors))


def quarantine(
    release: DraftRelease, loads: DataFrame, table_name: str, strict: bool
) -> None:
    """Write invalid loads to a quarantine table in the release. In strict mode, raise if there are any."""
    if strict:
        require_valid_loads({table_name: loads})
    release.meanwhile(
        release.write_table, f"{table_name}_quarantine", filter_invalid_loads(loads)
    )


@dataclass(frozen=True)
class TimeSplit:
    """A split that trains on loads before ``holdout_start`` and evaluates on ``[holdout_start, holdout_end)``."""

    holdout_start: date = date(2025, 9, 1)
    holdout_end: date = date(2025, 11, 1)

    def __post_init__(self) -> None:
        if self.holdout_end < self.holdout_start:
            raise ValueError("the holdout period ends before it starts")

    def training(self, history: DataFrame) -> DataFrame:
        return usable_loads(history, end=self.holdout_start)

    def holdout(self, history: DataFrame) -> DataFrame:
        return usable_loads(history, self.holdout_start, self.holdout_end)

    def both(self, history: DataFrame) -> DataFrame:
        """Return the training and holdout loads, tagged with ``split_name``."""
        return usable_loads(history, end=self.holdout_end).selectExpr(
            "*", f"{self.name_of('load_date')} AS split_name"
        )

    def name_of(self, date_expr: str) -> str:
        """Return a SQL expression that maps a DATE to its split name: training, holdout or later."""
        return (
            f"CASE WHEN {date_expr} < {day(self.holdout_start)} THEN 'training' "
            f"WHEN {date_expr} < {day(self.holdout_end)} THEN 'holdout' ELSE 'later' END"
        )


DEFAULT_SPLIT = TimeSplit()
