"""SQL expressions for parsing and validating dirty data. Unparseable values become null instead of raising."""

from haulcast.functions.expressions import text

INFINITY = "double('inf')"

# Patterns for a yyyy-MM-dd date (year 0000 is invalid) and a decimal number with optional sign,
# exponent and surrounding spaces.
DAY_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def is_finite(value: str) -> str:
    """Check whether the value is finite; null stays null. Spark sorts NaN above infinity, so one test excludes both."""
    return f"(abs({value}) < {INFINITY})"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def is_positive(value: str) -> str:
    """Check whether the value is finite and positive; false for null. Written to allow Parquet predicate pushdown."""
    return f"({value} IS NOT NULL AND {value} > 0 AND {value} < {INFINITY})"


def nan_as_null(value: str) -> str:
    """Replace NaN with null, leaving infinite values unchanged."""
    return f"if(isnan({value}), NULL, {value})"


def real_day(value: str) -> str:
    """Parse a strict yyyy-MM-dd string as a DATE, or return null if invalid."""
    return f"if({value} RLIKE {text(DAY_PATTERN)}, try_cast({value} AS DATE), NULL)"


def decimal_number(value: str) -> str:
    """Parse a decimal string as a finite DOUBLE, or return null if invalid."""
    return f"if({value} RLIKE {text(DECIMAL_PATTERN)}, {finite_or_null(f'try_cast({value} AS DOUBLE)')}, NULL)"


def try_parse_int(value: str) -> str:
    """Parse a string as an INT, accepting forms like 360.0, or return null if invalid."""
    number = f"try_cast({value} AS DOUBLE)"
    return f"if({number} = rint({number}), try_cast({number} AS INT), NULL)"


def is_close(actual: str, expected: str) -> str:
    """Compare with absolute tolerance 1e-8 plus tolerance 1e-5 relative to ``expected``; null if either is null."""
    return f"(abs({actual} - {expected}) <= 1e-8D + 1e-5D * abs(double({expected})))"
