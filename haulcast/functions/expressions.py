"""Helpers for converting Python values to SQL expression strings and Columns."""

import math
from collections.abc import Iterable, Mapping
from datetime import date

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr


def alias_exprs(**expressions: str) -> list[Column]:
    """Return one aliased Column per keyword: ``alias_exprs(total="sum(x)")`` gives ``sum(x) AS total``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def double(value: float | None) -> str:
    """Format ``value`` as a DOUBLE literal without losing precision."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def fitted(value: float | np.ndarray) -> str:
    """Format a fitted model parameter as SQL. An array of per-fold values is indexed by the ``fold`` column."""
    return (
        f"{array(map(double, value))}[fold]"
        if isinstance(value, np.ndarray)
        else double(value)
    )


def text(value: str) -> str:
    """Format ``value`` as an escaped STRING literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def day(value: date) -> str:
    """Format ``value`` as a DATE literal."""
    return f"DATE'{value.isoformat()}'"


def array(items: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(items)})"


def records(rows: Iterable[Mapping[str, str]]) -> str:
    """Explode each input row into the given rows, each a mapping of column name to expression."""
    structs = (
        f"struct({', '.join(f'{value} AS {name}' for name, value in row.items())})"
        for row in rows
    )
    return f"inline({array(structs)})"


def balanced_sum(terms: list[str]) -> str:
    """Sum the terms as a balanced expression tree, which Spark analyzes much faster than a long chain."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({balanced_sum(terms[:middle])} + {balanced_sum(terms[middle:])})"
