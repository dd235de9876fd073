"""L2-regularized origin and destination effects, solved as one sparse linear system over the lanes.

Loads are aggregated to one row per lane once. Each conjugate-gradient iteration then joins the lanes with
the city table; only a few scalar aggregates are collected to the driver.
"""

from pyspark.sql import DataFrame

from haulcast.functions.expressions import double, alias_exprs, records
from haulcast.models.convergence import Convergence
from haulcast.operators.joins import Lookup
from haulcast.operators.reshape import union_all
from haulcast.runtime import materialize, materialize_with_metrics

_CITY_KEYS = ("side", "city")
_STATE_COLUMNS = ("load_count", "stiffness", "effect", "imbalance", "direction")


def fit_city_effects(
    residuals: DataFrame,
    penalty: float = 10.0,
    tolerance: float = 2e-5,
    max_iterations: int = 200,
) -> tuple[DataFrame, Convergence]:
    """Fit city effects to ``pickup``, ``delivery`` and ``residual`` rows using preconditioned conjugate gradient.

    Returns a table of ``side``, ``city``, ``load_count`` and ``effect``, and the convergence status. In the solver
    state, ``stiffness`` is the matrix diagonal (the Jacobi preconditioner) and ``imbalance`` is the solver residual.

    The system is diagonally dominant by a margin of ``penalty``, so once every absolute solver residual is at most
    ``penalty * tolerance``, every effect is within ``tolerance`` of the exact solution.
    """
    edges = materialize(_build_lane_edges(residuals))
    cities = Lookup.of(
        edges.groupBy(*_CITY_KEYS)
        .agg(
            *alias_exprs(
                load_count="sum(loads)",
                stiffness=f"sum(loads) + {double(penalty)}",
                imbalance="sum(total)",
            )
        )
        .selectExpr("*", "0D AS effect", "imbalance / stiffness AS direction")
    )
    state = cities.table
    convergence = Convergence(max_iterations, False)
    for iteration in range(max_iterations):
        state, metrics = materialize_with_metrics(
            _with_matrix_vector_product(Lookup(state, cities.size_bytes), edges),
            worst="coalesce(max(abs(imbalance)), 0D)",
            energy="sum(imbalance * imbalance / stiffness)",
            curvature="sum(direction * response)",
            response_energy="sum(response * response / stiffness)",
        )
        if metrics["worst"] <= penalty * tolerance:
            convergence = Convergence(iteration, True)
            break
        step_size = metrics["energy"] / metrics["curvature"]
        beta = max(
            step_size * metrics["response_energy"] / metrics["curvature"] - 1, 0.0
        )
        residual_expr = f"(imbalance - {double(step_size)} * response)"
        state = state.selectExpr(
            *_CITY_KEYS,
            "load_count",
            "stiffness",
            f"effect + {double(step_size)} * direction AS effect",
            f"{residual_expr} AS imbalance",
            f"{residual_expr} / stiffness + {double(beta)} * direction AS direction",
        )
    return state.select(*_CITY_KEYS, "load_count", "effect"), convergence


def _build_lane_edges(residuals: DataFrame) -> DataFrame:
    """Aggregate residuals by lane and emit one edge in each direction."""
    lanes = residuals.groupBy("pickup", "delivery").agg(
        *alias_exprs(loads="count(*)", total="sum(residual)")
    )
    edge_exprs = (
        {"side": f"'{src}'", "city": src, "far_side": f"'{dst}'", "far_city": dst}
        for src, dst in (("pickup", "delivery"), ("delivery", "pickup"))
    )
    return lanes.selectExpr("loads", "total", records(edge_exprs))


def _with_matrix_vector_product(cities: Lookup, edges: DataFrame) -> DataFrame:
    """Add ``response``, the product of the system matrix and ``direction``."""
    neighbors = cities.select("side AS far_side", "city AS far_city", "direction")
    off_diagonal = neighbors.join(edges, ["far_side", "far_city"], "inner").selectExpr(
        *_CITY_KEYS, "loads * direction AS response"
    )
    diagonal = cities.table.selectExpr(
        *_CITY_KEYS, *_STATE_COLUMNS, "stiffness * direction AS response"
    )
    sums = {column: f"sum({column})" for column in (*_STATE_COLUMNS, "response")}
    return (
        union_all([diagonal, off_diagonal])
        .groupBy(*_CITY_KEYS)
        .agg(*alias_exprs(**sums))
    )
