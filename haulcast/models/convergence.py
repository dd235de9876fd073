"""Convergence status for iterative fits."""

from typing import NamedTuple


class Convergence(NamedTuple):
    """The number of iterations a fit ran and whether it converged to the requested tolerance."""

    rounds_used: int
    converged: bool
