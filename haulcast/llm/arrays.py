"""Higher-order SQL expressions for iterating over arrays within a row."""

from collections.abc import Callable

_BLOCK_SIZE = 128


def let(body: str, /, **bindings: str) -> str:
    """Build a let expression that evaluates each binding once for ``body``. Bindings may reference earlier ones.

    An expression inlined in a lambda would otherwise be re-evaluated for every element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_scan(array_expr: str, combine: Callable[[str, str], str]) -> str:
    """Compute a cumulative aggregate (e.g. sum or max) over an array of non-negative integers.

    Appending to an array copies it, so the scan runs in blocks, each seeded with the aggregate of the preceding blocks.
    """

    def scan_from(values: str, initial: str) -> str:
        step = f"(_done, _next) -> array_append(_done, {combine('element_at(_done, -1)', '_next')})"
        return f"aggregate({values}, array({initial}), {step})"

    totals = f"transform(_blocks, _block -> aggregate(_block, 0, (_so_far, _next) -> {combine('_so_far', '_next')}))"
    return let(
        f"flatten(transform(_blocks, (_block, _no) -> slice({scan_from('_block', '_starts[_no]')}, 2, {_BLOCK_SIZE})))",
        _numbers=array_expr,
        _blocks=f"transform(sequence(0, size(_numbers), {_BLOCK_SIZE}), _first -> slice(_numbers, _first + 1, {_BLOCK_SIZE}))",
        _starts=scan_from(totals, "0"),
    )
