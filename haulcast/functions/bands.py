"""SQL expressions for binning numeric values."""

from collections.abc import Mapping

from haulcast.functions.expressions import text

# Reporting bands: label -> inclusive upper bound (distance in miles, weight in pounds).
DISTANCE_BANDS = {
    "<=200": 200,
    "201-500": 500,
    "501-1000": 1000,
    "1001-1500": 1500,
    "1501-2000": 2000,
}
WEIGHT_BANDS = {
    "<=10k": 10_000,
    "10k-20k": 20_000,
    "20k-30k": 30_000,
    "30k-40k": 40_000,
}

_BUCKETS_PER_LOG_UNIT = 512
_LOG_OF_SMALLEST_DOUBLE = -746


def band_label(value: str, upper_bounds: Mapping[str, int], overflow_label: str) -> str:
    """Return the label of the first band with ``value <= bound``, else ``overflow_label``. Null stays null."""
    cases = " ".join(
        f"WHEN {value} <= {bound} THEN {text(label)}"
        for label, bound in upper_bounds.items()
    )
    return f"CASE {cases} WHEN {value} IS NOT NULL THEN {text(overflow_label)} END"


def equal_width_bin(value: str, low: str, high: str, num_bins: int) -> str:
    """Return the zero-based index among equal-width bins from ``low`` to ``high``; the last bin includes ``high``."""
    return f"if({high} = {low}, 0, least(int(({value} - {low}) / ({high} - {low}) * {num_bins}), {num_bins} - 1))"


def magnitude_bucket(value: str) -> str:
    """Return an order-preserving log-scale bucket about 0.2% wide, without needing the value range up front.

    All finite doubles map to fewer than 1.5 million buckets; a typical column uses a few thousand.
    """
    log_bucket = f"floor((ln(abs({value})) - ({_LOG_OF_SMALLEST_DOUBLE})) * {_BUCKETS_PER_LOG_UNIT})"
    return f"if({value} = 0, 0, if({value} < 0, -1, 1) * {log_bucket})"
