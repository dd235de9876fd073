"""Vectorized CRC-32C over many byte ranges, using NumPy.

Because CRCs are linear, each range can be split into short lanes that are checksummed in parallel. Each lane's CRC
state is then advanced by the number of bytes that follow it in the range, and the results are XORed together.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from haulcast.llm.texts import row_offsets, parent_row_indices, positions_in_row

# The bit-reversed Castagnoli polynomial and the TFRecord checksum masking constant.
_POLYNOMIAL = np.uint32(0x82F63B78)
_MASK_DELTA = np.uint32(0xA282EAD8)
_LANE_BYTES = 128


def _build_crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ ((table & 1) * _POLYNOMIAL)
    return table


_CRC_TABLE = _build_crc_table()


def crc32c(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the CRC-32C of each byte range ``data[start : start + size]``."""
    width = min(int(sizes.max(initial=1)), _LANE_BYTES)
    lane_counts = np.maximum(-(-sizes // width), 1)
    range_idx = parent_row_indices(lane_counts)
    trailing_bytes = positions_in_row(lane_counts) * width
    lane_ends = (starts + sizes)[range_idx] - trailing_bytes
    lanes = sliding_window_view(
        np.concatenate([np.zeros(width, np.uint8), data]), width
    )[lane_ends]
    lanes *= np.arange(width) >= (starts[range_idx] + width - lane_ends)[:, None]
    states = np.zeros(len(lanes), np.uint32)
    for column in np.ascontiguousarray(lanes.T):
        states = _CRC_TABLE.take(states.astype(np.uint8) ^ column) ^ (states >> 8)
    combined = np.bitwise_xor.reduceat(
        _advance_by_zero_bytes(states, trailing_bytes), row_offsets(lane_counts)[:-1]
    )
    return ~(
        combined
        ^ _advance_by_zero_bytes(np.full(len(sizes), 0xFFFFFFFF, np.uint32), sizes)
    )


def masked_crc32c(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute masked (rotated and offset) checksums, which remain reliable for data with embedded checksums."""
    checksums = crc32c(data, starts, sizes)
    return ((checksums >> 15) | (checksums << 17)) + _MASK_DELTA


def _advance_by_zero_bytes(states: np.ndarray, byte_counts: np.ndarray) -> np.ndarray:
    """Advance each CRC state by its count of zero bytes, by repeatedly squaring the single-byte transition table."""

    def apply_transition(table: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bitwise_xor.reduce(
            [table[byte].take((values >> 8 * byte) & 0xFF) for byte in range(4)]
        )

    basis = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    transition = _CRC_TABLE[basis & 0xFF] ^ (basis >> 8)
    states = states.copy()
    while byte_counts.any():
        odd_indices = np.flatnonzero(byte_counts & 1)
        states[odd_indices] = apply_transition(transition, states[odd_indices])
        transition = apply_transition(transition, transition)
        byte_counts = byte_counts >> 1
    return states
