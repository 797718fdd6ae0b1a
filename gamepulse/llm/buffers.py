"""Byte-level views of text columns and vectorised rolling hashes, used inside Arrow batches.

All work is done on slices of a bounded number of bytes, so the memory of a task does not grow
with the number or the length of its texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
_TABLES = _rng.integers(0, 2**64, (2, 256), dtype=np.uint64)
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its rows; a null text is empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def row_slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cuts rows into ranges [first, last) of about ``size`` bytes; a longer row is alone."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    return h


def _power_tables(n: int, which: int) -> tuple[np.ndarray, np.ndarray]:
    held = _powers.get(which)
    if held is None or len(held[0]) < n:
        size = max(n, SLICE_BYTES + 4096)
        base = _BASES[which]
        up, down = np.full(size, base, np.uint64), np.full(size, pow(base, -1, 2**64), np.uint64)
        up[0] = down[0] = 1
        held = _powers[which] = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
    return held


def span_hashes(data: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice,
                which: int = 0) -> np.ndarray:
    """64-bit polynomial hashes of ``data[start:end]`` for each pair of positions.

    ``which`` picks one of two independent functions.
    """
    up, down = _power_tables(len(data) + 1, which)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_TABLES[which][data] * up[:len(data)], dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[:len(data) + 1][starts])


def window_hashes(data: np.ndarray, width: int, which: int = 0) -> np.ndarray:
    """Hash of each run of ``width`` bytes, by its start."""
    if len(data) < width:
        return np.zeros(0, np.uint64)
    return span_hashes(data, slice(0, len(data) - width + 1), slice(width, None), which)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values, by doubling."""
    low, span = values, 1
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if span < width:
        n = len(values) - width + 1
        low = np.minimum(low[:n], low[width - span:width - span + n])
    return low
