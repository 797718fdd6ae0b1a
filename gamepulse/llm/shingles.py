"""Word-shingle sets of texts as 64-bit hashes, computed over the bytes of whole Arrow columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from gamepulse.llm.buffers import SLICE_BYTES, mix, row_slices, span_hashes, text_bytes

WORDS = 5
_STEP = np.uint64(0xA24BAED4963EE407)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_IN_WORD = np.ones(256, bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False


def _word_hashes(data: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word of ``data``; a text begins at each of ``firsts``."""
    data = _LOWER[data]
    word = _IN_WORD[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[firsts] = cut[-1] = True
    before, after = np.append(False, word[:-1]), np.append(word[1:], False)
    starts = np.flatnonzero(word & (~before | cut[:-1]))
    ends = np.flatnonzero(word & (~after | cut[1:])) + 1
    return span_hashes(data, starts, ends), starts


def _long_text_hashes(data: np.ndarray) -> np.ndarray:
    """Word hashes of one long text, read in parts that end at white space."""
    parts, at = [], 0
    while at < len(data):
        end = min(at + SLICE_BYTES, len(data))
        while end < len(data) and _IN_WORD[data[end]]:
            end += 1
        parts.append(_word_hashes(data[at:end], np.zeros(1, np.int64))[0])
        at = end
    return np.concatenate(parts)


def _shingles(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of each run of WORDS words in a row; a shorter row is one run."""
    counts = np.bincount(rows) if len(rows) else np.zeros(0, np.int64)
    size = np.minimum(counts, WORDS)[rows]
    at = np.arange(len(words)) - (np.cumsum(counts) - counts)[rows]
    padded = np.append(words, np.zeros(WORDS, np.uint64))
    total = np.zeros(len(words), np.uint64)
    for k in range(WORDS):
        total = total * _STEP + np.where(k < size, padded[k:k + len(words)], np.uint64(k))
    whole = at + size <= counts[rows]
    return mix(total[whole]), rows[whole]


def shingle_sets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct shingles of each text, for slices of rows: sorted hashes and the bounds of each row.

    Words are separated by ASCII white space and A-Z count as a-z.  A text without words has none.
    """
    data, offsets = text_bytes(column)
    for first, last in row_slices(offsets):
        bounds = offsets[first:last + 1] - offsets[first]
        piece = data[offsets[first]:offsets[last]]
        if last - first == 1 and len(piece) > 2 * SLICE_BYTES:
            words = _long_text_hashes(piece)
            rows = np.zeros(len(words), np.int64)
        elif len(piece):
            words, starts = _word_hashes(piece, bounds[:-1][np.diff(bounds) > 0])
            rows = np.searchsorted(bounds, starts, side="right") - 1
        else:
            words, rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        found, rows = _shingles(words, rows)
        order = np.lexsort((found, rows))
        found, rows = found[order], rows[order]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (rows[1:] != rows[:-1])
        found, rows = found[new], rows[new]
        yield found, np.searchsorted(rows, np.arange(last - first + 1))
