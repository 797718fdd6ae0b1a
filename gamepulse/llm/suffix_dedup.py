"""Removes long passages that repeat earlier text, by a logarithmic family of suffix arrays.

Only whether two suffixes agree in their first ``width`` bytes matters, so a suffix array orders its
suffixes by a hash of these bytes.  New text arrives in batches: each gets its array, which is scanned
against the existing levels for matches and then joins them, levels of equal size being merged.

So that equal suffixes meet without one task holding all text, each suffix is dealt by its anchor:
the smallest hash of the short strings within its first ``width`` bytes, which equal suffixes share.
Neighbouring suffixes mostly have the same anchor and travel as one snippet of text, and suffixes
whose anchor stands nowhere else do not travel at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.buffers import SLICE_BYTES, row_slices, sliding_min, span_hashes, text_bytes, window_hashes
from gamepulse.session import stage

WIDTH = 100
ANCHOR_BYTES = 24
MAX_FILTER_BITS = 1 << 29
SEEN_RUNS = 500_000


class SuffixLevels:
    """Sorted suffix arrays whose sizes grow geometrically; holds each distinct suffix once."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def add(self, suffixes: np.ndarray) -> np.ndarray:
        """Adds a batch in text order and tells which of its suffixes stood earlier."""
        order = np.argsort(suffixes, kind="stable")
        batch = suffixes[order]
        earlier = np.zeros(len(batch), bool)
        earlier[1:] = batch[1:] == batch[:-1]
        for level in self.levels:
            at = np.minimum(np.searchsorted(level, batch), len(level) - 1)
            earlier |= level[at] == batch
        out = np.zeros(len(batch), bool)
        out[order] = earlier
        new = batch[~earlier]
        while self.levels and len(self.levels[-1]) <= len(new):
            new = np.sort(np.concatenate([self.levels.pop(), new]), kind="stable")
        if len(new):
            self.levels.append(new)
        return out


def _parts(column: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, int, int]]:
    """Bytes of a few rows with their bounds, first row and place in it; long rows come in overlapping parts."""
    data, offsets = text_bytes(column)
    for first, last in row_slices(offsets):
        piece = data[offsets[first]:offsets[last]]
        if last - first > 1 or len(piece) <= 2 * SLICE_BYTES:
            yield piece, offsets[first:last + 1] - offsets[first], first, 0
        else:
            for at in range(0, len(piece) - width + 1, SLICE_BYTES):
                part = piece[at:at + SLICE_BYTES + width - 1]
                yield part, np.array([0, len(part)]), first, at


def _whole(bounds: np.ndarray, n: int, width: int) -> np.ndarray:
    """Which of the ``n`` suffixes of joined rows have ``width`` bytes in their own row."""
    whole = np.ones(n, bool)
    for end in bounds[1:]:
        whole[max(0, end - width + 1):end] = False
    return whole


def _ranges(flags: np.ndarray, breaks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true ``flags``, cut also where ``breaks`` is true."""
    first, last = flags.copy(), flags.copy()
    first[1:] &= ~flags[:-1] if breaks is None else ~flags[:-1] | breaks[1:]
    last[:-1] &= ~flags[1:] if breaks is None else ~flags[1:] | breaks[1:]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def _runs(piece: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs [start, end) of neighbouring suffixes that have one anchor, and the anchors."""
    if len(piece) < width:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    anchors = sliding_min(window_hashes(piece, ANCHOR_BYTES), width - ANCHOR_BYTES + 1)
    breaks = np.ones(len(anchors), bool)
    breaks[1:] = anchors[1:] != anchors[:-1]
    starts, ends = _ranges(_whole(bounds, len(anchors), width), breaks)
    return starts, ends, anchors[starts]


def _anchors(piece: np.ndarray, width: int) -> np.ndarray:
    """The anchors of all suffixes, each as often as it stands in the text."""
    if len(piece) < width:
        return np.zeros(0, np.uint64)
    hashes, near = window_hashes(piece, ANCHOR_BYTES), width - ANCHOR_BYTES + 1
    # a string is an anchor if no suffix that holds it has a smaller one throughout
    pad = np.full(near - 1, ~np.uint64(0))
    highest = ~sliding_min(np.concatenate([pad, ~sliding_min(hashes, near), pad]), near)
    return hashes[hashes == highest]


def _repeated_anchors(docs: DataFrame, width: int) -> np.ndarray:
    """Bitmap of the anchors that stand in more than one place; at most MAX_FILTER_BITS bits."""
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, bounds, _, _ in _parts(batch.column(0), width):
                yield pa.record_batch([pa.array(_anchors(piece, width).view(np.int64))], names=["anchor"])

    repeated = stage(docs.select("text").mapInArrow(anchors, "anchor long").groupBy("anchor").count()
                     .where("count > 1").select("anchor"), "anchors")
    bits = min(max(1 << 15, 1 << (16 * repeated.count()).bit_length()), MAX_FILTER_BITS)
    cell = F.col("anchor").bitwiseAND(F.lit(bits - 1)) + 1
    blocks = repeated.groupBy(F.bitmap_bucket_number(cell).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits"))
    bitmap = np.zeros(bits // 8, np.uint8)
    for row in blocks.toLocalIterator():
        bitmap[(row.block - 1) * 4096:row.block * 4096] = np.frombuffer(row.bits, np.uint8)
    return bitmap


def _snippets(docs: DataFrame, width: int, bitmap) -> DataFrame:
    """Runs whose anchor repeats: their place [start, end) in bytes and their text.

    A run that the task has met before, further ahead, has no text: it is known to repeat.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, seen = bitmap.value, {}
        mask = np.uint64(len(bits) * 8 - 1)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for piece, bounds, row, base in _parts(batch.column(1), width):
                starts, ends, anchors = _runs(piece, bounds, width)
                cells = anchors & mask
                found = np.flatnonzero(bits[(cells >> np.uint64(3)).astype(np.int64)] >> (cells & np.uint64(7)).astype(np.uint8) & 1)
                if not len(found):
                    continue
                starts, ends, anchors = starts[found], ends[found] + width - 1, anchors[found]
                prints = span_hashes(piece, starts, ends).tolist()
                rows = np.searchsorted(bounds, starts, side="right") - 1
                own, at = ids[row + rows], starts - bounds[rows] + base
                texts = []
                if len(seen) > SEEN_RUNS:
                    seen.clear()
                for place, print_, a, b in zip(zip(own.tolist(), at.tolist()), prints, starts.tolist(), ends.tolist()):
                    known = seen.get(print_)
                    if known is not None and known < place:
                        texts.append(None)
                    else:
                        seen[print_] = place
                        texts.append(piece[a:b].tobytes())
                yield pa.record_batch(
                    [pa.array(anchors.view(np.int64)), pa.array(own), pa.array(at), pa.array(at + ends - starts),
                     pa.array(texts, pa.binary())], names=["anchor", "id", "start", "end", "text"])

    return docs.select("id", "text").mapInArrow(cut, "anchor long, id long, start long, end long, text binary")


def _repeats(snippets: DataFrame, width: int) -> DataFrame:
    """Spans (``id``, ``start``, ``end``) covered by suffixes that stand earlier, from all snippets."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = SuffixLevels()
        for batch in batches:
            ids, begins, ends = (batch.column(k).to_numpy() for k in (1, 2, 3))
            known = batch.column(4).is_null().to_numpy(zero_copy_only=False)
            out = [(ids[known], begins[known], ends[known])]
            for piece, bounds, row, base in _parts(batch.column(4), width):
                suffixes = window_hashes(piece, width)
                whole = np.flatnonzero(_whole(bounds, len(suffixes), width))
                earlier = np.zeros(len(suffixes), bool)
                earlier[whole] = index.add(suffixes[whole])
                starts, stops = _ranges(earlier)
                rows = np.searchsorted(bounds, starts, side="right") - 1
                at = begins[row + rows] + starts - bounds[rows] + base
                out.append((ids[row + rows], at, at + stops - starts + width - 1))
            yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out)], names=["id", "start", "end"])

    return (snippets.repartition("anchor").sortWithinPartitions("id", "start")
            .mapInArrow(scan, "id long, start long, end long"))


def drop_repeats(docs: DataFrame, width: int = WIDTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Removes each byte covered by a ``width``-byte string that also starts earlier.

    Earlier is a smaller id, or the same text and a smaller start; strings are judged on the input.
    Returns the id, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` (runs of
    removed bytes).  A null text is empty.  Ids are whole numbers; rows without one are left out, and
    of rows that share an id one with the longest text counts.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    docs = docs.where("id is not null")
    if not docs.groupBy("id").count().where("count > 1").isEmpty():
        docs = docs.groupBy("id").agg(F.max_by("text", F.struct(F.length("text"), "text")).alias("text"))
    bitmap = docs.sparkSession.sparkContext.broadcast(_repeated_anchors(docs, width))
    spans = _repeats(_snippets(docs, width, bitmap), width)
    spans = spans.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            kept, counts = [], []
            for i, spans in enumerate(batch.column(2)):
                text = data[offsets[i]:offsets[i + 1]]
                parts, at, runs = [], 0, 0
                if spans.is_valid:
                    starts, ends = (spans.values.field(k).to_numpy().tolist() for k in (0, 1))
                    end = -1
                    for a, b in zip(starts, ends):
                        if a > end:
                            parts.append(text[at:a])
                            runs += 1
                        at = end = max(end, b)
                parts.append(text[at:])
                kept.append(b"".join(parts))
                counts.append((len(text), len(text) - len(kept[-1]), runs))
            columns = [pa.array(c, pa.int64()) for c in zip(*counts)] or [pa.array([], pa.int64())] * 3
            yield pa.record_batch([batch.column(0), pa.array(kept, pa.binary()), *columns],
                                  names=[id_col, "kept", "n_bytes", "n_removed", "n_spans"])

    return docs.join(spans, "id", "left").select("id", "text", "spans").mapInArrow(
        remove, f"`{id_col}` long, kept binary, n_bytes long, n_removed long, n_spans long")
