"""Packs token sequences of limited length with as little padding as possible.

Only the number of pieces of each length matters for the plan, and there are at most ``capacity``
lengths.  So the plan is made from that histogram, whatever the number of texts, and the pieces
are then dealt to their places by their rank among the pieces of their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.buffers import row_slices, text_bytes
from gamepulse.llm.tokenizer import load_bpe
from gamepulse.session import stage

END_OF_TEXT = 2
RANK_SALTS = 256


class Pattern(NamedTuple):
    """``count`` sequences that each hold pieces of ``lengths``, in this order."""

    lengths: tuple[int, ...]
    count: int


def _take(left: np.ndarray, lengths: tuple[int, ...], out: list[Pattern]) -> None:
    """Uses ``lengths`` together as often as their counts allow."""
    n = min(int(left[x]) // lengths.count(x) for x in lengths)
    if n:
        for x in lengths:
            left[x] -= n
        out.append(Pattern(lengths, n))


def _pairs(left: np.ndarray, total: int, most: int) -> np.ndarray:
    """Larger halves a <= ``most`` of the pairs (a, total - a) that are both available, largest first."""
    a = np.arange(min(most, total - 1), (total - 1) // 2, -1)
    return a[(left[a] > 0) & (left[total - a] > 0)]


def _fill_exactly(left: np.ndarray, capacity: int, most: int) -> list[Pattern]:
    """Consumes combinations of pieces that fill a sequence without a gap.

    The gap beside a piece, longest pieces first, is looked up among the available single lengths;
    then, for all pieces, among sums of two, and at last of three, as far as ``most`` allows.
    """
    out: list[Pattern] = []
    _take(left, (capacity,), out)
    for others in range(1, most + 1):
        for x in range(capacity - 1, 0, -1):
            gap = capacity - x
            if not left[x]:
                continue
            if others == 1:
                if gap <= x and left[gap]:
                    _take(left, (x, gap), out)
            elif others == 2:
                for a in _pairs(left, gap, x):
                    _take(left, (x, int(a), int(gap - a)), out)
                    if not left[x]:
                        break
            else:
                for a in range(min(x, gap - 2), (gap - 1) // 3, -1):
                    for b in _pairs(left, gap - a, a) if left[a] and left[x] else ():
                        _take(left, (x, a, int(b), int(gap - a - b)), out)
                        if not left[x] or not left[a]:
                            break
    return out


def _best_fit(left: np.ndarray, capacity: int) -> list[Pattern]:
    """Places the rest, longest first, each in the fullest open sequence that has room for it."""
    open_by_gap: list[list[Pattern]] = [[] for _ in range(capacity + 1)]
    for x in range(capacity, 0, -1):
        n, gap = int(left[x]), x
        while n and gap <= capacity:
            if gap == capacity:
                room = capacity // x
                full, rest = divmod(n, room)
                for k, count in ((room, full), (rest, 1)):
                    if k and count:
                        open_by_gap[capacity - k * x].append(Pattern((x,) * k, count))
                n = 0
            elif open_by_gap[gap]:
                lengths, count = open_by_gap[gap].pop()
                each = min(gap // x, n)
                used = min(count, n // each)
                n -= used * each
                open_by_gap[gap - each * x].append(Pattern(lengths + (x,) * each, used))
                if used < count:
                    open_by_gap[gap].append(Pattern(lengths, count - used))
            else:
                gap += 1
        left[x] = 0
    return [p for group in open_by_gap for p in group]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that place every piece; ``counts`` has the number of pieces of each length (from 1).

    Sums of more pieces fill more sequences exactly but use up short pieces that long ones may
    need, so plans with sums of up to one, two and three lengths are made and the shortest is taken.
    """
    lengths = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        lengths[length] = n
    plans = []
    for most in (3, 2, 1):
        left = lengths.copy()
        exact = _fill_exactly(left, capacity, most)
        plans.append(exact + _best_fit(left, capacity))
    return min(plans, key=lambda plan: sum(p.count for p in plan))


def _places(plan: list[Pattern], capacity: int) -> tuple[np.ndarray, ...]:
    """Runs of ranks that one slot of a pattern takes: length, first rank, first sequence, offset."""
    used, runs, sequence = np.zeros(capacity + 1, np.int64), [], 0
    for lengths, count in plan:
        offset = 0
        for x in lengths:
            runs.append((x, used[x], sequence, offset))
            used[x] += count
            offset += x
        sequence += count
    runs = np.array(sorted(runs), np.int64).reshape(-1, 4)
    return runs[:, 0], runs[:, 1], runs[:, 2], runs[:, 3]


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int = END_OF_TEXT,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenises each text, ends it with ``end_id`` and cuts it into pieces of at most ``capacity``.

    Only a longer text is cut; its first piece takes what the full ones leave.  Columns: the id,
    ``piece``, ``start`` (ids of the text before the piece), ``length`` and ``ids_crc32``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(vocabulary)
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for first, last in row_slices(offsets):
                rows = []
                for i in range(first, last):
                    ids = bpe.encode(data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace"))
                    raw = np.append(ids, np.uint32(end_id)).astype("<u4").tobytes()
                    n, start, piece = len(raw) // 4, 0, 0
                    while start < n:
                        length = (n - start) % capacity or capacity
                        crc = zlib.crc32(memoryview(raw)[4 * start:4 * (start + length)])
                        rows.append((i, piece, start, length, crc))
                        start, piece = start + length, piece + 1
                row, piece, start, length, crc = zip(*rows)
                yield pa.record_batch(
                    [batch.column(0).take(pa.array(row, pa.int32())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                    names=[id_col, "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        cut, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long")


def _ranked(pieces: DataFrame, id_col: str) -> DataFrame:
    """Adds ``rank``, from 0, of each piece among those of its length.

    A length may hold most pieces, so its pieces are ranked in many shares whose sizes are summed up.
    """
    share = F.pmod(F.xxhash64(id_col, "piece"), F.lit(RANK_SALTS))
    pieces = pieces.withColumn("share", share)
    before = (pieces.groupBy("length", "share").agg(F.count(F.lit(1)).alias("n"))
              .selectExpr("length", "share", "sum(n) over (partition by length order by share) - n as before"))
    return (pieces.withColumn("at", F.expr(f"row_number() over (partition by length, share order by `{id_col}`, piece)"))
            .join(before, ["length", "share"])
            .withColumn("rank", F.col("before") + F.col("at") - 1).drop("share", "before", "at"))


def pack_pieces(pieces: DataFrame, capacity: int, id_col: str = "doc_id") -> DataFrame:
    """Gives every piece its ``sequence_id`` and its ``offset`` there; sequences have no gaps.

    ``pieces`` has columns ``piece`` and ``length`` (1 to ``capacity``) besides the id, and is read
    more than once.  Rows that repeat id and piece are packed as pieces of their own.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    lengths, ranks, sequences, offsets = _places(plan_sequences(counts, capacity), capacity)
    key = lengths << 44 | ranks

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "rank"))
            run = np.searchsorted(key, length << 44 | rank, side="right") - 1
            columns = {c: batch.column(i) for i, c in enumerate(batch.schema.names) if c != "rank"}
            columns["sequence_id"] = pa.array(sequences[run] + rank - ranks[run])
            columns["offset"] = pa.array(offsets[run])
            yield pa.RecordBatch.from_pydict(columns)

    ranked = _ranked(pieces.drop("sequence_id", "offset", "rank", "share", "before", "at"), id_col)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema if f.name != "rank"]
    return ranked.mapInArrow(deal, ", ".join([*fields, "sequence_id long", "offset long"]))


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Packs all texts into as few sequences of at most ``capacity`` tokens as the plan finds.

    One row for each piece.  A null or empty text is its end token alone; an empty table gives no
    rows.  The pieces, without their tokens, are staged once, as packing reads them three times.
    """
    pieces = stage(token_pieces(docs, vocabulary, capacity, id_col=id_col, text_col=text_col), "pieces")
    return pack_pieces(pieces, capacity, id_col)
