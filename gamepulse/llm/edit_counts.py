"""Token counts of edited texts that re-encode only what the edits touch.

A text is cut at places where the tokenizer always splits, and a segment tree holds the tokens of
each segment and their sums.  An edit re-encodes the segments it touches, widened by a neighbour
where it could change the split between them, and updates the sums above.  The segments are kept
as a column, so the next round of edits starts from them and not from the text.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from gamepulse.llm.tokenizer import Bpe, load_bpe

SEGMENT = 400
ROWS = 64
SEGMENTS = ArrayType(StructType().add("text", StringType()).add("n_tokens", IntegerType()))

# A token always begins at a single space between two visible ASCII signs, and at a letter or number after
# the punctuation of Chinese and Japanese, whose texts have no spaces.
_SPLIT_POINT = re.compile(r"(?<=[!-~]) (?=[!-~])|(?<=[\u3001\u3002\uff01\uff0c\uff1a\uff1b\uff1f])(?=[^\W_])")


def _cut(text: str) -> list[str]:
    """``text`` in segments of at least SEGMENT signs each but for the last."""
    parts, start, at = [], 0, _SPLIT_POINT.search(text, SEGMENT)
    while at:
        parts.append(text[start:at.start()])
        start = at.start()
        at = _SPLIT_POINT.search(text, start + SEGMENT)
    return [*parts, text[start:]]


class CountTree:
    """Token counts of the segments of one text; ``sums[1]`` is the count of the whole."""

    def __init__(self, segments: list[str], bpe: Bpe, counts: list[int] | None = None):
        self.segments, self.bpe, self.encoded = segments, bpe, 0
        self._build([self._count(part) for part in segments] if counts is None else counts)

    @classmethod
    def of(cls, text: str, bpe: Bpe) -> CountTree:
        return cls(_cut(text), bpe)

    @property
    def counts(self) -> list[int]:
        return self.sums[self.leaves:self.leaves + len(self.segments)]

    def _build(self, counts: list[int]) -> None:
        self.leaves = 1 << max(0, (len(counts) - 1).bit_length())
        self.sums = [0] * self.leaves + counts + [0] * (self.leaves - len(counts))
        for i in range(self.leaves - 1, 0, -1):
            self.sums[i] = self.sums[2 * i] + self.sums[2 * i + 1]

    def _count(self, part: str) -> int:
        self.encoded += len(part)
        return len(self.bpe.encode(part)) if part else 0

    def _set(self, leaf: int, n: int) -> None:
        at = self.leaves + leaf
        change = n - self.sums[at]
        while at and change:
            self.sums[at] += change
            at //= 2

    def _replace(self, first: int, final: int, parts: list[str]) -> None:
        """Puts new segments in place of those from ``first`` to ``final``."""
        counts, room = [self._count(part) for part in parts], final + 1 - first
        if len(parts) > room:
            counts = self.counts[:first] + counts + self.counts[final + 1:]
            self.segments[first:final + 1] = parts
            return self._build(counts)
        self.segments[first:final + 1] = parts + [""] * (room - len(parts))
        for i, n in enumerate(counts + [0] * (room - len(parts))):
            self._set(first + i, n)

    def edit(self, edits: list[tuple[int, int, str]]) -> None:
        """Replaces the signs from start to end for each (start, end, replacement); places are those before the edits.

        Places beyond the text mean its end.  Of edits that overlap, the later one begins where the
        one before ends.
        """
        starts = list(accumulate(map(len, self.segments), initial=0))
        last, size, regions, done = len(self.segments) - 1, starts[-1], [], 0
        for start, end, new in sorted(edits, key=lambda e: e[:2]):
            start = min(max(start, done), size)
            end = done = min(max(end, start), size)
            # the signs on both sides of a split point decide whether it is one
            first = min(max(bisect_right(starts, start - 2) - 1, 0), last)
            final = min(max(bisect_right(starts, end + 1) - 1, first), last)
            if regions and first <= regions[-1][1]:
                regions[-1][1] = max(final, regions[-1][1])
                regions[-1][2].append((start, end, new))
            else:
                regions.append([first, final, [(start, end, new)]])
        for first, final, changes in reversed(regions):  # from the end, so that earlier places stay right
            text, at, parts = "".join(self.segments[first:final + 1]), 0, []
            for start, end, new in changes:
                parts += text[at:start - starts[first]], new
                at = end - starts[first]
            self._replace(first, final, _cut("".join([*parts, text[at:]])))


def _with_trees(rows: DataFrame, kept: list[str], made: StructType, tree_of) -> DataFrame:
    """Columns ``kept`` and those of ``made``, which ``tree_of`` gives for the values of the other columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):  # a tree is as large as its text, so few are held at a time
                part = batch.slice(at, ROWS)
                found = zip(*(tree_of(*(value.as_py() for value in row)) for row in zip(*part.columns[len(kept):])))
                yield pa.record_batch([*part.columns[:len(kept)], *map(pa.array, found, types)], names=schema.names)

    types = [pa.list_(pa.struct([("text", pa.string()), ("n_tokens", pa.int32())])) if f.name == "segments" else pa.int64() for f in made]
    schema = StructType([*rows.select(*kept).schema.fields, *made.fields])
    return rows.mapInArrow(run, schema)


def _segments(tree: CountTree) -> list[dict]:
    return [{"text": part, "n_tokens": n} for part, n in zip(tree.segments, tree.counts) if part]


def _changes(edits: list[dict] | None) -> list[tuple[int, int, str]]:
    return [(start or 0, end or 0, new or "") for start, end, new in (tuple(e.values()) for e in edits or () if e)]


def count_trees(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``segments`` and ``n_tokens`` of each text, to be kept for ``edit_trees``; a null text is empty."""
    def tree_of(text: str | None) -> tuple:
        tree = CountTree.of(text or "", load_bpe(vocabulary))
        return _segments(tree), tree.sums[1]

    made = StructType().add("segments", SEGMENTS).add("n_tokens", LongType())
    return _with_trees(docs.select(id_col, text_col), [id_col], made, tree_of)


def edit_trees(trees: DataFrame, vocabulary: str, id_col: str = "doc_id", edits_col: str = "edits") -> DataFrame:
    """The trees after their edits, ready for the next round.

    ``edits`` is an array of structs (start, end, replacement) in code points of the text as it is in ``segments``.
    Returns the id, the new ``segments`` and ``n_tokens``, ``n_chars`` and ``n_chars_encoded_again``.  Null edits
    are none, and a null in an edit is 0 or an empty replacement.
    """
    def tree_of(segments: list[dict] | None, edits: list[dict] | None) -> tuple:
        held = segments or [{"text": "", "n_tokens": 0}]
        tree = CountTree([s["text"] for s in held], load_bpe(vocabulary), [s["n_tokens"] for s in held])
        tree.edit(_changes(edits))
        return _segments(tree), tree.sums[1], sum(map(len, tree.segments)), tree.encoded

    made = StructType().add("segments", SEGMENTS)
    for name in ("n_tokens", "n_chars", "n_chars_encoded_again"):
        made = made.add(name, LongType())
    return _with_trees(trees.select(id_col, "segments", edits_col), [id_col], made, tree_of)


def recount_edited(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                   edits_col: str = "edits") -> DataFrame:
    """Tokens of each text before and after one round of edits.

    Returns the id, ``n_tokens``, ``n_tokens_edited``, and ``n_chars`` and ``n_chars_encoded_again`` of ``edit_trees``.
    """
    def tree_of(text: str | None, edits: list[dict] | None) -> tuple:
        tree = CountTree.of(text or "", load_bpe(vocabulary))
        before, tree.encoded = tree.sums[1], 0
        tree.edit(_changes(edits))
        return before, tree.sums[1], sum(map(len, tree.segments)), tree.encoded

    made = StructType()
    for name in ("n_tokens", "n_tokens_edited", "n_chars", "n_chars_encoded_again"):
        made = made.add(name, LongType())
    return _with_trees(docs.select(id_col, text_col, edits_col), [id_col], made, tree_of)
