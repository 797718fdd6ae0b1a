"""BPE encoding that encodes content shared by many texts once, and decoding.

A rolling hash cuts texts into chunks where their content says so, so a passage that stands in many
texts gives the same chunks in each.  The inside of a chunk is encoded once and reused.  A chunk's
edges may fall within a word, so each join of two chunks is encoded anew, widened on both sides
until it begins and ends where the tokenizer always splits; there the ids agree exactly with those
of the chunks' insides, and the whole equals the ids of the undivided text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gamepulse.llm.buffers import row_slices, text_bytes, window_hashes
from gamepulse.llm.tokenizer import load_bpe

HASH_BYTES = 32
CHUNK_BYTES = 1024
CACHE_BYTES = 48 << 20

# One space between two visible ASCII signs: a token always begins at it, whatever else the text holds.
_SPLIT_POINT = re.compile(rb"(?<=[!-~]) (?=[!-~])")


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Positions at which content cuts ``data``, about every ``CHUNK_BYTES`` bytes."""
    h = window_hashes(data, HASH_BYTES)
    return np.flatnonzero(h & np.uint64(CHUNK_BYTES - 1) == 0) + HASH_BYTES


def _last_split(text: bytes, first: int, last: int) -> int:
    """Last split point in (first, last], or -1."""
    at = text.rfind(b" ", first + 1, last + 1)
    while at >= 0 and not _SPLIT_POINT.match(text, at):
        at = text.rfind(b" ", first + 1, at)
    return at


class ChunkEncoder:
    """Encodes texts of one Python process; ``CACHE_BYTES`` bounds what it remembers."""

    def __init__(self, vocabulary: str):
        self.bpe = load_bpe(vocabulary)
        self._known: dict[bytes, np.ndarray] = {}
        self._held = 0

    def _encode(self, part: bytes) -> np.ndarray:
        return self.bpe.encode(part.decode("utf-8", "replace"))

    def _reuse(self, part: bytes) -> np.ndarray:
        ids = self._known.get(part)
        if ids is None:
            ids = self._encode(part)
            self._held += len(part) + ids.nbytes + 200
            if self._held > CACHE_BYTES:
                self._known.clear()
                self._held = len(part) + ids.nbytes + 200
            self._known[part] = ids
        return ids

    def encode(self, text: bytes, ends: list[int]) -> np.ndarray:
        """Ids of ``text``; ``ends`` are its chunk ends in ascending order."""
        parts, at = [], 0
        for end in ends:
            left = _last_split(text, at, end) if end > at else -1
            if left < 0:
                continue  # no split point in this chunk: it becomes part of the next one
            right = _SPLIT_POINT.search(text, end)
            parts.append(self._reuse(text[at:left]))
            at = right.start() if right else len(text)
            if at > left:
                parts.append(self._encode(text[left:at]))
        if at < len(text):
            parts.append(self._reuse(text[at:]) if parts else self._encode(text))
        return np.concatenate(parts) if parts else np.zeros(0, np.uint32)


def encode_column(column: pa.Array, encoder: ChunkEncoder) -> Iterator[np.ndarray]:
    """Ids of each text of an Arrow column; a null text has none."""
    data, offsets = text_bytes(column)
    for first, last in row_slices(offsets):
        base = int(offsets[first])
        piece = data[base:offsets[last]]
        ends = chunk_ends(piece)
        bounds = offsets[first:last + 1] - base
        cuts = np.searchsorted(ends, bounds, side="right")
        for i in range(last - first):
            text = piece[bounds[i]:bounds[i + 1]].tobytes()
            # windows that began in the text before are no content of this one
            own = ends[cuts[i]:cuts[i + 1]] - bounds[i]
            yield encoder.encode(text, own[(own >= HASH_BYTES) & (own < len(text))].tolist())


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``ids`` (array of int) of each text; null and empty texts have an empty array."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(vocabulary)
        for batch in batches:
            for i, ids in enumerate(encode_column(batch.column(1), encoder)):
                one = pa.ListArray.from_arrays([0, len(ids)], pa.array(ids.astype(np.int32)))
                yield pa.record_batch([batch.column(0).slice(i, 1), one], names=[id_col, "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(encode, f"`{id_col}` {kind}, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: str, id_col: str = "doc_id") -> DataFrame:
    """The id and ``text`` of each row of ``ids``; special tokens keep their strings, null ids give null."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(vocabulary)
        for batch in batches:
            texts = [None if ids is None else bpe.decode(np.array(ids, np.int64)) for ids in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], names=[id_col, "text"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, "ids").mapInArrow(decode, f"`{id_col}` {kind}, text string")


def summarise_encoding(docs: DataFrame, vocabulary: str, summary: Callable[[np.ndarray, str], tuple],
                       fields: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes and decodes each text and keeps only ``summary(ids, decoded text)``.

    ``fields`` names its values as a schema string.  Ids and texts don't leave the Python process,
    which spares moving several bytes for each byte of input.
    """
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, {fields}"
    names = [f.split()[0] for f in fields.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(vocabulary)
        for batch in batches:
            rows = [summary(ids, encoder.bpe.decode(ids)) for ids in encode_column(batch.column(1), encoder)]
            if rows:
                yield pa.record_batch([batch.column(0), *(pa.array(c) for c in zip(*rows))], names=[id_col, *names])

    return docs.select(id_col, text_col).mapInArrow(run, schema)
