"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Texts are read as lower-case letters with single spaces between words.  Each run of one to three of these
characters is a feature, hashed to BUCKETS; its value is its share of the text's runs times its inverse
document frequency, which is counted over all labelled texts.  The weights are trained with the
follow-the-regularised-leader rule and an elastic net, so most of them are zero.  Shards of a bounded
sample are trained side by side and their weights averaged, and texts kept out of that set the
temperature by which the scores are calibrated.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from gamepulse.llm.buffers import row_slices, text_bytes
from gamepulse.session import stage

UNKNOWN = "und"
LONGEST_RUN = 3
BUCKETS = 1 << 16
ROWS_PER_LANGUAGE = 2_000
ROWS_PER_SHARD = 2_500
EPOCHS = 2

# The learning rate of the leader rule and its penalties on the size and the square of a weight.
ALPHA, BETA, L1, L2 = 2.0, 1e-4, 1e-5, 1e-6


def letters_only(text: str | F.Column) -> F.Column:
    """Lower-case words of letters and their marks between single spaces; empty for a text without letters."""
    text = F.col(text) if isinstance(text, str) else text
    words = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}]+", " ")
    return F.when(words.rlike(r"\p{L}"), F.concat(F.lit(" "), F.trim(words), F.lit(" "))).otherwise("")


def _runs(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of rows: the first row, where each row with text begins among the characters, their rows, and
    the buckets of the runs that begin at each character, a row for each length of run.

    A run that would leave its text has the bucket BUCKETS.
    """
    data, offsets = text_bytes(column)
    for first, last in row_slices(offsets):
        piece = data[offsets[first]:offsets[last]]
        if not len(piece):
            continue
        codes = np.frombuffer(piece.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        ends = np.append(0, np.cumsum((piece & 0xC0) != 0x80))[offsets[first:last + 1] - offsets[first]]
        rows = np.flatnonzero(np.diff(ends))
        begins, ends = ends[rows], ends[rows + 1]
        buckets, hashed = np.full((LONGEST_RUN, len(codes)), BUCKETS, np.uint32), np.zeros(len(codes), np.uint32)
        for n in range(min(LONGEST_RUN, len(codes))):
            hashed = (hashed[:len(codes) - n] + codes[n:] + np.uint32(1)) * np.uint32(0x9E3779B1)
            buckets[n, :len(hashed)] = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(16)
            for k in range(n):
                buckets[n, np.maximum(ends - 1 - k, begins)] = BUCKETS
        yield first, begins, rows, buckets


def _run_counts(begins: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Number of whole runs of each row with text."""
    return np.add.reduceat((buckets < BUCKETS).sum(axis=0), begins)


def _document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of the texts each bucket occurs, and their number; at most BUCKETS rows reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = np.zeros(BUCKETS + 1, np.int64), 0
        for batch in batches:
            for _, begins, rows, buckets in _runs(batch.column(0)):
                total += len(rows)
                kind = np.uint32 if len(rows) < BUCKETS - 1 else np.uint64
                owner = np.repeat(np.arange(len(rows), dtype=kind), np.diff(begins, append=buckets.shape[1]))
                seen = np.sort((owner * kind(BUCKETS + 1) + buckets.astype(kind, copy=False)).ravel())
                seen = seen[np.append(True, seen[1:] != seen[:-1])]
                held += np.bincount((seen % kind(BUCKETS + 1)).astype(np.int64), minlength=BUCKETS + 1)
        held[BUCKETS] = total
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[at])], names=["bucket", "texts"])

    found = texts.mapInArrow(count, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts").alias("texts")).toPandas()
    counts = np.zeros(BUCKETS + 1, np.int64)
    counts[found.bucket] = found.texts
    return counts[:-1], int(counts[-1])


class _Leader:
    """Follow-the-regularised-leader weights for ``classes`` classes, updated text by text."""

    def __init__(self, classes: int):
        self.z = np.zeros((BUCKETS, classes))
        self.n = np.zeros((BUCKETS, classes))

    def weights(self, at=slice(None)) -> np.ndarray:
        z = self.z[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(self.n[at])) / ALPHA + L2)

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(at)
        error = _softmax(values @ weights)
        error[label] -= 1
        slope = np.outer(values, error)
        n = self.n[at]
        grown = n + slope**2
        self.z[at] += slope - (np.sqrt(grown) - np.sqrt(n)) / ALPHA * weights
        self.n[at] = grown


def _softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def _train(rarity: np.ndarray, languages: list[str]):
    def train(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        examples = []
        for frame in frames:
            labels = [languages.index(lang) for lang in frame.lang]
            for first, begins, rows, buckets in _runs(pa.array(frame.text, pa.large_string())):
                for row, own in zip(rows, np.split(buckets, begins[1:], axis=1)):
                    at, counts = np.unique(own[own < BUCKETS], return_counts=True)
                    examples.append((at, counts / counts.sum() * rarity[at], labels[first + row]))
        if not examples:
            return
        leader, order = _Leader(len(languages)), np.random.default_rng(0)
        for _ in range(EPOCHS):
            for i in order.permutation(len(examples)):
                leader.learn(*examples[i])
        bucket, language = np.nonzero(leader.weights())
        yield pd.DataFrame({"bucket": bucket, "language": language, "weight": leader.weights()[bucket, language]})

    return train


def _temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which held-out labels are likeliest, by golden-section search over its logarithm.

    One label more than there are counts as wrong, so that scores stay below 1 where all labels are met.
    """
    wrong = 1 / (len(labels) + 2)

    def loss(power: float) -> float:
        chances = np.log(_softmax(scores / np.exp(power)) + 1e-300)
        return -((1 - wrong) * chances[np.arange(len(labels)), labels] + wrong * chances.mean(axis=1)).mean()

    low, high, golden = -6.0, 6.0, (5**0.5 - 1) / 2
    while high - low > 1e-3:
        left, right = high - golden * (high - low), low + golden * (high - low)
        low, high = (low, right) if loss(left) < loss(right) else (left, high)
    return float(np.exp((low + high) / 2))


class LanguageModel(NamedTuple):
    """A fitted classifier: the known languages, and for each of them a weight for each bucket and a last one of 0."""

    languages: list[str]
    weights: np.ndarray
    temperature: float = 1.0

    def scores(self, column: pa.Array) -> np.ndarray:
        """Uncalibrated score of each prepared text for each language."""
        out = np.zeros((len(column), len(self.languages)))
        for first, begins, rows, buckets in _runs(column):
            runs = _run_counts(begins, buckets)
            for k, weights in enumerate(self.weights):
                out[first + rows, k] = np.add.reduceat(sum(weights[own] for own in buckets), begins) / runs
        return out

    def predict(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Adds ``lang_pred`` and its calibrated ``score`` (0 to 1) to all columns; columns of these names are replaced.

        Each text is read whole.  A text that is null or has no letter is UNKNOWN with score 0, and so
        is every text where no language is known.
        """
        kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
        # the row travels as one column, so that none of its names can clash with those added
        rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), letters_only(F.col(text_col)).alias("text"))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                chances = _softmax(self.scores(batch.column(1)) / self.temperature)
                best, known = chances.argmax(axis=1), pc.not_equal(batch.column(1), "").to_pylist()
                names = [self.languages[i] if ok else UNKNOWN for i, ok in zip(best, known)]
                score = np.where(known, chances[np.arange(len(best)), best], 0.0)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(score)],
                                                 names=["row", "lang_pred", "score"])

        if not self.languages:
            return docs.select(*kept, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
        schema = rows.select("row").schema.add("lang_pred", StringType()).add("score", DoubleType())
        return rows.mapInArrow(run, schema).select("row.*", "lang_pred", "score")


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learns from the rows of ``docs`` that have a language and letters in their text.

    Document frequencies cover all of them.  The weights are trained on about ``rows_per_language`` texts of
    each language, chosen by a hash of the id, and calibrated on a tenth as many others.  Without such
    rows the model knows no language.
    """
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                           F.col(lang_col).cast("string").alias("lang")).where("lang is not null")
    held, total = _document_frequencies(labelled.select(letters_only("text")))
    rarity = np.log((1 + total) / (1 + held)) + 1
    # the languages are few, as each has a row of weights; joining their sizes would move all texts
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not total:
        return LanguageModel([], np.zeros((0, BUCKETS + 1)))
    size = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])[F.col("lang")]
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30) * size / (1.1 * rows_per_language)
    sample = stage(labelled.where(place < 1)
                   .select("id", "lang", letters_only("text").alias("text"),
                           (F.pmod(F.xxhash64(F.lit("part"), "id"), F.lit(11)) > 0).alias("trains")).where("text != ''"), "languages")
    training = sample.where("trains")
    rows = {r.lang: r["count"] for r in training.groupBy("lang").count().collect()}
    languages, shards = sorted(rows), max(-(-sum(rows.values()) // ROWS_PER_SHARD), 1)
    weights = np.zeros((len(languages), BUCKETS + 1))
    if len(languages) < 2:
        return LanguageModel(languages, weights)
    trained = (training.withColumn("at", F.xxhash64("id")).repartition(shards, "at").sortWithinPartitions("at", "lang", "text")
               .select("lang", "text").mapInPandas(_train(rarity, languages), "bucket int, language int, weight double")
               .groupBy("bucket", "language").agg((F.sum("weight") / shards).alias("weight")).toPandas())
    weights[trained.language, trained.bucket] = trained.weight * rarity[trained.bucket]
    model = LanguageModel(languages, weights)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"label": [languages.index(lang) for lang in frame.lang],
                                "scores": list(model.scores(pa.array(frame.text, pa.large_string())))})

    checked = sample.where(F.col("lang").isin(languages) & ~F.col("trains")).mapInPandas(score, "label int, scores array<double>").toPandas()
    if not len(checked):
        return model
    return model._replace(temperature=_temperature(np.stack(checked.scores), checked.label.to_numpy()))
