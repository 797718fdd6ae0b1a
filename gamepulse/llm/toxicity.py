"""Toxicity scores: gradient-boosted trees over dense text features, calibrated by isotonic regression.

The features are rates over the whole text: how dense words of a lexicon are and how near they
stand to a second person, and the shares of capitals, punctuation and obfuscated words.  The lexicon
is learned too: word beginnings that labelled toxic texts hold far more often than others, which
also covers inflected forms.  The lexicon, the trees and the calibration each learn from rows of
their own, so none of them is fitted to what the one before has memorised.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from gamepulse.llm.buffers import row_slices, text_bytes
from gamepulse.session import stage

SAMPLE_ROWS = 20_000
LEXICON_SIZE = 2_000
STEM_LETTERS = range(4, 11)
THRESHOLD = 0.3

# Second-person words of English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch euer sie tu te toi ton ta tes vous votre vos "
    "tú ti tuyo tuya usted ustedes vosotros vuestro".split())
# Digits and signs that stand for letters in disguised words.
STAND_INS = str.maketrans("013457@$!|", "oieastasil")

FEATURES = ("lexicon density", "lexicon words", "strongest lexicon word", "lexicon near second person",
            "second person", "obfuscated words", "capitals", "exclamations", "punctuation", "digits", "words")


class _Words(dict):
    """What is known of a word: lexicon weight, second person, obfuscation.  Bounded."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> int:
        if len(self) > 300_000:
            self.clear()
        core = letters(word)
        weight = max((self.lexicon.get(core[:n], 0.0) for n in STEM_LETTERS if n <= len(core)), default=0.0)
        mixed = core != word.strip(".,;:!?\"'()[]«»¿¡-") and any(c.isalpha() for c in word)
        code = self[word] = min(int(weight * 10), 127) | (core in SECOND_PERSON) << 7 | mixed << 8
        return code


def letters(word: str) -> str:
    """A lower-case word without what disguises it: signs between letters go, stand-ins are read as letters."""
    if word.isalpha():
        return word
    word = word.strip(".,;:!?\"'()[]«»¿¡-")
    if word.isalpha() or not any(c.isalpha() for c in word):
        return word
    return "".join(filter(str.isalpha, word.translate(STAND_INS)))


def _byte_kinds() -> np.ndarray:
    kinds = np.zeros((5, 256), np.uint8)
    kinds[0, ord("A"):ord("Z") + 1] = 1
    kinds[1, [*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = 1
    kinds[2, list(b"!?")] = 1
    kinds[3, list(b"!?.,;:*#%&$@_~^|<>/\\\"'()[]{}+=-")] = 1
    kinds[4, ord("0"):ord("9") + 1] = 1
    return kinds


BYTE_KINDS = _byte_kinds()


def text_features(data: np.ndarray, words: _Words) -> list[float]:
    """The FEATURES of one text, given as UTF-8 bytes."""
    capitals, alphabet, exclamations, punctuation, digits = (
        int(np.bincount(data, minlength=256) @ kind.astype(np.int64)) for kind in BYTE_KINDS)
    tokens = data.tobytes().decode("utf-8", "replace").lower().split()
    codes = np.fromiter(map(words.__getitem__, tokens), np.int16, len(tokens))
    weights, second, mixed = codes & 127, np.flatnonzero(codes & 128), np.count_nonzero(codes & 256)
    hits, n, size = np.flatnonzero(weights), max(len(tokens), 1), max(len(data), 1)
    near = 0
    if len(hits) and len(second):
        after = np.searchsorted(second, hits)
        gap = np.minimum(np.abs(second[np.minimum(after, len(second) - 1)] - hits),
                         np.abs(hits - second[np.maximum(after - 1, 0)]))
        near = np.count_nonzero(gap <= 3)
    return [int(weights.sum()) / 10 / n, float(np.log1p(len(hits))), int(weights.max(initial=0)) / 10,
            near / n, len(second) / n, mixed / n, capitals / max(alphabet, 1), exclamations / size,
            punctuation / size, digits / size, float(np.log1p(len(tokens)))]


def with_features(docs: DataFrame, lexicon: dict[str, float], text_col: str, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of each row and ``_features``, an array of the FEATURES of its text."""
    schema = docs.select(*keep).schema.add("_features", ArrayType(DoubleType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words(lexicon)
        for batch in batches:
            data, offsets = text_bytes(batch.column(batch.schema.names.index("_text")))
            kept = batch.select(list(range(len(keep))))
            for first, last in row_slices(offsets):
                rows = [text_features(data[offsets[i]:offsets[i + 1]], words) for i in range(first, last)]
                part = kept.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(rows, pa.list_(pa.float64()))],
                                                 names=[*keep, "_features"])

    return docs.select(*keep, F.col(text_col).alias("_text")).mapInArrow(run, schema)


def learn_lexicon(texts: DataFrame) -> dict[str, float]:
    """Word beginnings that mark toxic texts, with their log odds, from columns ``text`` and ``toxic``.

    Counts texts, not words, and equal texts of one label once, so copies of one text don't vote together.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for frame in frames:
            for text, toxic in zip(frame.text, frame.toxic):
                cores = {letters(w) for w in set(text.lower().split())}
                found[toxic].update({c[:n] for c in cores for n in STEM_LETTERS if n <= len(c)})
        for toxic, stems in found.items():
            if stems:
                yield pd.DataFrame({"stem": stems.keys(), "toxic": toxic, "n": stems.values()})

    # copies are equal in both columns, so it does not matter which of them stays
    texts = (texts.where("text is not null").select("text", "toxic", F.sha2("text", 256).alias("print"))
             .dropDuplicates(["print", "toxic"]))
    totals = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    stems = (texts.select("text", "toxic").mapInPandas(count, "stem string, toxic int, n long").groupBy("stem")
             .agg(F.sum(F.col("n") * F.col("toxic")).alias("bad"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("good")))
    odds = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("good") + 0.5) / (good + 1))
    chosen = (stems.where(F.col("bad") >= max(2, bad // 100)).withColumn("odds", odds).where("odds >= 2.5")
              .orderBy(F.desc(F.col("bad") * F.col("odds")), "stem").limit(LEXICON_SIZE))
    return {r.stem: r.odds for r in chosen.collect()}


class ToxicityModel(NamedTuple):
    """A fitted scorer; without trees every text gets ``prior``."""

    lexicon: dict[str, float]
    prior: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
        """Adds ``score`` (0 to 1) to the columns ``keep``, by default all; one of that name is replaced.

        Each text is read whole.  Null and empty texts get the score of a text without words.
        """
        keep = [c for c in (docs.columns if keep is None else keep) if c != "score"]
        if self.trees is None:
            return docs.select(*keep, F.lit(self.prior).alias("score"))
        rows = with_features(docs, self.lexicon, text_col, keep)
        return _calibrated(_raw(rows, self.trees), self.calibration).select(*keep, "score")


def _raw(rows: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    scored = trees.transform(rows.withColumn("_vector", array_to_vector("_features")))
    return scored.withColumn("_raw", vector_to_array("_probability")[1])


def _calibrated(rows: DataFrame, calibration: IsotonicRegressionModel) -> DataFrame:
    return calibration.transform(rows).withColumn("score", F.least(F.greatest("_calibrated", F.lit(0.0)), F.lit(1.0)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learns from at most ``sample_rows`` labelled texts, chosen by a hash of their id.

    Labels other than 0 and 1 and labels without a text are left out; the highest of several labels
    of one id counts.  Where too few texts are labelled to learn from, the share of toxic ones is
    every text's score (0 without any).
    """
    chosen = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("_id"), "_id").limit(sample_rows))
    share = F.pmod(F.xxhash64(F.lit("share"), "_id"), F.lit(20))
    # the bound on the sample bounds the broadcast
    sample = stage(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
                   .join(F.broadcast(chosen), "_id").select("text", "toxic", share.alias("share")), "labelled")
    n, bad = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    lexicon = learn_lexicon(sample.where("share < 9"))
    rows = with_features(sample, lexicon, "text", ["toxic", "share"]).repartition(4).cache()
    classes = rows.where("share >= 9").groupBy((F.col("share") < 16).alias("trees"), "toxic").count().count()
    if classes < 4:
        return ToxicityModel(lexicon, bad / n if n else 0.0)
    trees = GBTClassifier(featuresCol="_vector", labelCol="toxic", predictionCol="_tree", maxDepth=3, maxIter=25,
                          stepSize=0.2, seed=7).setProbabilityCol("_probability").setRawPredictionCol("_margin")
    model = trees.fit(rows.where("share >= 9 and share < 16").withColumn("_vector", array_to_vector("_features")))
    held = _raw(rows.where("share >= 16"), model).withColumn("toxic", F.col("toxic").cast("double"))
    calibration = IsotonicRegression(featuresCol="_raw", labelCol="toxic", predictionCol="_calibrated").fit(held)
    rows.unpersist()
    return ToxicityModel(lexicon, bad / n, model, calibration)
