"""Finds and redacts personal data, in DataFrame functions only.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers.  Wide generators then
propose spans that may overlap each other and that the patterns miss, such as numbers with other
separators or disguised addresses.  Boosted trees score these by format and context, and a threshold
for each kind, calibrated on held-out spans, selects the ones to add.  The trees learn from disguised
forms of what the strict patterns accept and from what they reject, and are turned into SQL expressions, so a text is read and
redacted in one pass without a shuffle.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SAMPLE_DOCS = 20_000
PRECISION = 0.98
MIN_ACCEPTED = 20

# Possessive quantifiers and look-behinds keep the search linear in very long runs of one kind of sign.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
MAIL_LIKE = (r"(?i)(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++\x20?(?:@|\(at\)|\[at\])\x20?"
             r"[A-Za-z0-9-]++(?:(?:\.|\x20?\(dot\)\x20?|\x20?\[dot\]\x20?)[A-Za-z0-9-]++)++")
NUMBER_LIKE = r"\(?[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+"
CONTEXT = r"(?i)(?:phone|tel|call|fax|mobil|mail|contact|card|visa|carte|karte|tarjeta|\bip|address)\W{0,3}\w{0,8}\W{0,3}$"

SPAN = "array<struct<start:int,kind_no:int,end:int,value:string,before:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _octets(value: Column) -> Column:
    """Whether a value has four numbers of at most 255."""
    parts = F.filter(F.split(value, "[^0-9]+"), lambda x: x != "")
    small = F.forall(parts, lambda x: (F.length(F.ltrim(x, F.lit("0"))) <= 3)
                     & (F.coalesce(F.substring(F.ltrim(x, F.lit("0")), 1, 4).try_cast("int"), F.lit(0)) <= 255))
    return (F.size(parts) == 4) & small


def _valid(kind: str, value: Column) -> Column:
    n = F.length(_digits(value))
    return {"email": F.lit(True), "ip": _octets(value), "card": n.between(12, 19) & _luhn(_digits(value)),
            "phone": n.between(9, 15)}[kind]


def _let(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once however often the body reads it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _in_blocks(items: Column) -> Column:
    """An array cut into about as many blocks as each of them has items."""
    width = F.greatest(F.ceil(F.sqrt(F.size(items))), F.lit(1)).cast("int")
    firsts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), width)
    return F.transform(firsts, lambda first: F.slice(items, first, width))


def _running(values: Column, combine) -> Column:
    """Running totals of an array of int under ``combine`` (a sum, a maximum).

    Each step of a fold copies what it has found so far, so blocks are folded apart and then carried on.
    """
    def fold(block: Column) -> Column:
        last = lambda found, x: F.coalesce(combine(F.try_element_at(found, F.lit(-1)), x), x)
        return F.aggregate(block, F.array().cast("array<int>"), lambda found, x: F.array_append(found, last(found, x)))

    def carried(blocks: Column) -> Column:
        ends = fold(F.transform(blocks, lambda block: F.coalesce(F.try_element_at(block, F.lit(-1)), F.lit(0))))
        return _let(ends, lambda ends: F.flatten(F.transform(blocks, lambda block, i: _let(
            F.get(ends, i - 1), lambda before: F.transform(block, lambda x: F.coalesce(combine(x, before), x))))))

    return _let(values, lambda values: _let(F.transform(_in_blocks(values), fold), carried))


def _matches(text: Column, pattern: str, kind_no: Column | int, needs: str = "") -> Column:
    """All matches of ``pattern`` with their place in code points and the 30 signs before them."""
    gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), 0)

    def size(pair: Column) -> Column:
        return F.length(pair["gap"]) + F.coalesce(F.length(pair["value"]), F.lit(0))

    def span(pair: Column, end: Column) -> Column:
        return F.struct((end - F.length(pair["value"])).alias("start"), F.lit(kind_no).alias("kind_no"), end.alias("end"),
                        pair["value"].alias("value"), F.right(pair["gap"], F.lit(30)).alias("before"))

    def spans(pairs: Column) -> Column:
        placed = F.zip_with(pairs, _running(F.transform(pairs, size), lambda a, b: a + b), span)
        return F.filter(placed, lambda s: s["value"].isNotNull()).cast(SPAN)

    found = _let(F.arrays_zip(gaps.alias("gap"), values.alias("value")), spans)
    return F.when(F.contains(text, F.lit(needs)) & text.rlike(pattern), found).otherwise(F.array().cast(SPAN))


def strict_spans(text: Column) -> Column:
    """Spans that the strict patterns find and their checks accept, by start, then kind."""
    def accepted(kind_no: int, kind: str) -> Column:
        return F.filter(_matches(text, PATTERNS[kind], kind_no, NEEDS[kind]), lambda s: _valid(kind, s["value"]))

    return F.array_sort(F.concat(*(accepted(i, kind) for i, kind in enumerate(KINDS))))


def of_kind(spans: Column, kind: str) -> Column:
    """The spans of one kind."""
    return F.filter(spans, lambda s: s["kind_no"] == KINDS.index(kind))


def proposed_spans(text: Column) -> Column:
    """Spans of the wide generators; their kind is what their form resembles most."""
    def named(span: Column) -> Column:
        value, n = span["value"], F.length(_digits(span["value"]))
        kind = F.when(_octets(value), 1).when((n >= 12) & _luhn(_digits(value)), 2).otherwise(3)
        return span.withField("kind_no", kind.cast("int"))

    return F.concat(_matches(text, MAIL_LIKE, 0),
                    F.transform(_matches(text, NUMBER_LIKE, 3), named))


def span_features(span: Column) -> list[Column]:
    """Format and context of a span as numbers; signs that only the strict patterns ask for are left out."""
    value, digits = span["value"], _digits(span["value"])
    groups = F.filter(F.split(value, "[^0-9]+"), lambda x: x != "")
    last = F.length(F.try_element_at(groups, F.lit(-1)))
    before_last = F.length(F.try_element_at(groups, F.lit(-2)))
    found = [span["kind_no"], F.length(digits), F.size(groups), last, before_last, F.length(value),
             _octets(value).cast("int"), _luhn(digits).cast("int"),
             F.size(F.split(value, r"(?i)\.|dot")), span["before"].rlike(CONTEXT).cast("int"),
             span["before"].rlike(r"[A-Za-z0-9=_\"'/-]$").cast("int")]
    return [F.coalesce(x.cast("double"), F.lit(0.0)) for x in found]


def _apart(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of ``others``."""
    def marked(items: Column, other: bool) -> Column:
        return F.transform(items, lambda s: F.struct(s["start"].alias("start"), F.lit(other).alias("other"), s.alias("span")))

    def chosen(both: Column) -> Column:
        # in order of their starts, a span must begin after all others before it and end before the next other
        ended = _running(F.transform(both, lambda s: F.when(s["other"], s["span"]["end"]).otherwise(0)), F.greatest)
        begins = F.reverse(F.transform(both, lambda s: F.when(s["other"], -s["start"]).otherwise(-(1 << 31) + 1)))
        free = F.zip_with(F.zip_with(both, ended, lambda s, end: F.struct(s.alias("s"), (end <= s["start"]).alias("free"))),
                          F.reverse(_running(begins, F.greatest)),
                          lambda s, begin: F.when(~s["s"]["other"] & s["free"] & (-begin >= s["s"]["span"]["end"]), s["s"]["span"]))
        return F.filter(free, lambda s: s.isNotNull())

    return F.when(F.size(others) == 0, spans).otherwise(_let(F.array_sort(F.concat(marked(spans, False), marked(others, True))), chosen))


class SpanModel(NamedTuple):
    """Boosted trees as text and the least score of an added span of each kind (none: nothing is added)."""

    trees: str
    thresholds: dict[int, float]

    def score(self, features: list[Column]) -> Column:
        """Sum of all trees for ``features``."""
        lines = [line.strip() for line in self.trees.splitlines()[1:] if line.strip()]

        def branch() -> Column:
            line = lines.pop(0)
            if line.startswith("Predict"):
                return F.lit(float(line.split()[1]))
            index, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
            low = branch()
            lines.pop(0)  # the matching "Else"
            return F.when(features[int(index)] <= float(limit), low).otherwise(branch())

        total = F.lit(0.0)
        while lines:
            weight = float(re.match(r"Tree \d+ \(weight (\S+)\)", lines.pop(0))[1])
            total = total + branch() * weight
        return total

    def spans(self, text: Column, strict: Column) -> Column:
        """``strict`` spans and the added ones, which overlap none of them, by start, then kind."""
        if not self.thresholds:
            return strict

        def add(span: Column) -> Column:
            least = F.lit(float("inf"))
            for kind, threshold in self.thresholds.items():
                least = F.when(span["kind_no"] == kind, threshold).otherwise(least)
            return self.score(span_features(span)) >= least

        return F.array_sort(F.concat(strict, F.filter(_apart(proposed_spans(text), strict), add)))


def _disguised(span: Column) -> Column:
    """Spans that the wide generators find where a strict span is written in a form that the patterns miss."""
    kind, value = span["kind_no"], span["value"]
    mail = F.regexp_replace(F.regexp_replace(value, "@", " (at) "), r"\.", " (dot) ")
    other = (F.when(kind == 0, mail).when(kind == 1, F.regexp_replace(value, r"\.", ". "))
             .when(kind == 2, F.regexp_replace(value, r"[\x20-]", ".")).otherwise(F.regexp_replace(value, r"^\+", "00")))
    found = F.filter(proposed_spans(F.concat(span["before"], other)), lambda s: s["end"] > F.length(span["before"]))
    return F.when(other != value, found).otherwise(F.array().cast(SPAN))


def fit_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_docs: int = SAMPLE_DOCS) -> SpanModel:
    """Learns from the proposed spans of at most ``sample_docs`` texts, chosen by a hash of their id.

    The examples of personal data are the spans that the strict patterns accept, rewritten in forms that they
    miss; the others are proposed spans that overlap no accepted one.  A third of the texts calibrates: the
    threshold of a kind is the least score from which ``PRECISION`` of the spans are personal data.  A kind
    with under ``MIN_ACCEPTED`` such spans gets none.
    """
    ids = (docs.select(F.col(id_col).alias("_id")).where("_id is not null").distinct()
           .orderBy(F.xxhash64("_id"), "_id").limit(sample_docs))
    text = F.col("_text")

    def labelled(spans: Column, label: int) -> Column:
        return F.transform(spans, lambda s: F.struct(s.alias("span"), F.lit(label).alias("label")))

    examples = F.concat(labelled(_apart(proposed_spans(text), F.col("_strict")), 0),
                        labelled(F.flatten(F.transform("_strict", _disguised)), 1))
    rows = (docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
            .join(F.broadcast(ids), "_id").withColumn("_strict", strict_spans(text))
            .select((F.pmod(F.xxhash64(F.lit("part"), "_id"), F.lit(3)) == 0).alias("held"), F.explode(examples).alias("example"))
            .select("held", F.col("example.span.kind_no").alias("kind"), F.col("example.label").alias("label"),
                    F.array(*span_features(F.col("example.span"))).alias("features")).repartition(4).cache())
    if rows.where("not held").select("label").distinct().count() < 2:
        rows.unpersist()
        return SpanModel("", {})
    trees = GBTClassifier(featuresCol="vector", labelCol="label", maxDepth=3, maxIter=15, stepSize=0.3, seed=7).fit(
        rows.where("not held").withColumn("vector", array_to_vector("features")))
    model = SpanModel(trees.toDebugString, {})
    features = [F.col("features")[i] for i in range(len(span_features(F.lit(None).cast(SPAN)[0])))]
    scores = (rows.where("held").groupBy("kind", model.score(features).alias("score"))
              .agg(F.sum("label").alias("good"), F.count(F.lit(1)).alias("n")).orderBy("kind", F.desc("score")).collect())
    rows.unpersist()
    thresholds, seen = {}, {}
    for r in scores:
        good, n = seen.get(r.kind, (0, 0))
        seen[r.kind] = good, n = good + r.good, n + r.n
        if good >= max(MIN_ACCEPTED, PRECISION * n):
            thresholds[r.kind] = r.score
    return SpanModel(model.trees, thresholds)


def find_personal_data(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """Adds ``strict_spans`` and ``spans``: arrays of start, kind (its place in KINDS), end (exclusive),
    value and the signs before, in code points; columns of these names are replaced.

    Each text is read whole; null and empty ones have no spans.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.drop("strict_spans", "spans").withColumn("strict_spans", strict_spans(text))
    return found.withColumn("spans", model.spans(text, F.col("strict_spans")))


def redact(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind, such as ``[email]``.

    Overlapping spans become one, named for the first.  Other columns and a null text stay as they are.
    """
    spans, text = F.col("_found.spans"), F.col(text_col)

    def cut(span: Column, end: Column) -> Column:
        return F.struct(span["start"].alias("start"), span["kind_no"].alias("kind_no"), end.alias("end"))

    def replaced(block: Column, before: Column) -> Column:
        """The text from ``before`` to the last span of a block, which is cut out first, as finding a place takes as long as it is far."""
        piece = F.substring(text, before + 1, F.element_at(block, -1)["start"] - before)

        def part(span: Column, i: Column, piece: Column) -> Column:
            at = F.coalesce(F.get(block, i - 1)["end"], before)
            label = F.concat(F.lit("["), F.element_at(F.array(*map(F.lit, KINDS)), span["kind_no"] + 1), F.lit("]"))
            return F.when(span["start"] >= at, F.concat(F.substring(piece, at - before + 1, span["start"] - at), label)).otherwise("")

        return _let(piece, lambda piece: F.array_join(F.transform(block, lambda span, i: part(span, i, piece)), ""))

    def joined(blocks: Column) -> Column:
        parts = F.transform(blocks, lambda block, i: replaced(block, F.coalesce(F.element_at(F.get(blocks, i - 1), -1)["end"], F.lit(0))))
        rest = F.element_at(F.element_at(blocks, -1), -1)["end"]
        return F.concat(F.array_join(parts, ""), F.substring(text, rest + 1, F.length(text)))

    ends = _running(F.transform(spans, lambda s: s["end"]), F.greatest)
    clean = _let(F.zip_with(spans, ends, cut), lambda cuts: _let(_in_blocks(cuts), joined))
    strict = F.col("_found.strict")
    found = docs.withColumn("_found", F.struct(strict_spans(F.coalesce(text, F.lit(""))).alias("strict")))
    found = found.withColumn("_found", F.struct(model.spans(F.coalesce(text, F.lit("")), strict).alias("spans")))
    return found.withColumn(text_col, F.when(F.size(spans) > 0, clean).otherwise(text)).select(*docs.columns)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["kind_no"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
