"""Exact deduplication with a two-pass Bloom filter, in DataFrame functions only.

Pass one hashes every text to a cell and counts rows by cell; pass two does the same with a second
hash over the rows whose first cell was hit more than once.  Cells hit at least twice form two
bitmaps.  A row that misses either bitmap has no copy and passes straight through; only the others
are shuffled and grouped by their full fingerprint, so false positives cost time but never change
a result.

There are 32 cells for each row, however many rows there are, and only the cells hit twice enter the
bitmaps that every task gets.  Their size therefore follows the number of different texts that repeat.
Texts with more than a thousandth of all rows, fewer than a thousand texts, find their group without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.bitmap_filter import MAX_FILTER_BITS, bitmap_blocks, cell, filter_bits, with_hit
from gamepulse.session import stage


def fingerprint(text: Column) -> Column:
    """SHA-256 (hex) of a text whose runs of ASCII white space count as one space; null is empty."""
    folded = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.sha2(folded.cast("binary"), 256)


# Hashes have 64 bits, of which one is the sign.
MAX_CELLS = 1 << 62
# A text is frequent if it has more than one in so many rows.
FREQUENT = 1000


def _repeated_cells(rows: DataFrame, seed: int, cells: int, max_filter_bits: int) -> tuple[DataFrame, int]:
    """Bitmap, and its size, of the ``cells`` that more than one row falls into.

    Both sizes are powers of two, so a key's cell in the bitmap is its cell among all, folded.
    """
    hits = rows.groupBy(cell(F.col("text_sha256"), cells, seed).alias("cell")).count().where("count > 1")
    hits = stage(hits.select("cell"), "repeated-cells")
    bits = filter_bits(hits.count(), most=1 << (max_filter_bits.bit_length() - 1))
    return bitmap_blocks(hits.select((F.pmod(F.col("cell") - 1, F.lit(bits)) + 1).alias("cell"))), bits


def _mark(rows: DataFrame, prints: DataFrame, id_col: str, max_filter_bits: int) -> DataFrame:
    """Adds ``keep_id``, ``group_size`` and ``kept`` to ``rows``, which have ``text_sha256``; ``prints`` has it alone."""
    key, total = F.col("text_sha256"), prints.count()
    cells = filter_bits(total, most=MAX_CELLS)
    first, bits1 = _repeated_cells(prints, 1, cells, max_filter_bits)
    second, bits2 = _repeated_cells(with_hit(prints, key, first, bits1, 1, "_hit").where("_hit"), 2, cells, max_filter_bits)
    marked = with_hit(with_hit(rows, key, first, bits1, 1, "_hit1"), key, second, bits2, 2, "_hit2")
    marked = marked.withColumn("_maybe", F.col("_hit1") & F.col("_hit2")).drop("_hit1", "_hit2")

    maybe = marked.where("_maybe").drop("_maybe")
    groups = stage(maybe.groupBy("text_sha256").agg(F.min(id_col).alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "copies")
    is_frequent = F.col("group_size") * FREQUENT > total
    frequent = groups.where(is_frequent)
    others = maybe.join(F.broadcast(frequent.select("text_sha256")), "text_sha256", "left_anti").join(groups.where(~is_frequent), "text_sha256")
    grouped = (maybe.join(F.broadcast(frequent), "text_sha256").unionByName(others)
               .withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id"))))
    alone = marked.where("not _maybe").drop("_maybe").withColumns({
        "keep_id": F.col(id_col), "group_size": F.lit(1).cast("long"), "kept": F.lit(True)})
    return alone.unionByName(grouped)


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                max_filter_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """For each row of ``docs`` the row of equal text that stays in its place.

    Returns the id, ``keep_id`` (smallest id of the equal texts), ``group_size`` (their number of rows),
    ``kept`` and ``text_sha256``.  A null text is empty.  A null id never stands for others; rows that
    repeat id and text get equal answers.  Each bitmap takes 32 bits for each repeated text up to
    ``max_filter_bits``; beyond that more rows are shuffled and the result is the same.
    """
    prints = stage(docs.select(id_col, fingerprint(F.col(text_col)).alias("text_sha256")), "fingerprints")
    return _mark(prints, prints.select("text_sha256"), id_col, max_filter_bits)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each distinct text, with the columns of ``docs``: that with the smallest id.

    Of rows that repeat id and text, any one stays.
    """
    rows = docs.select(F.struct("*").alias("_row"), F.col(id_col).alias("_id"),
                       fingerprint(F.col(text_col)).alias("text_sha256"))
    marked = _mark(rows, stage(rows.select("text_sha256"), "fingerprints"), "_id", MAX_FILTER_BITS).where("kept")
    alone = marked.where("group_size = 1").select("_row")
    firsts = marked.where("group_size > 1").groupBy("text_sha256").agg(F.first("_row").alias("_row")).select("_row")
    return alone.unionByName(firsts).select("_row.*")
