"""Bloom filters of bounded size as bitmap blocks, built and read with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 32768
MAX_FILTER_BITS = 1 << 29


def filter_bits(keys: int, per_key: int = 32, most: int = MAX_FILTER_BITS) -> int:
    """Bits of a filter for so many keys: a power of two, at most ``most`` (64 MB by default)."""
    return min(max(BLOCK_BITS, 1 << (per_key * max(keys, 1) - 1).bit_length()), most)


def cell(key: Column, bits: int, seed: int) -> Column:
    """Cell of a key, from 1."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(bits)) + 1


def bitmap_blocks(cells: DataFrame) -> DataFrame:
    """Blocks (``_block``, ``_bits``) of the bitmap in which every ``cell`` is set."""
    return cells.groupBy(F.bitmap_bucket_number("cell").alias("_block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("_bits"))


def with_hit(rows: DataFrame, key: Column, blocks: DataFrame, bits: int, seed: int, name: str) -> DataFrame:
    """Adds column ``name``: whether the key's cell is set.  The broadcast has at most ``bits`` bits."""
    at = F.bitmap_bit_position(cell(key, bits, seed))
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10)
    hit = F.coalesce(F.getbit(byte.cast("long"), (at % 8).cast("int")) == 1, F.lit(False))
    return (rows.join(F.broadcast(blocks), F.bitmap_bucket_number(cell(key, bits, seed)) == F.col("_block"), "left")
            .withColumn(name, hit).drop("_block", "_bits"))


def near_ids(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is among ``ids``, and a few more: spares a join that follows moving the others."""
    bits = filter_bits(ids.count())
    blocks = bitmap_blocks(ids.select(cell(F.col(column), bits, 3).alias("cell")))
    return with_hit(rows, F.col(column), blocks, bits, 3, "_near").where("_near").drop("_near")
