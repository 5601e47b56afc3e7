"""Bloom filters built and probed with Spark's own functions.

A filter is one row holding an array of bitmaps.  Probing reads it through a
scalar subquery, so the probed rows are neither joined nor shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tern.llm.tables import stored

#: Bits in one value of Spark's ``bitmap_construct_agg``.
SEGMENT_BITS = 32768


def segment_count(keys: int, bits_per_key: int, max_bytes: int) -> int:
    """Bitmaps that ``keys`` keys need, at most ``max_bytes`` in all."""
    wanted = -(-keys * bits_per_key // SEGMENT_BITS)
    return max(1, min(wanted, max_bytes * 8 // SEGMENT_BITS))


def bit_positions(key: Column, segments: int, hashes: int, salt: int = 0) -> list[Column]:
    """The ``hashes`` bits of a key; another salt gives independent ones."""
    return [F.pmod(F.xxhash64(F.lit(salt), F.lit(i), key), F.lit(segments * SEGMENT_BITS)) for i in range(hashes)]


def build(positions: DataFrame, segments: int) -> DataFrame:
    """One row and column, the filter in which the bits in column ``position`` are set."""
    spark = positions.sparkSession
    bitmaps = (
        positions.select(
            F.floor(F.col("position") / SEGMENT_BITS).cast("int").alias("segment"),
            F.pmod("position", F.lit(SEGMENT_BITS)).alias("bit"),
        )
        .repartition("segment")  # else each task would send whole bitmaps for the few bits it has
        .groupBy("segment").agg(F.bitmap_construct_agg("bit").alias("bitmap"))
    )
    every = spark.range(segments).select(F.col("id").cast("int").alias("segment"))
    packed = every.join(bitmaps, "segment", "left").agg(
        F.array_sort(F.collect_list(F.struct("segment", F.coalesce("bitmap", F.lit(b"")).alias("bitmap")))).alias("all")
    )
    return packed.select(F.col("all.bitmap").alias("filter"))


def may_contain(bloom: Column, positions: list[Column]) -> Column:
    """True when all the bits are set in ``bloom``, a filter read with ``DataFrame.scalar()``."""
    found = F.lit(True)
    for position in positions:
        bitmap = F.element_at(bloom, (F.floor(position / SEGMENT_BITS) + 1).cast("int"))
        bit = F.pmod(position, F.lit(SEGMENT_BITS)).cast("int")
        byte = F.conv(F.hex(F.substring(bitmap, F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        found = found & F.coalesce(F.getbit(byte, F.pmod(bit, F.lit(8))) == 1, F.lit(False))
    return found


def among(keys: DataFrame, bits_per_key: int = 10, hashes: int = 4, max_bytes: int = 32 << 20) -> Callable[[Column], Column]:
    """A test that is true for all values in the column ``key`` and false for nearly all others.

    With more keys than ``max_bytes`` can tell apart it is true more often, so
    use it only ahead of an exact step.
    """
    known = stored(keys.select("key"), "filter-keys")
    segments = segment_count(known.count(), bits_per_key, max_bytes)
    positions = F.explode(F.array(*bit_positions(F.col("key"), segments, hashes))).alias("position")
    bloom = stored(build(known.select(positions), segments), "filter")
    return lambda key: may_contain(bloom.scalar(), bit_positions(key, segments, hashes))
