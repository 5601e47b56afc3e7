"""Mixing sources to target weights with a low-discrepancy schedule of equal blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tern.llm.tables import stored

#: Fractional part of the golden ratio, whose multiples fill the unit interval evenly.
GOLDEN = 0.6180339887498949
#: Blocks that a source is cut into at most, of one word at least, so small sources have small blocks in any corpus.
BLOCKS = 1 << 16
MOST_PASSES = 3
#: Parts in which each source's words and the schedule's slots are counted off, so that no task holds all of them.
_PARTS = 1024
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sized: DataFrame) -> DataFrame:
    """``source, source_no, source_size, target`` for each source of ``sized`` (``source, size``).

    Sources in code-point order, null last, weigh 1, 2, 3, repeating, and share
    the whole size by weight.  No target exceeds ``MOST_PASSES`` times its
    source: what is cut off goes to the others by weight.  Sorted by the level
    at which each source is full, the first one that is not full when all
    before it are gives the common level.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = sources.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    full = numbered.withColumn("weight", F.col("source_no") % 3 + 1).withColumn("most", F.col("source_size") * MOST_PASSES)
    order = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    left = F.sum("source_size").over(Window.partitionBy()) - F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, 0)) + F.col("most")
    level = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    common = F.first(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level")), ignorenulls=True)
    return full.withColumn("level", level).select(
        "source", "source_no", "source_size",
        F.least(F.col("most").cast("double"), common.over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) * F.col("weight")).alias("target"),
    )


def with_blocks(targets: DataFrame) -> DataFrame:
    """``targets`` with ``block``, the words in a block of the source, and ``blocks``, how many it has."""
    cut = targets.withColumn("block", F.greatest(F.lit(1), F.ceil(F.col("source_size") / BLOCKS)))
    return cut.withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("source_size") / F.col("block"))))


def schedule(cut: DataFrame) -> DataFrame:
    """``source_no, block_no, places``: the slots of the mix that each block fills, at most ``MOST_PASSES``.

    There are as many slots as blocks in all targets, numbered in the order of
    the mix.  Multiples of the golden ratio are looked up in the cumulative
    targets, part by part, which spreads each source evenly over the mix.  A
    source's slots, at most ``MOST_PASSES * BLOCKS``, are ranked and take its blocks in turn.
    """
    wanted = cut.where("target > 0").select("source_no", (F.col("target") / F.col("block")).alias("share"))
    slots = round(wanted.agg(F.sum("share")).first()[0] or 0)
    share = F.sum("share").over(Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)) / F.sum("share").over(Window.partitionBy())
    starts = wanted.select("source_no", F.coalesce(share, F.lit(0.0)).alias("point"))
    ends = F.coalesce(F.lead("point").over(Window.orderBy("source_no")), F.lit(1.0))
    parts = F.sequence(F.floor(F.col("point") * _PARTS), F.floor(ends * _PARTS))
    starts = starts.withColumn("parts", parts).select(F.explode("parts").alias("part"), "point", F.lit(-1).cast("long").alias("slot"), "source_no")
    point = (F.col("id") + 0.5) * GOLDEN
    points = cut.sparkSession.range(slots).select((point - F.floor(point)).alias("point"), F.col("id").alias("slot"), F.lit(None).cast("int").alias("source_no"))
    points = points.withColumn("part", F.floor(F.col("point") * _PARTS))
    along = Window.partitionBy("part").orderBy("point", "slot").rowsBetween(Window.unboundedPreceding, 0)
    mapped = starts.unionByName(points).withColumn("source_no", F.last("source_no", ignorenulls=True).over(along)).where("slot >= 0")
    ranked = mapped.withColumn("turn", F.row_number().over(Window.partitionBy("source_no").orderBy("slot")) - 1)
    turns = ranked.join(cut.select("source_no", "blocks"), "source_no").where(F.col("turn") < MOST_PASSES * F.col("blocks"))
    return turns.groupBy("source_no", F.pmod("turn", "blocks").alias("block_no")).agg(F.array_sort(F.collect_list("slot")).alias("places"))


def mix(docs: DataFrame, words: Column | None = None) -> DataFrame:
    """How much of each document a mix with the targets of :func:`source_targets` takes.

    Each source's documents are laid end to end in an order hashed from
    ``doc_id`` and cut into blocks of equally many words, which fill its slots in turn,
    starting again after the last one.  Returns ``doc_id,
    source, size, source_size, target, taken`` (words, repeats counted),
    ``places`` (the slots that the block with the document's first word fills,
    which put the mix in order) and ``copies``, their number, a row for each row of ``docs``.  No document is taken more than three
    times.  Null and empty texts have size 0 and are never taken; ``source``
    may be null.  The same rows always give the same mix.
    """
    size = words if words is not None else F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD))
    key = F.xxhash64(F.lit("mix"), "doc_id")
    sized = stored(docs.select("doc_id", "source", size.cast("long").alias("size"), key.alias("key")), "document-sizes")
    targets = stored(with_blocks(source_targets(sized)), "source-targets")
    block = F.col("block")

    known = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    dealt = known.withColumn("part", F.pmod("key", F.lit(_PARTS)))
    parts = dealt.groupBy("source_no", "part").agg(F.sum("size").alias("part_size"))
    before = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("source_no", "part", F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("offset"))
    along = Window.partitionBy("source_no", "part").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        dealt.join(offsets, ["source_no", "part"])
        .withColumn("end", F.col("offset") + F.sum("size").over(along))
        .withColumn("start", F.col("end") - F.col("size"))
        .withColumn("row", F.row_number().over(along))
    )
    covered = placed.withColumn("block_no", F.explode_outer(
        F.when(F.col("size") > 0, F.sequence(F.floor(F.col("start") / block), F.floor((F.col("end") - 1) / block)))
    ))
    filled = covered.join(schedule(targets), ["source_no", "block_no"], "left")
    filled = filled.withColumn("places", F.coalesce("places", F.array().cast("array<long>")))
    words_in = F.least("end", (F.col("block_no") + 1) * block) - F.greatest("start", F.col("block_no") * block)
    return (
        filled.groupBy("source_no", "part", "row")
        .agg(
            *[F.first(name).alias(name) for name in ("doc_id", "source", "size", "source_size", "target")],
            F.coalesce(F.sum(words_in * F.size("places")), F.lit(0)).alias("taken"),
            F.coalesce(F.min_by("places", "block_no"), F.array().cast("array<long>")).alias("places"),
        )
        .withColumn("copies", F.size("places"))
        .drop("source_no", "part", "row")
    )


def mixed(docs: DataFrame, place: str | None = None) -> DataFrame:
    """``docs`` with each document as often as :func:`mix` takes the block it begins in, up to three times.

    Sorted by the column that ``place`` names, if it is given, every long stretch
    has words of all sources near their target shares.  Rows with the same ``doc_id`` are taken equally often.
    """
    most = F.max(F.struct("copies", "places"))["places"]
    taken = mix(docs).where("copies > 0").groupBy(F.col("doc_id").alias("_mixed")).agg(most.alias("_places"))
    placed = docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_mixed"))).withColumn("_place", F.explode("_places"))
    return placed.select(*docs.columns, *([F.col("_place").alias(place)] if place else []))
