"""Removing passages of lines that occurred before, found by winnowing over line hashes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tern.llm import bloom
from tern.llm.mixing import WORD
from tern.llm.tables import spread_join, stored

_DOC = ["doc_id", "version"]


def _lines(docs: DataFrame) -> DataFrame:
    """The lines with words of each text: their place, hash, and the words up to and with them."""
    lines = docs.select(
        "doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("line", "words_in")
    ).select(*_DOC, "line", F.xxhash64(F.trim("words_in")).alias("hash"), F.regexp_count("words_in", F.lit(WORD)).alias("words"))
    together = lines.where("words > 0").repartition(*_DOC).dropDuplicates([*_DOC, "line"])
    along = Window.partitionBy(*_DOC).orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    return together.withColumn("end", F.sum("words").over(along)).withColumn("start", F.col("end") - F.col("words"))


def _runs(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest run of ``min_words`` words that begins, and the one that ends, at each line."""
    parts = []
    for place, reach in (("start", (0, min_words - 1)), ("end", (1 - min_words, 0))):
        near = Window.partitionBy(*_DOC).orderBy(place).rangeBetween(*reach)
        parts.append(lines.select(
            *_DOC, F.min("line").over(near).alias("first"), F.max("line").over(near).alias("last"), F.sum("words").over(near).alias("size"),
            F.min("hash").over(near).alias("fingerprint"), F.xxhash64(*_DOC, F.min_by("line", "hash").over(near)).alias("place"),
            F.xxhash64(F.collect_list("hash").over(near)).alias("content"),
        ))
    return parts[0].unionByName(parts[1]).where(F.col("size") >= min_words).drop("size")


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``doc_id, version, spans``: line ranges (``first``, ``last``, from 0) that repeat an earlier passage.

    A passage is a run of whole lines with at least ``min_words`` words.  In
    every such window the smallest line hash is its fingerprint, so two copies
    of a passage have a fingerprint in common.  Only windows whose fingerprint
    occurs again are compared, which a Bloom filter picks out where they are.  Windows that begin and windows that end at
    each line extend a match both ways to the last line that is equal.
    The copy in the smallest ``doc_id`` stays, within a text the first; a copy
    that overlaps the first one is no later copy, so the first occurrence of every line stays.
    ``version`` tells texts with the same ``doc_id`` apart.
    """
    runs = stored(_runs(_lines(docs), min_words), "line-windows")
    common = runs.groupBy("fingerprint").agg(F.min("place").alias("a"), F.max("place").alias("b")).where("a != b")
    likely = runs.where(bloom.among(common.select(F.col("fingerprint").alias("key")))(F.col("fingerprint")))
    place = F.struct("doc_id", "version", "first", "last")
    origin = likely.groupBy("content").agg(F.min(place).alias("origin"), F.max(place).alias("latest")).where("origin != latest").drop("latest")
    joined = spread_join(likely, origin, "content", F.xxhash64(*_DOC))
    # If the first copy reaches into this one, so does every other earlier copy.
    same_text = F.col("origin.doc_id").eqNullSafe(F.col("doc_id")) & F.col("origin.version").eqNullSafe(F.col("version"))
    later = joined.where((place > F.col("origin")) & ~(same_text & (F.col("origin.last") >= F.col("first"))))
    in_order = Window.partitionBy(*_DOC).orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = later.select(*_DOC, "first", "last", F.when(F.col("first") <= reached + 1, 0).otherwise(1).alias("begins"))
    spans = begins.withColumn("span", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).groupBy(*_DOC, "span").agg(
        F.min("first").alias("first"), F.max("last").alias("last"))
    return spans.groupBy(*_DOC).agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("spans"))


def without_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``doc_id, text, removed_lines, spans`` with later copies of passages removed, a row for each row of ``docs``.

    Only texts that may have such a passage are shuffled.
    Null and empty texts, and texts without a repeated passage, are returned
    as they are.  Rows that are equal in ``doc_id`` and text count as one.
    Rows with a null ``doc_id`` are compared like others and sort first.
    """
    found = stored(repeated_passages(docs, min_words), "repeated-passages").withColumnsRenamed({"doc_id": "found_id", "version": "found_version"})
    touched = bloom.among(found.select(F.xxhash64("found_id", "found_version").alias("key")))
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    texts = texts.withColumn("touched", touched(F.xxhash64("doc_id", "version")))
    none = F.array().cast("array<struct<first:int,last:int>>")
    whole = texts.where("NOT touched").select("doc_id", "text", F.lit(0).cast("long").alias("removed_lines"), none.alias("spans"))
    same = texts["doc_id"].eqNullSafe(found["found_id"]) & (texts["version"] == found["found_version"])
    joined = texts.where("touched").join(found, same, "left")
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.exists("spans", lambda span: (i >= span["first"]) & (i <= span["last"])))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["last"] - span["first"] + 1)
    cleaned = joined.select(
        "doc_id", F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce(removed, F.lit(0)).alias("removed_lines"), F.coalesce("spans", none).alias("spans"),
    )
    return whole.unionByName(cleaned)
