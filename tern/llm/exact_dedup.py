"""Exact de-duplication: a Bloom filter finds texts that may repeat, and only those are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tern.llm import bloom
from tern.llm.tables import spread_join, stored

#: What each copy of a text agrees on.
TEXT_SHA256 = "text_sha256"

#: SQL that states the result of :func:`exact_duplicates` over the table ``documents``.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def exact_duplicates(
    docs: DataFrame,
    text: str | Column = "text",
    bits_per_text: int = 16,
    max_filter_bytes: int = 32 << 20,
) -> DataFrame:
    """Which document stays of each group with equal texts: the one with the largest ``doc_id``.

    ``text`` may be an expression that normalises the text.  The first pass
    counts hashed bit positions and keeps those hit more than once as a Bloom
    filter; the second tests each text's hash against it.  Texts that miss are
    unique and pass straight through; the rest, few beyond the true copies,
    are grouped by their SHA-256.  The filter never exceeds
    ``max_filter_bytes``: in a corpus too large for it more texts are grouped,
    and the result is the same.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, a row for each
    row of ``docs``.  A null text counts as empty, and empty texts are copies
    of each other.  Rows that share the staying ``doc_id`` all stay.  A null
    ``doc_id`` stays only in a group without any other.
    """
    value = F.col(text) if isinstance(text, str) else text
    hashed = stored(docs.select("doc_id", F.sha2(F.coalesce(value, F.lit("")), 256).alias(TEXT_SHA256)), "text-hashes")
    segments = bloom.segment_count(hashed.count(), bits_per_text, max_filter_bytes)
    bits = bloom.bit_positions(F.col(TEXT_SHA256), segments, hashes=2)
    repeated_bits = (
        hashed.select(F.explode(F.array_distinct(F.array(*bits))).alias("position"))
        .groupBy("position").count().where("count > 1")
    )
    repeated = bloom.build(repeated_bits, segments)
    marked = hashed.withColumn("maybe", bloom.may_contain(repeated.scalar(), bits))
    unique = marked.where(~F.col("maybe")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), TEXT_SHA256
    )
    candidates = marked.where("maybe").drop("maybe")
    groups = candidates.groupBy(TEXT_SHA256).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    grouped = spread_join(candidates, groups, TEXT_SHA256, F.col("doc_id"))
    return (
        unique.unionByName(grouped)
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), TEXT_SHA256)
    )
