"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tern.llm.tables import spread_join, stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node in ``links`` (``a``, ``b``); root is the smallest node it is connected to.

    Alternates two steps that reattach neighbours to the smallest one they
    see: first the larger neighbours of each node, then the smaller ones.  The
    links become stars in about as many passes as the logarithm of the longest
    path.  Each pass is written to the work folder, and nodes with very many
    links are dealt to several tasks.
    """
    stars = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    seen = None
    while seen != (seen := _digest(stars)):
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = spread_join(both.where("b > a"), least, "a", F.col("b")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a > b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = spread_join(larger, least, "a", F.col("b")).select("b", "least").toDF("a", "b")
        stars = stored(smaller.unionByName(least.toDF("a", "b")).where("a > b").distinct(), "links")
    return stars.unionByName(stars.select(F.col("b").alias("a"), "b")).distinct().toDF("node", "root")


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
