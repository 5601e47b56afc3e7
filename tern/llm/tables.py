"""Helpers that several corpus operators share: stored intermediate tables and joins that spread hot keys."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tern.session import new_work_dir


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """``frame`` written to the shared work folder and read back.

    This cuts the lineage, so a lost executor costs a re-read and not the
    work before it, and it lets later steps read single columns.
    """
    path = new_work_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def spread_join(rows: DataFrame, groups: DataFrame, key: str, spread_by: Column, how: str = "inner",
                ways: int = 16) -> DataFrame:
    """Equi-join of many ``rows`` with one row per ``key`` in ``groups``, a hot key being dealt to ``ways`` tasks.

    Only the small side is repeated, once for each way.
    """
    dealt = rows.withColumn("_way", F.pmod(F.xxhash64(spread_by), F.lit(ways)).cast("int"))
    repeated = groups.withColumn("_way", F.explode(F.sequence(F.lit(0), F.lit(ways - 1))))
    return dealt.join(repeated, [key, "_way"], how).drop("_way")


@contextmanager
def arrow_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Send Python tasks at most so many rows at once, for jobs run within the block whose rows are large."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)
