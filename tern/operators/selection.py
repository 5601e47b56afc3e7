"""Exact medians and most frequent values of large tables, found without sorting or shuffling all of their values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tern.operators.relational import top_k
from tern.sources.sinks import write_parquet

#: Shares of a group's rows at which a range of values is split.
SPLITS = [i / 64 for i in range(65)]


def narrowed_median(df: DataFrame, keys: Sequence[str], value: str, path: str) -> DataFrame:
    """``keys, median``: the exact median of ``value`` in each group, however many different values it has.

    Each pass splits a group's values into ranges, counts the rows of each and
    goes on with the range that holds the middle, a few hundredths of the rows.  So no
    group is ever sorted or gathered, and even a group of most rows takes only
    a few passes.  Each pass writes a row per open group under ``path``.
    NULLs are left out, and groups without a value are absent.
    """
    spark = df.sparkSession
    values = df.select(*keys, F.col(value).cast("double").alias("__v")).where("__v IS NOT NULL")
    rows, passes = values.withColumn("__skipped", F.lit(None).cast("long")), []

    def with_groups(left: DataFrame, groups: DataFrame) -> DataFrame:
        same = F.lit(True)
        for key in keys:
            same &= F.col(key).eqNullSafe(F.col(f"__k_{key}"))
        return left.join(groups.withColumnsRenamed({key: f"__k_{key}" for key in keys}), same).drop(*[f"__k_{key}" for key in keys])

    while True:
        splits = rows.groupBy(*keys).agg(F.percentile_approx("__v", SPLITS, 1000).alias("__splits"))
        # Values equal to a split have a range of their own, so a very common value is told apart at once.
        place = 2 * F.size(F.filter("__splits", lambda split: split < F.col("__v"))) + F.array_contains("__splits", F.col("__v")).cast("int")
        ranges = with_groups(rows, splits).groupBy(*keys, place.alias("__range")).agg(
            F.count(F.lit(1)).alias("__n"), F.min("__v").alias("__low"), F.max("__v").alias("__high"), F.first("__skipped").alias("__skipped"),
            F.first("__middle").alias("__middle") if passes else F.lit(None).cast("long").alias("__middle"))
        group = Window.partitionBy(*keys)
        counted = ranges.withColumn("__upto", F.sum("__n").over(group.orderBy("__range")) + F.coalesce("__skipped", F.lit(0)))
        # Twice the middle position: odd if the median lies between two rows.
        middle = counted.withColumn("__middle", F.coalesce("__middle", F.sum("__n").over(group) + 1))
        first, second = F.floor(F.col("__middle") / 2), F.floor((F.col("__middle") + 1) / 2)
        lower, upper = [F.min_by(F.struct("__low", "__high", "__n", "__upto"), F.when(F.col("__upto") >= rank, F.col("__range")))
                        for rank in (first, second)]
        found = middle.groupBy(*keys, "__middle").agg(lower.alias("__a"), upper.alias("__b"))
        apart = F.col("__a.__upto") != F.col("__b.__upto")  # then the two middle rows are neighbours across ranges
        single = F.col("__a.__low") == F.col("__a.__high")
        median = F.when(apart, (F.col("__a.__high") + F.col("__b.__low")) / 2).when(single, F.col("__a.__low"))
        write_parquet(found.select(*keys, "__middle", F.col("__a.__low").alias("__from"), F.col("__a.__high").alias("__to"),
                                   (F.col("__a.__upto") - F.col("__a.__n")).alias("__skipped"), median.alias("median")), f"{path}/{len(passes)}")
        passes.append(spark.read.parquet(f"{path}/{len(passes)}"))
        still = passes[-1].where("median IS NULL").drop("median")
        if still.isEmpty():
            break
        rows = with_groups(values, still).where("__v BETWEEN __from AND __to").drop("__from", "__to")
    medians = passes[0]
    for later in passes[1:]:
        medians = medians.unionByName(later)
    return medians.where("median IS NOT NULL").select(*keys, "median")


def frequent_top_k(df: DataFrame, columns: Sequence[str], k: int, log_size: int = 14) -> DataFrame:
    """``rank, *columns, rows``: the ``k`` most frequent values, exact, ties in the order of ``columns`` (NULL last).

    A summary of at most 0.75 * 2^``log_size`` hashes, kept in each task and merged,
    holds every value above a known share of the rows.  Only those are counted exactly,
    so rare values are never shuffled.  If the k-th count isn't above that share, rarer
    values might belong to the result, and all are counted.
    """
    spark, tracked = df.sparkSession, 3 << (log_size - 2)
    keyed = df.select(*columns, F.xxhash64(*columns).alias("__hash"))
    total, likely = keyed.agg(F.count(F.lit(1)), F.expr(f"approx_top_k(__hash, {tracked}, {tracked})")).first()
    order = [F.desc("rows"), *[F.asc_nulls_last(column) for column in columns]]

    def counts(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))

    hashes = spark.createDataFrame([(item["item"],) for item in likely or []], "__hash long")
    counted = counts(keyed.join(F.broadcast(hashes), "__hash", "left_semi")).withColumn("covered", F.sum("rows").over(Window.partitionBy()))
    best = top_k(counted, order, k)
    rows = best.collect()
    missed_at_most = 3.5 * total / (1 << log_size)  # the summary's error bound
    if not total or rows and (rows[0]["covered"] == total or len(rows) == k and rows[-1]["rows"] > missed_at_most):
        return spark.createDataFrame(rows, best.schema).drop("covered")
    return top_k(counts(df), order, k)
