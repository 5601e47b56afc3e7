"""Relational operators: code conformance, pivots, exact medians, ties at the maximum, top-k, running counts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class CodeRule:
    """How one coded column is conformed against a code list.

    ``list_name`` selects the list in the combined lookup, ``key`` is the
    staged column normalised the same way as that list's codes, ``keep`` the
    value written when the code is listed and ``default`` the value written
    otherwise (NULL codes included).  With ``numeric`` the key is compared
    with the lookup's ``num`` column (a double), else with its ``key`` text.
    """

    column: str
    list_name: str
    key: Column
    keep: Column
    default: Column
    numeric: bool = False


def _flag_joins(df: DataFrame, lookup: DataFrame, rules: Sequence[CodeRule]) -> DataFrame:
    """Left-join ``lookup`` (list_name, key, num; distinct) once per rule, adding a boolean ``__hit_<i>``.

    Every join reads the same small lookup; the optimizer pushes each rule's
    list name into its side, so each broadcast holds one list's codes.
    """
    out = df
    for i, rule in enumerate(rules):
        code = F.col("num") if rule.numeric else F.col("key")
        side = lookup.select(F.col("list_name").alias(f"__l_{i}"), code.alias(f"__k_{i}"),
                            F.lit(True).alias(f"__hit_{i}"))
        cond = (F.col(f"__l_{i}") == F.lit(rule.list_name)) & (F.col(f"__k_{i}") == rule.key)
        out = out.join(side, cond, "left").drop(f"__l_{i}", f"__k_{i}")
    return out


def conform_codes(df: DataFrame, lookup: DataFrame, rules: Sequence[CodeRule]) -> DataFrame:
    """Replace each coded column by its value when listed, else by the rule's default.

    ``lookup`` holds distinct (list_name, key, num) rows, so a code listed twice
    never multiplies rows.  Spark decides how to join: a lookup
    whose estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` is
    broadcast once (and adaptive execution re-checks the measured size), so
    the fact side is never shuffled; a larger lookup is joined with a shuffle.
    """
    joined = _flag_joins(df, lookup, rules)
    replacements = {
        rule.column: F.when(F.col(f"__hit_{i}"), rule.keep).otherwise(rule.default) for i, rule in enumerate(rules)
    }
    return joined.select(*[replacements[c].alias(c) if c in replacements else F.col(c) for c in df.columns])


def match_flags(df: DataFrame, lookup: DataFrame, rules: Sequence[CodeRule]) -> DataFrame:
    """Add a boolean ``<column>__listed`` per rule: whether the staged value is in its list."""
    joined = _flag_joins(df, lookup, rules)
    flags = [F.coalesce(F.col(f"__hit_{i}"), F.lit(False)).alias(f"{rule.column}__listed")
             for i, rule in enumerate(rules)]
    return joined.select(*df.columns, *flags)


def pivot_sum(
    df: DataFrame,
    keys: Sequence[str],
    category: Column | str,
    value: Column | str,
    categories: dict[str, str],
) -> DataFrame:
    """Long to wide: one summed column per listed category, NULL where a group has none.

    One conditional sum per category keeps this a single aggregation with
    map-side partial sums; unlisted categories are ignored.
    """
    cat, val = _col(category), _col(value)
    sums = [F.sum(F.when(cat == F.lit(v), val)).alias(name) for v, name in categories.items()]
    return df.groupBy(*keys).agg(*sums)


def exact_median(df: DataFrame, keys: Sequence[str], value: Column | str, alias: str = "median") -> DataFrame:
    """Exact median of ``value`` per group, the mean of the two middle values for even counts.

    The values are first counted per (group, value), which Spark does with
    map-side partial aggregation, so a group holding a large share of all rows
    is reduced to at most one row per distinct value before any shuffle.
    The middle positions are then found on that histogram, one group per
    task, so it suits values from a bounded domain (ages, day counts), where
    the histogram stays small however many rows a group holds.  NULL values
    are ignored; groups with no value are absent.
    """
    v = _col(value)
    hist = df.where(v.isNotNull()).groupBy(*keys, v.alias("__v")).agg(F.count(F.lit(1)).alias("__n"))
    return with_running_weight(hist, keys, "__v", F.col("__n")).groupBy(*keys).agg(weighted_median("__v").alias(alias))


def with_running_weight(hist: DataFrame, keys: Sequence[str], value: str, weight: Column) -> DataFrame:
    """Rows of a histogram with the weight up to their value and that of their group, for :func:`weighted_median`.

    Rows that the median must leave out get weight 0 and stay, so that one
    aggregation gives a group's median beside figures over all its rows.
    """
    group = Window.partitionBy(*keys)
    running = group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    weighed = hist.withColumn("__w", weight)
    return weighed.withColumn("__cum", F.sum("__w").over(running)).withColumn("__tot", F.sum("__w").over(group))


def weighted_median(value: str) -> Column:
    """Exact median as an aggregate over the rows of :func:`with_running_weight`; NULL without any weight."""
    low, high = F.floor((F.col("__tot") + 1) / 2), F.floor(F.col("__tot") / 2) + 1
    middle = [F.min(F.when(F.col("__cum") >= position, F.col(value))) for position in (low, high)]
    return ((middle[0] + middle[1]) / 2).cast("double")


def rows_at_max(df: DataFrame, measure: str) -> DataFrame:
    """All rows whose ``measure`` equals its maximum, ties included.

    The maximum is a single row, so broadcasting it is bounded by construction.
    """
    top = df.agg(F.max(measure).alias("__max"))
    return df.join(F.broadcast(top), F.col(measure) == F.col("__max")).drop("__max")


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank 1..k.

    Spark plans ``orderBy().limit()`` as a per-partition top-k followed by one
    merge of at most ``k`` rows per partition, so nothing large is sorted
    globally.  The ranking window then runs over those ``k`` rows only.
    """
    head = df.orderBy(*order).limit(k)
    ranked = head.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank, *[c for c in df.columns])


def null_safe_key(df: DataFrame, keys: Iterable[str]) -> Column:
    """A never-NULL struct that equals exactly when all ``keys`` are equal or both NULL."""
    fields = []
    types = {f.name: f.dataType for f in df.schema.fields}
    for k in keys:
        fields.append(F.col(k).isNull().alias(f"{k}__null"))
        default = F.lit("").cast(types[k]) if types[k].typeName() == "string" else F.lit(0).cast(types[k])
        fields.append(F.coalesce(F.col(k), default).alias(k))
    return F.struct(*fields)


def count_flags_at_or_after(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    flag: Column | str,
    out: str,
    bucket_width: int,
    strict: bool = False,
) -> DataFrame:
    """For every row, how many rows of its group have ``flag`` = 1 and ``order`` >= its own (> if ``strict``).

    This is a running sum in descending order with RANGE framing, so tied
    ``order`` values share a value.  To keep a hot group (one user with a third
    of all rows) from landing in one task, the order axis is cut into buckets
    of ``bucket_width``: the running sum is taken inside each (group, bucket)
    window, and the flags of all later buckets of the group come from a small
    per-bucket table joined back on (group, bucket).
    """
    f = _col(flag).cast("long")
    gk = null_safe_key(df, keys)
    # A NULL order sorts last in descending order, so its rows see every flag
    # of their group; the lowest bucket gives them exactly that.
    bucket = F.coalesce(F.floor(F.col(order) / F.lit(bucket_width)), F.lit(-(1 << 63)))
    base = df.withColumn("__gk", gk).withColumn("__b", bucket).withColumn("__f", f)
    per_bucket = base.groupBy("__gk", "__b").agg(F.sum("__f").alias("__bt"))
    later = per_bucket.withColumn(
        "__later",
        F.coalesce(
            F.sum("__bt").over(
                Window.partitionBy("__gk").orderBy(F.desc("__b")).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("__gk", "__b", "__later")
    inside = F.sum("__f").over(
        Window.partitionBy("__gk", "__b").orderBy(F.desc(order)).rangeBetween(Window.unboundedPreceding, 0)
    )
    counted = base.withColumn("__in", inside)
    if strict:
        counted = counted.withColumn("__in", F.col("__in") - F.sum("__f").over(Window.partitionBy("__gk", "__b", order)))
    joined = counted.join(later, ["__gk", "__b"], "inner")
    return joined.withColumn(out, (F.col("__in") + F.col("__later")).cast("long")).drop(
        "__gk", "__b", "__f", "__in", "__later"
    )


def running_sums(df: DataFrame, order: Sequence[Column], sums: Mapping[str, tuple[Column, Sequence[str]]], path: str) -> DataFrame:
    """``df`` with running sums in a total order, one row at a time.

    ``sums`` gives for each new column its value and the columns that name its group; with none, the sum runs
    over all rows.  The rows are cut into ranges of the order and stored under
    ``path``.  Each range is summed by itself, and the sums of the ranges before it
    are added, so neither all rows nor those of a large group meet in one task.
    """
    df.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path).repartition("__range")
    for name, (value, keys) in sums.items():
        parts = rows.groupBy("__range", *keys).agg(F.sum(value).alias("__own"))
        earlier = Window.partitionBy(*keys).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
        parts = parts.select(
            F.col("__range").alias("__r"), *[F.col(k).alias(f"__k_{k}") for k in keys], F.sum("__own").over(earlier).alias("__before")
        )
        own = Window.partitionBy("__range", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        here = F.col("__range") == F.col("__r")
        for k in keys:
            here &= F.col(k).eqNullSafe(F.col(f"__k_{k}"))
        total = F.coalesce(F.col("__own"), F.lit(0)) + F.coalesce(F.col("__before"), F.lit(0))
        rows = rows.withColumn("__own", F.sum(value).over(own)).join(parts, here).withColumn(name, total)
        rows = rows.drop("__r", "__own", "__before", *[f"__k_{k}" for k in keys])
    return rows.drop("__range")


def map_to_columns(df: DataFrame, column: str, declared: Sequence[str] = ()) -> DataFrame:
    """One text column for every key that occurs in the maps of ``column``, NULL where a map lacks it.

    The keys are found in the data.  Those ``declared`` come first and are there even if no map has them.
    """
    found = df.select(F.explode(F.map_keys(column)).alias("key")).distinct().collect()
    keys = [*declared, *sorted({row.key for row in found} - set(declared))]
    return df.select(*[F.col(column)[key].alias(key) for key in keys])
