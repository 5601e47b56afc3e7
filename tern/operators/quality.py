"""Data-quality operators: contract violations, duplicate keys and gated check suites."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tern.schemas import TableContract
from tern.session import new_work_dir, settings

log = logging.getLogger(__name__)

#: Values of a table's cells that meet in one task of a profile at most, if all of them differ.
VALUES_IN_A_TASK = 1 << 22
#: Keeps Spark from reading much of a table in one task, and from joining small tasks to large ones.
SMALL_TASKS = {"spark.sql.files.maxPartitionBytes": "32m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}


def contract_violations(df: DataFrame, contract: TableContract) -> DataFrame:
    """Per column of ``contract``, rows breaking its not-NULL rule and its maximum text length.

    All counts come from one aggregation pass over ``df``; the result has one
    row per declared column, in declared order.
    """
    aggs = []
    for field in contract.schema.fields:
        c = F.col(field.name)
        nulls = F.count_if(c.isNull()) if field.name in contract.required else F.lit(0).cast("bigint")
        limit = contract.max_length.get(field.name)
        too_long = F.count_if(F.char_length(c) > limit) if limit is not None else F.lit(0).cast("bigint")
        aggs.append(F.struct(F.lit(field.name).alias("column_name"),
                             nulls.cast("bigint").alias("null_violations"),
                             too_long.cast("bigint").alias("length_violations")))
    return df.agg(F.array(*aggs).alias("__v")).select(F.inline("__v"))


def rule_violations(df: DataFrame, contract: TableContract, key: Sequence[str]) -> DataFrame:
    """One row per rule of ``contract`` with its violations: required columns, text limits and, if any, the ``key``."""
    rules = [("not_null", c, F.count_if(F.col(c).isNull())) for c in contract.required]
    rules += [("max_length", c, F.count_if(F.char_length(c) > limit)) for c, limit in contract.max_length.items()]
    found = df.agg(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), count.alias("violations"))
        for rule, column, count in rules
    ]).alias("__v")).select(F.inline("__v"))
    if not key:
        return found
    repeated = duplicate_keys(df, key).agg(F.count(F.lit(1)).alias("violations"))
    return found.unionByName(repeated.select(F.lit("key").alias("rule"), F.lit(",".join(key)).alias("column_name"), "violations"))


def duplicate_keys(df: DataFrame, keys: Sequence[str], copies: str = "copies") -> DataFrame:
    """Key values held by two or more rows, with their row count; NULL keys compare equal."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(copies)).where(F.col(copies) > 1)


@dataclass(frozen=True)
class Check:
    """One check: a scalar measured on data compared with its expected value."""

    name: str
    actual: DataFrame  # one row, one column
    expected: DataFrame | int


class CheckFailed(RuntimeError):
    """Raised after a check suite has reported all results and at least one failed."""

    def __init__(self, report: list[T.Row]):
        self.report = report
        failed = [r[0] for r in report if not r[-1]]
        super().__init__(f"data-quality checks failed: {', '.join(failed)}")


def _scalar(df: DataFrame, name: str, role: str) -> DataFrame:
    first = df.columns[0]
    return df.select(F.lit(name).alias("__name"), F.lit(role).alias("__role"),
                     F.col(first).cast("bigint").alias("__value"))


def run_checks(
    checks: Sequence[Check],
    names: tuple[str, str, str, str] = ("check_name", "expected", "actual", "passed"),
) -> DataFrame:
    """Evaluate every check in one Spark job and return the report as a small DataFrame.

    Each measured or expected value is a one-row aggregate tagged with its
    check and role; the tagged rows are combined with ``unionByName`` and
    folded into one report row per check, compared null-safely.
    """
    parts = []
    for chk in checks:
        parts.append(_scalar(chk.actual, chk.name, "actual"))
        if isinstance(chk.expected, DataFrame):
            parts.append(_scalar(chk.expected, chk.name, "expected"))
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    constants = {c.name: int(c.expected) for c in checks if not isinstance(c.expected, DataFrame)}
    folded = tagged.groupBy("__name").agg(
        F.max(F.when(F.col("__role") == "actual", F.col("__value"))).alias("__actual"),
        F.max(F.when(F.col("__role") == "expected", F.col("__value"))).alias("__expected"),
    )
    expected = F.col("__expected")
    for name, value in constants.items():
        expected = F.when(F.col("__name") == name, F.lit(value).cast("bigint")).otherwise(expected)
    order = F.array_position(F.array(*[F.lit(c.name) for c in checks]), F.col("__name"))
    return folded.orderBy(order).select(
        F.col("__name").alias(names[0]),
        expected.alias(names[1]),
        F.col("__actual").alias(names[2]),
        expected.eqNullSafe(F.col("__actual")).alias(names[3]),
    )


def gate(report: DataFrame) -> list[T.Row]:
    """Collect a (small) check report, log every row, then raise if any check failed."""
    rows = report.collect()
    for r in rows:
        log.warning("check %s: %s", r[0], "passed" if r[-1] else f"FAILED {list(r)}")
    if not all(r[-1] for r in rows):
        raise CheckFailed(rows)
    return rows


def observed_write(df: DataFrame, write: Callable[[DataFrame], None], **metrics: Column) -> dict[str, int]:
    """Write ``df`` with ``write`` and return aggregates of the rows written, computed in the same pass."""
    seen = Observation()
    write(df.observe(seen, *[metric.alias(name) for name, metric in metrics.items()]))
    return seen.get


def not_null_count(df: DataFrame, column: str) -> DataFrame:
    """One-row count of NULLs in ``column``."""
    return df.agg(F.count_if(F.col(column).isNull()).alias("n"))


def row_count(df: DataFrame) -> DataFrame:
    """One-row count of rows."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of numeric columns, one row per column.

    Typed aggregates in a single pass; unlike ``DataFrame.describe`` the values
    stay doubles.  The standard deviation is NULL below two values.
    """
    aggs = []
    for name in columns:
        c = F.col(name).cast("double")
        n = F.count(c)
        aggs.append(F.struct(
            F.lit(name).alias("column_name"),
            n.alias("non_null"),
            F.avg(c).alias("mean"),
            F.when(n >= 2, F.stddev_samp(c)).alias("stddev"),
            F.min(c).alias("min"),
            F.max(c).alias("max"),
        ))
    return df.agg(F.array(*aggs).alias("__p")).select(F.inline("__p"))


def value_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row for each column of ``df`` with missing, blank and distinct values and the range.

    Every column is reduced to how often each of its values occurs, which tasks do for
    their own rows first.  All figures follow from those counts, so the table is
    read once and a value that most rows share is never sent around row by row.
    """
    cells = []
    for i, field in enumerate(df.schema.fields):
        value, kind = F.col(f"`{field.name}`"), field.dataType
        numeric, text = isinstance(kind, T.NumericType), isinstance(kind, T.StringType)
        # Adding 0 makes -0.0 equal to 0.0.
        shown = (value + F.lit(0).cast(kind) if isinstance(kind, T.FractionalType) else value).cast("string")
        number = value.cast("double") if numeric else F.lit(None).cast("double")
        cells.append(F.struct(F.lit(i).alias("place"), F.lit(text).alias("text"), shown.alias("value"), number.alias("number")))
    counted = df.select(F.inline(F.array(*cells))).groupBy("place", "text", "value", "number").agg(F.count(F.lit(1)).alias("n"))
    numeric, given = F.col("number").isNotNull(), F.col("value").isNotNull()
    names = F.array(*[F.lit(name) for name in df.columns])
    return counted.groupBy("place", "text").agg(
        F.sum("n").alias("total_rows"),
        F.sum(F.when(given, 0).otherwise(F.col("n"))).alias("nulls"),
        F.sum(F.when(F.trim("value") == "", F.col("n")).otherwise(0)).alias("blanks"),
        F.count("value").alias("distinct_values"),
        F.min(F.when(~numeric, F.col("value"))).alias("min_text"), F.max(F.when(~numeric, F.col("value"))).alias("max_text"),
        F.min("number").alias("min_number"), F.max("number").alias("max_number"),
        (F.sum(F.col("number") * F.col("n")) / F.sum(F.when(numeric, F.col("n")))).alias("mean_number"),
    ).select(
        F.lit(table_name).alias("table_name"), F.element_at(names, F.col("place") + 1).alias("column_name"), "total_rows", "nulls",
        F.when(F.col("text"), F.col("blanks")).alias("blanks"), "distinct_values", "min_text", "max_text", "min_number", "max_number", "mean_number",
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`value_profile` of several tables, named by their keys.  A table without rows has no values to report.

    Tasks hold the distinct values that they count.  The values are therefore spread over more tasks
    the more of them the largest table can have, and tasks read less at once.
    """
    profile = reduce(DataFrame.unionByName, [value_profile(df, name) for name, df in tables.items()])
    spark, path = profile.sparkSession, new_work_dir(profile.sparkSession, "table-profile")
    values = max(df.count() * len(df.columns) for df in tables.values())
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-values // VALUES_IN_A_TASK))
    with settings(spark, {"spark.sql.shuffle.partitions": tasks, **SMALL_TASKS}):
        profile.write.parquet(path)
    return spark.read.schema(profile.schema).parquet(path)
