"""Writers: batch folders with completion markers, new-only CSV exports and laid-out tables."""

from __future__ import annotations

from collections.abc import Sequence

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: Sequence[str] | None = None) -> None:
    """Write ``df`` as Parquet.  Spark's committer leaves a ``_SUCCESS`` marker once every task has committed."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


#: Rows of a CSV file.  Files whose texts hold line breaks cannot be split when they are read.
ROWS_IN_A_FILE = 500_000


def write_csv_new(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write CSV files with a header into a folder that must not exist yet.

    Quotes are doubled inside quoted fields; NULL is written as an empty
    unquoted field and '' as a quoted empty field, so both survive a round trip;
    leading and trailing blanks are written as they are.
    If the folder exists the write fails and leaves it untouched.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("maxRecordsPerFile", ROWS_IN_A_FILE)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_bucketed(df: DataFrame, table: str, path: str, buckets: int, key: Sequence[str],
                   sort: Sequence[str] = ()) -> None:
    """Save ``df`` as a catalog table at ``path``, hashed into ``buckets`` by ``key`` and sorted inside buckets.

    Later joins and aggregations on ``key`` between tables bucketed the same
    way need no shuffle.  Choose a key with many values: a key such as a
    state code caps the parallelism of every bucket-wise step at its number
    of values, which is why the arrival fact is laid out by month instead.
    """
    writer = df.write.mode("errorifexists").option("path", path).bucketBy(buckets, *key)
    if sort:
        writer = writer.sortBy(*sort)
    writer.saveAsTable(table)


#: Each clustering column is cut into two to the power of so many ranges with about equally many rows.
_RANGE_BITS = 6
#: Folder beside the data files, which Spark skips when it reads them, with the values that each file spans.
_SPANS = "_spans"


def _as_number(df: DataFrame, name: str) -> Column:
    """A number in the order of the column's values; texts count by their first six bytes."""
    if isinstance(df.schema[name].dataType, StringType):
        start = F.substring(F.encode(name, "UTF-8"), 1, 6)
        return F.conv(F.rpad(F.hex(start), 12, "0"), 16, 10).cast("double")
    kind = df.schema[name].dataType.typeName()
    return (F.unix_date(name) if kind == "date" else F.col(name)).cast("double")


def _curve_place(df: DataFrame, columns: Sequence[str]) -> Column:
    """Where a row lies on a curve that visits neighbouring ranges of all columns together: their bits in turn."""
    steps = [i / (1 << _RANGE_BITS) for i in range(1, 1 << _RANGE_BITS)]
    bounds = df.agg(*[F.percentile_approx(_as_number(df, c), steps).alias(c) for c in columns]).first()
    place = F.lit(0).cast("long")
    for number, column in enumerate(columns):
        value = _as_number(df, column)
        own = F.array(*[F.lit(bound) for bound in sorted(set(bounds[column] or []))]).cast("array<double>")
        within = F.coalesce(F.size(F.filter(own, lambda bound: bound < value)), F.lit(0))
        for bit in range(_RANGE_BITS):
            taken = F.shiftright(within, bit).bitwiseAND(F.lit(1)).cast("long")
            place = place + F.shiftleft(taken, bit * len(columns) + number)
    return place


def write_clustered(df: DataFrame, path: str, columns: Sequence[str], files: int | None = None) -> None:
    """Write ``df`` so that filters on any of ``columns`` need few of its files, unlike sorting, which serves the first only.

    Columns may be numbers, dates, timestamps or texts.  Rows are dealt to
    ``files`` files (by default ``spark.sql.shuffle.partitions``) along a
    space-filling curve.  A value held by very many rows is cut
    over several files.  :func:`read_clustered` skips files by the values they span.
    """
    count = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = df.withColumn("_place", _curve_place(df, columns)).withColumn("_tie", F.xxhash64(*df.columns))
    placed.repartitionByRange(count, "_place", "_tie").drop("_place", "_tie").write.mode("errorifexists").parquet(path)
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    spans = [F.struct(F.min(c).alias("least"), F.max(c).alias("most")).alias(c) for c in columns]
    written.groupBy(F.col("_metadata.file_name").alias("file")).agg(F.count(F.lit(1)).alias("rows"), *spans).write.parquet(f"{path}/{_SPANS}")


def read_clustered(spark: SparkSession, path: str, schema: StructType, **within: tuple[Any, Any]) -> DataFrame:
    """The rows of a table written by :func:`write_clustered` whose columns lie ``within`` ranges, both ends included.

    Only files that can hold such rows are opened, for example
    ``read_clustered(spark, path, schema, arrdate=(first, last))``.
    """
    if not within:
        return spark.read.schema(schema).parquet(path)
    spans, wanted = spark.read.parquet(f"{path}/{_SPANS}"), F.lit(True)
    for column, (least, most) in within.items():
        spans = spans.where((F.col(f"{column}.most") >= F.lit(least)) & (F.col(f"{column}.least") <= F.lit(most)))
        wanted = wanted & F.col(column).between(least, most)
    files = [f"{path}/{row.file}" for row in spans.select("file").collect()]
    return (spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)).where(wanted)
