"""Readers for the raw source formats.

Every reader returns a lazy DataFrame.  Where a schema is declared it is given
to the reader, so no inference pass runs and CSV columns bind by position.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tern import schemas

# Read-side null marker that no field holds.  The CSV parser hands an empty
# unquoted field to Spark as this marker (so it becomes NULL) and a quoted
# empty field as '', which keeps the two apart.
_UNQUOTED_EMPTY = "\u0000"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", line_breaks: bool = True) -> DataFrame:
    """CSV with a header line into a declared schema, binding columns by position.

    Quotes are '"' and inner quotes are doubled.  An empty unquoted field is
    NULL while a quoted empty field stays ''.  A value that does not fit its
    declared type fails the read instead of silently becoming NULL.  Quoted text
    may hold line breaks, so one task reads a file whole; without ``line_breaks``
    there must be none, and large files are split.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _UNQUOTED_EMPTY)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .option("enforceSchema", True)
        .option("multiLine", line_breaks)
        .csv(path)
    )


def read_code_lists(spark: SparkSession, files: Mapping[str, str]) -> DataFrame:
    """Headerless 'code,label' files, one per code list, into (list_name, code, label).

    Labels holding commas are quoted; CRLF line ends are accepted.  The list
    name of each row is the key its file is given under.
    """
    frames = []
    for list_name, path in sorted(files.items()):
        df = (
            spark.read.schema(schemas.CODE_LIST)
            .option("header", False)
            .option("quote", '"')
            .option("escape", '"')
            .option("mode", "FAILFAST")
            .csv(path)
        )
        frames.append(df.select(F.lit(list_name).alias("list_name"), "code", "label"))
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";") -> DataFrame:
    """Separated text with a header and no quoting, into a declared schema; an empty field is NULL."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("quote", "")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_csv_untyped(spark: SparkSession, path: str, sep: str = ",", header: bool = True) -> DataFrame:
    """CSV with every column as text, named from the header (or _c0, _c1, ...); fields are not trimmed."""
    return spark.read.option("header", header).option("sep", sep).csv(path)


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """CSV with column types inferred from the data (one extra pass over the files).

    Whole-number columns are widened to bigint, as JSON inference does, so an
    id column keeps one type whether or not this batch holds a value beyond
    32 bits.  A column with any value that is not a number or timestamp stays text.
    """
    df = spark.read.option("header", True).option("sep", sep).option("inferSchema", True).csv(path)
    return df.select(*[
        F.col(f.name).cast("bigint").alias(f.name) if isinstance(f.dataType, (T.IntegerType, T.ShortType))
        else F.col(f.name)
        for f in df.schema.fields
    ])


def read_parquet_tree(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Every Parquet data file under ``root`` at any depth, read with a declared schema.

    Marker files such as ``_SUCCESS`` are hidden files to Spark and are skipped.
    """
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(root)


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON lines; without a schema one pass infers it (fields in name order)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_json_glob(spark: SparkSession, pattern: str, schema: T.StructType | None = None) -> DataFrame:
    """Many JSON-lines files selected by a glob pattern, read as one table."""
    return read_json(spark, pattern, schema)


def read_text_lines(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """One row per '\\n'-terminated line of (possibly gzip-compressed) text files.

    A gzip file cannot be split, so each file is read by a single task; the
    lines are then spread by a round-robin repartition (into
    ``spark.sql.shuffle.partitions`` parts unless ``partitions`` is given) so
    that the work after the read runs on the whole cluster.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return lines.repartition(n)
