"""Versions of the published warehouse: all of its tables change together, and earlier versions stay readable.

A version is one small file that names the folders of every table's parts.
Folders are written before and never changed after, so putting that
file in place switches all tables at once, a stop at any point leaves either
the old version or the new one current, and going back to an earlier version copies nothing.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tern import schemas
from tern.session import list_names, write_new_file

PUBLISHED_TABLES = {
    "airport_codes": schemas.AIRPORT_DIMENSION,
    "i94_immigration": schemas.ARRIVAL_FACT,
    "us_city_demographics": schemas.CITY_DEMOGRAPHICS,
    "world_temperatures": schemas.TEMPERATURE_SERIES,
    "us_state_visitor_demographics": schemas.STATE_VISITOR_SUMMARY,
}
_FILE = re.compile(r"version-(\d{9})\.json")


@dataclass(frozen=True)
class Version:
    """The folder of each part of each table; a table that is stored whole has one part named ``all``."""

    number: int
    parts: Mapping[str, Mapping[str, str]]


def _path(root: str, number: int) -> str:
    return f"{root.rstrip('/')}/versions/version-{number:09d}.json"


def numbers(spark: SparkSession, root: str) -> list[int]:
    """The versions published under ``root``, oldest first."""
    return sorted(int(found[1]) for name in list_names(spark, f"{root.rstrip('/')}/versions") if (found := _FILE.fullmatch(name)))


def read_version(spark: SparkSession, root: str, number: int | None = None) -> Version | None:
    """One version, or the current one; None if nothing was published yet."""
    if number is None:
        known = numbers(spark, root)
        if not known:
            return None
        number = known[-1]
    return Version(number, json.loads(spark.read.text(_path(root, number), wholetext=True).first()[0]))


def publish(spark: SparkSession, root: str, parts: Mapping[str, Mapping[str, str]], after: Version | None) -> Version:
    """Make ``parts`` the current version, which follows ``after``.

    If another run has published since ``after`` was read, this one fails and changes nothing.
    """
    version = Version(after.number + 1 if after else 1, {table: dict(folders) for table, folders in parts.items()})
    write_new_file(spark, _path(root, version.number), json.dumps(version.parts, indent=1))
    return version


def restore(spark: SparkSession, root: str, number: int) -> Version:
    """Make an earlier version current again, as a new version with the same folders."""
    return publish(spark, root, read_version(spark, root, number).parts, read_version(spark, root))


def table(spark: SparkSession, version: Version | None, name: str) -> DataFrame:
    """A table as it was in ``version``, whatever has been published since; without a version it is empty."""
    return _read(spark, name, version.parts[name].values() if version else [])


def _read(spark: SparkSession, name: str, folders) -> DataFrame:
    schema = PUBLISHED_TABLES[name].schema
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def changes(spark: SparkSession, before: Version, after: Version, labels: Mapping[str, str]) -> DataFrame:
    """Per table of ``labels`` (named by its label), its rows in two versions and how many were removed and added.

    Tables are compared as bags over all columns, NULLs being equal.  Parts that
    both versions share cancel out, so only replaced parts are compared.
    """
    report = None
    for name, label in labels.items():
        old, new = before.parts[name], after.parts[name]
        sides = [_read(spark, name, [f for f in own.values() if f not in other.values()]) for own, other in ((old, new), (new, old))]
        kept = _read(spark, name, [f for f in old.values() if f in new.values()]).agg(F.count("*").alias("kept"))
        copies = F.sum("__after").alias("__after"), F.sum(1 - F.col("__after")).alias("__before")
        both = sides[0].withColumn("__after", F.lit(0)).unionByName(sides[1].withColumn("__after", F.lit(1)))
        rows = both.groupBy(*PUBLISHED_TABLES[name].schema.names).agg(*copies)
        more = F.col("__after") - F.col("__before")
        counts = rows.agg(*[
            F.coalesce(F.sum(c), F.lit(0)).alias(n)
            for n, c in (("before", F.col("__before")), ("after", F.col("__after")), ("removed", F.greatest(-more, F.lit(0))), ("added", F.greatest(more, F.lit(0))))
        ])
        row = counts.join(kept).select(
            F.lit(label).alias("table_name"), (F.col("before") + F.col("kept")).alias("rows_before"),
            (F.col("after") + F.col("kept")).alias("rows_after"), "removed", "added",
        )
        report = row if report is None else report.unionByName(row)
    return report
