"""A dashboard of visitors by state, visa and day of arrival, kept up to date from full daily deliveries.

Each delivery holds every arrival record, though few have changed since the
last one.  Its records are compared with those of the last delivery, and only
the months of the dashboard that changed records fall in are written again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tern.plans import versions
from tern.session import list_names

KEY = ["i94addr", "i94visa", "arrdate"]
FIGURES = ["records", "travellers"]
#: What is kept of an arrival record to tell whether it changed.
RECORD = ["cicid", *KEY, "count"]
_RECORDS = "cicid int, i94addr string, i94visa smallint, arrdate date, count smallint"
_ROWS = "i94addr string, i94visa smallint, arrdate date, records bigint, travellers bigint, records_before bigint, travellers_before bigint"
_DASHBOARD, _DELIVERY, _MONTH = "visitor_dashboard", "last_delivery", "month"


def changed_records(before: DataFrame, after: DataFrame) -> DataFrame:
    """Records whose number of copies differs between two deliveries, with ``more``, how many ``after`` has more.

    A new record has a positive number, a withdrawn one a negative number, and
    a corrected one occurs twice, as it was and as it is.
    """
    both = before.select(*RECORD, F.lit(-1).alias("more")).unionByName(after.select(*RECORD, F.lit(1).alias("more")))
    return both.groupBy(*RECORD).agg(F.sum("more").alias("more")).where("more != 0")


def _read(spark: SparkSession, schema: str, folders: list[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The current dashboard: ``records`` and ``travellers`` for each state, visa and day with a record."""
    version = versions.read_version(spark, root)
    return _read(spark, _ROWS, list(version.parts[_DASHBOARD].values()) if version else []).where("records > 0").select(*KEY, *FIGURES)


def take_delivery(spark: SparkSession, fact: DataFrame, root: str) -> DataFrame:
    """Bring the dashboard under ``root`` up to date with a full delivery of the arrival fact.

    Returns the dashboard rows that changed, with their figures before and
    after; a row that is missing on one side has 0 there.  A NULL ``count`` adds no traveller.

    Everything is written into a new folder, and one file put in place at the
    end switches the dashboard and the delivery it was made from together.  So
    a run that fails leaves the old dashboard, and running it again, before or
    after it succeeded, gives the same one.
    """
    before = versions.read_version(spark, root)
    parts = dict(before.parts[_DASHBOARD]) if before else {}
    run_folder = f"{root.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    delivery, changes, updated = (f"{run_folder}/{name}" for name in ("delivery", "changes", "dashboard"))

    fact.select(*RECORD).write.parquet(delivery)
    last = _read(spark, _RECORDS, [before.parts[_DELIVERY]["all"]] if before else [])
    changed = changed_records(last, _read(spark, _RECORDS, [delivery]))
    travellers = F.sum(F.col("more") * F.coalesce("count", F.lit(0)))
    month = F.date_format("arrdate", "yyyy-MM")
    changed.groupBy(*KEY).agg(F.sum("more").alias("records"), travellers.alias("travellers")).withColumn(_MONTH, month).write.partitionBy(_MONTH).parquet(changes)

    touched = [name for name in list_names(spark, changes) if name.startswith(f"{_MONTH}=")]
    if not touched:
        return _changes(spark, [])
    old = _read(spark, _ROWS, [parts[name] for name in touched if name in parts]).select(*KEY, *FIGURES)
    new = _read(spark, _ROWS, [f"{changes}/{name}" for name in touched]).select(*KEY, *FIGURES)
    both = old.withColumn("old", F.lit(1)).unionByName(new.withColumn("old", F.lit(0)))
    rows = both.groupBy(*KEY).agg(
        *[F.sum(name).alias(name) for name in FIGURES], *[F.sum(F.col(name) * F.col("old")).alias(f"{name}_before") for name in FIGURES]
    )
    rows.where("records > 0 OR records_before > 0").withColumn(_MONTH, month).write.partitionBy(_MONTH).parquet(updated)
    written = {name: f"{updated}/{name}" for name in list_names(spark, updated) if name.startswith(f"{_MONTH}=")}
    versions.publish(spark, root, {_DASHBOARD: parts | written, _DELIVERY: {"all": delivery}}, before)
    return _changes(spark, list(written.values()))


def _changes(spark: SparkSession, folders: list[str]) -> DataFrame:
    after = [F.col(name).alias(f"{name}_after") for name in FIGURES]
    changed = _read(spark, _ROWS, folders).where("records != records_before OR travellers != travellers_before")
    return changed.select(*KEY, "records_before", after[0], "travellers_before", after[1])
