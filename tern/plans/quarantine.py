"""Splitting staged arrivals into clean rows and quarantined ones that say what is wrong with them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tern.functions import guarded_date
from tern.operators.quality import Check, gate, observed_write, run_checks
from tern.sources.sinks import write_parquet

REPEATED = "repeated"

#: Texts of an admitted-until field that stand for no fixed date.
OPEN_LIMITS = ("D/S", "00000000", "12319999")

#: Copies of one row that a task writes before the next task takes over.
COPIES_IN_A_TASK = 100_000


def arrival_faults() -> dict[str, Column]:
    """What can be wrong with a staged arrival by itself, in the order in which it is reported."""
    limit_known = F.trim("dtaddto").isin(*OPEN_LIMITS) | guarded_date("dtaddto").isNotNull()
    return {
        "left_before_arrival": F.col("depdate") < F.col("arrdate"),
        "negative_age": F.col("i94bir") < 0,
        "bad_limit": F.col("dtaddto").isNotNull() & ~limit_known,
    }


def _further_copies(counted: DataFrame) -> DataFrame:
    """A row for each copy after the first; a row with very many copies is dealt to several tasks."""
    parts = F.sequence(F.lit(2).cast("long"), F.col("copies"), F.lit(COPIES_IN_A_TASK).cast("long"))
    dealt = counted.where("copies > 1").withColumn("start", F.explode(parts)).repartition("cicid", "start")
    end = F.least(F.col("start") + COPIES_IN_A_TASK - 1, F.col("copies"))
    return dealt.withColumn("copy", F.explode(F.sequence("start", end))).drop("start", "copy")


def quarantine_arrivals(arrivals: DataFrame, root: str) -> DataFrame:
    """Write the tables ``clean`` and ``quarantine`` under ``root`` and return the second.

    Of equal rows the first is judged by its values alone and the others are
    repeated as well.  ``reasons`` joins what is wrong with commas.  Copies are
    counted before the shuffle, so a row that is repeated very often costs no more than
    others.  The run fails if the two tables together don't hold as many rows as were staged.
    """
    columns = arrivals.columns
    reasons = F.concat_ws(",", *[F.when(broken, name) for name, broken in arrival_faults().items()])
    counted_path = f"{root}/counted"
    write_parquet(arrivals.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).withColumn("reasons", reasons), counted_path)
    counted = arrivals.sparkSession.read.parquet(counted_path)
    again = _further_copies(counted).withColumn("reasons", F.concat_ws(",", F.lit(REPEATED), F.nullif("reasons", F.lit(""))))
    tables = {
        "clean": counted.where("reasons = ''").select(*columns),
        "quarantine": counted.where("reasons != ''").unionByName(again).select(*columns, "reasons"),
    }
    written = 0
    for name, table in tables.items():
        written += observed_write(table, lambda rows, name=name: write_parquet(rows, f"{root}/{name}"), rows=F.count(F.lit(1)))["rows"]
    gate(run_checks([Check("staged rows in the clean and quarantine tables", arrivals.agg(F.count(F.lit(1))), written)]))
    return arrivals.sparkSession.read.parquet(f"{root}/quarantine")


# Reference SQL (DuckDB) of the quarantine table.
QUARANTINED_ARRIVALS_SQL = """
WITH numbered AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY a) AS copy FROM arrivals a),
dates AS (SELECT DISTINCT limit_text FROM (SELECT dtaddto AS limit_text FROM arrivals) WHERE regexp_full_match(trim(limit_text), '[0-9]{8}')
          AND try_strptime(trim(limit_text), '%m%d%Y') IS NOT NULL),
judged AS (SELECT *, concat_ws(',', CASE WHEN copy > 1 THEN 'repeated' END,
                  CASE WHEN depdate < arrdate THEN 'left_before_arrival' END,
                  CASE WHEN i94bir < 0 THEN 'negative_age' END,
                  CASE WHEN trim(dtaddto) NOT IN ('D/S', '00000000', '12319999')
                            AND dtaddto NOT IN (SELECT limit_text FROM dates) THEN 'bad_limit' END) AS reasons
           FROM numbered)
SELECT source_file, cicid, admnum, arrdate, depdate, i94bir, dtaddto, reasons FROM judged WHERE reasons <> ''
"""
