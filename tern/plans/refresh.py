"""Publishing the warehouse: full gated refreshes, monthly updates and the partitioned fact layout.

Every refresh writes the tables it builds into a fresh run folder, checks them,
and only then publishes them as the next version of the warehouse (see
:mod:`tern.plans.versions`).  A failed check leaves the current version as it is.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tern import schemas
from tern.operators.quality import CheckFailed, observed_write
from tern.plans import staging, versions, warehouse
from tern.plans.versions import PUBLISHED_TABLES
from tern.session import list_names
from tern.sources import read_code_lists, read_csv_typed, read_delimited
from tern.sources.sas import read_sas

log = logging.getLogger(__name__)

#: Tables published in parts that can be replaced one by one, with the column that names the delivery of a row.
DELIVERIES = {"i94_immigration": schemas.SOURCE_FILE, "world_temperatures": "delivery"}
FIRST_DELIVERY = "full refresh"
#: Spark's name for the part of rows without a value.
NO_DELIVERY = "__HIVE_DEFAULT_PARTITION__"
#: Columns that must be filled in every row before a table is published.
KEYS = {"airport_codes": "ident", "us_city_demographics": "state_code", "us_state_visitor_demographics": "state_code"}
SUMMARY = "us_state_visitor_demographics"


@dataclass(frozen=True)
class RefreshResult:
    report: DataFrame
    published: bool
    run_folder: str


def build_base_tables(staged: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The four cleaned tables as lazy plans over the staged tables."""
    code_lists = None
    for list_name in staging.CODE_LIST_NAMES:
        part = staged[list_name].select(F.lit(list_name).alias("list_name"), "code", "label")
        code_lists = part if code_lists is None else code_lists.unionByName(part)
    return {
        "airport_codes": warehouse.build_airport_dimension(staged["airports"]),
        "i94_immigration": build_fact_by_file(staged["arrivals"], code_lists, staged["ports"]),
        "us_city_demographics": warehouse.build_city_demographics(staged["city_census"]),
        "world_temperatures": warehouse.build_temperature_series(staged["temperatures"]).withColumn(
            DELIVERIES["world_temperatures"], F.lit(FIRST_DELIVERY)),
    }


def write_built(built: DataFrame, table: str, path: str) -> dict[str, int]:
    """Write a built table into a new folder, one part for each delivery if it is published in parts.

    Returns its ``rows`` and the rows without a key (``keyless``), counted while they are written.
    """
    def write(rows: DataFrame) -> None:
        writer = rows.write.mode("errorifexists")
        (writer.partitionBy(DELIVERIES[table]) if table in DELIVERIES else writer).parquet(path)

    keyless = F.count_if(F.col(KEYS[table]).isNull() if table in KEYS else F.lit(False))
    return observed_write(built, write, rows=F.count(F.lit(1)), keyless=keyless)


def parts_of(spark: SparkSession, table: str, path: str) -> dict[str, str]:
    """The folder of each part that :func:`write_built` wrote under ``path``."""
    if table not in DELIVERIES:
        return {"all": path}
    return {name: f"{path}/{name}" for name in list_names(spark, path) if name.startswith(f"{DELIVERIES[table]}=")}


def full_warehouse_refresh(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    root: str,
    fail_on_check: bool = True,
    parallel: int = 4,
) -> RefreshResult:
    """Rebuild the warehouse from the raw tables.

    1. Reset and load the nine staging tables; their count checks gate the rest.
    2. Build the four cleaned tables from the staged tables and write them,
       as concurrent jobs, into a new run folder under ``root``; then build
       the summary mart from the written fact and city tables, so the fact
       is computed once.
    3. Publish the written tables as one new version, only if every check passed.  The
       figures to check are taken while the tables are written, so none is read
       again.  Every check is reported before a failure is raised.
    """
    before = versions.read_version(spark, root)
    run_folder = f"{root.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    loaded = staging.load_staging_tables(spark, staging.staging_sources(tables), f"{run_folder}/staging", parallel=parallel)
    staged_rows = {row.staged_table: row.loaded_rows for row in loaded.collect()}
    base = build_base_tables({name: spark.table(staging.staging_table_name(name)) for name in staging.STAGING_SCHEMAS})
    locations = {table: f"{run_folder}/{table}" for table in PUBLISHED_TABLES}
    counts = dict(zip(base, staging.run_concurrently([lambda t=t: write_built(base[t], t, locations[t]) for t in base], parallel)))
    parts = {table: parts_of(spark, table, locations[table]) for table in base} | {SUMMARY: {"all": locations[SUMMARY]}}
    written = versions.Version(0, parts)
    mart = warehouse.state_visitor_summary(*[versions.table(spark, written, t) for t in ("i94_immigration", "us_city_demographics")])
    counts[SUMMARY] = write_built(mart, SUMMARY, locations[SUMMARY])
    measured = [
        ("airport_null_ident", 0, counts["airport_codes"]["keyless"]),
        ("fact_rows", staged_rows["arrivals"], counts["i94_immigration"]["rows"]),
        ("city_null_state", 0, counts["us_city_demographics"]["keyless"]),
        ("temperature_rows", staged_rows["temperatures"], counts["world_temperatures"]["rows"]),
        ("summary_null_state", 0, counts[SUMMARY]["keyless"]),
    ]
    report = spark.createDataFrame(
        [(*check, check[1] == check[2]) for check in measured], "check_name string, expected bigint, actual bigint, passed boolean"
    )
    rows = report.collect()
    for r in rows:
        log.warning("check %s expected=%s actual=%s passed=%s", *r)
    passed = all(r.passed for r in rows)
    if passed:
        versions.publish(spark, root, parts, before)
    elif fail_on_check:
        raise CheckFailed(rows)
    return RefreshResult(report, passed, run_folder)


@dataclass(frozen=True)
class RawFiles:
    """Where the raw files of the warehouse lie."""

    arrivals: Sequence[str]  # monthly SAS files
    airports: str  # CSV with a header, as are the temperatures and ports
    temperatures: str
    ports: str
    city_census: str  # separated by semicolons, with a header
    code_lists: Mapping[str, str]  # headerless CSV, by the name of the list


def warehouse_from_files(spark: SparkSession, files: RawFiles, root: str) -> DataFrame:
    """Read all raw files, rebuild and publish the warehouse from them, and return the published summary.

    A value that does not fit its declared type and a failed check both raise
    before anything is published, so the previous tables stay.
    """
    tables = {
        "arrivals": read_sas(spark, files.arrivals, schemas.STAGED_ARRIVALS, schemas.SOURCE_FILE),
        "airports": read_csv_typed(spark, files.airports, schemas.STAGED_AIRPORTS),
        "temperatures": read_csv_typed(spark, files.temperatures, schemas.STAGED_TEMPERATURES),
        "ports": read_csv_typed(spark, files.ports, schemas.PORTS),
        "city_census": read_delimited(spark, files.city_census, schemas.STAGED_CITIES),
        "code_lists": read_code_lists(spark, files.code_lists),
    }
    full_warehouse_refresh(spark, tables, root)
    return versions.table(spark, versions.read_version(spark, root), SUMMARY)


def build_fact_by_file(arrivals: DataFrame, code_lists: DataFrame, ports: DataFrame) -> DataFrame:
    """The arrival fact with the source file of each row kept as its storage partition."""
    fact = warehouse.build_arrival_fact(arrivals, code_lists, ports, keep=(schemas.SOURCE_FILE,))
    return fact


def write_fact_by_file(fact_by_file: DataFrame, path: str) -> None:
    """Store the fact partitioned by source file, replacing only the files present in ``fact_by_file``.

    Dynamic partition overwrite stages the new rows and swaps in only the
    partitions they touch when the job commits, so a rerun or a restart after
    a failure replaces the same partitions again and never doubles rows.
    """
    (
        fact_by_file.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(schemas.SOURCE_FILE)
        .parquet(path)
    )


def part_folder(path: str, column: str, part: str | None) -> str:
    """Where Spark stores the rows with one value of a partition column; characters with a meaning in paths are escaped."""
    escaped = re.sub(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", part or NO_DELIVERY)
    return f"{path.rstrip('/')}/{column}={escaped}"


def incremental_month_reload(
    spark: SparkSession,
    arrivals: DataFrame,
    code_lists: DataFrame,
    ports: DataFrame,
    fact_path: str,
    source_file: str,
) -> DataFrame:
    """Rebuild the fact rows of one monthly file and replace exactly those in the stored fact.

    Rows of other files are untouched even when they share an arrival month
    with the reloaded file (late rows), because the fact is stored by source
    file, not by arrival month.  A month without rows leaves none behind.
    """
    month = arrivals.where(F.col(schemas.SOURCE_FILE) == F.lit(source_file))
    fact = build_fact_by_file(month, code_lists, ports)
    if month.isEmpty():
        # Dynamic overwrite keeps partitions that get no rows, so this one is overwritten by its path.
        fact.drop(schemas.SOURCE_FILE).write.mode("overwrite").parquet(part_folder(fact_path, schemas.SOURCE_FILE, source_file))
    else:
        write_fact_by_file(fact, fact_path)
    return read_fact_by_file(spark, fact_path)


def read_fact_by_file(spark: SparkSession, fact_path: str) -> DataFrame:
    """The stored fact without its storage partition column."""
    return spark.read.parquet(fact_path).select(
        *[F.col(f.name).cast(f.dataType) for f in schemas.ARRIVAL_FACT.schema.fields]
    )


def monthly_update(
    spark: SparkSession,
    arrivals: DataFrame,
    files: Sequence[str],
    code_lists: DataFrame,
    ports: DataFrame,
    temperatures: DataFrame,
    delivery: str,
    root: str,
) -> DataFrame:
    """Take a month's deliveries into the warehouse published under ``root`` and return its refreshed summary.

    ``files`` names the arrival files that were delivered.  Their rows in
    ``arrivals`` replace those published for them; a file without rows is
    withdrawn.  ``temperatures`` holds the new readings of ``delivery``.  Other
    rows are neither written again nor moved.

    Everything is written into a new folder first and published last, so a run
    that fails leaves the tables as they were, and running it again gives the
    same tables.
    """
    before = versions.read_version(spark, root)
    run_folder = f"{root.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    fact, series = "i94_immigration", "world_temperatures"
    readings = warehouse.build_temperature_series(temperatures).withColumn(DELIVERIES[series], F.lit(delivery))
    delivered = arrivals.where(F.col(schemas.SOURCE_FILE).isin(*files))
    parts = {table: dict(folders) for table, folders in before.parts.items()}
    for table, rows, names in ((fact, build_fact_by_file(delivered, code_lists, ports), files), (series, readings, [delivery])):
        path = f"{run_folder}/{table}"
        write_built(rows, table, path)
        replaced = {part_folder(path, DELIVERIES[table], name).rsplit("/", 1)[1] for name in names}
        parts[table] = {name: folder for name, folder in parts[table].items() if name not in replaced} | parts_of(spark, table, path)
    after = versions.Version(before.number, parts)
    mart = warehouse.state_visitor_summary(versions.table(spark, after, fact), versions.table(spark, after, "us_city_demographics"))
    write_built(mart, SUMMARY, f"{run_folder}/{SUMMARY}")
    parts[SUMMARY] = {"all": f"{run_folder}/{SUMMARY}"}
    return versions.table(spark, versions.publish(spark, root, parts, before), SUMMARY)


def write_arrival_fact_layout(fact: DataFrame, path: str, partitions: int | None = None) -> None:
    """Store the fact partitioned by arrival year and month, rows sorted by state inside each file.

    Range partitioning on (year, month, state, record id) cuts a large month,
    or a state holding a third of a month, across many tasks while each file
    stays sorted by state, so reads filtered by month prune folders and reads
    filtered by state skip row groups.  The number of range partitions
    defaults to ``spark.sql.shuffle.partitions``, which a cluster sizes for
    its data.
    """
    n = partitions or int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = fact.repartitionByRange(n, "i94yr", "i94mon", "i94addr", "cicid").sortWithinPartitions(
        "i94yr", "i94mon", "i94addr"
    )
    laid_out.write.mode("errorifexists").partitionBy("i94yr", "i94mon").parquet(path)


def read_arrival_fact_layout(spark: SparkSession, path: str) -> DataFrame:
    """The laid-out fact read back in declared column order and types."""
    schema = schemas.ARRIVAL_FACT.schema
    return spark.read.schema(schema).parquet(path).select(*schema.names)
