"""Spark SQL access: tables by name, and the warehouse's rules as SQL functions.

``register_views`` names the raw tables and the warehouse tables, and
``register_functions`` the rules by which the warehouse reads dates, codes and
coordinates.  The names belong to the session, so they never get in the way of a
refresh.  Published tables keep the version that was current when they were named.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tern.functions.columns import ADMITTED_UNTIL_SENTINELS
from tern.plans import versions, warehouse
from tern.sources import read_table

SOURCE_TABLES = ("arrivals", "airports", "city_census", "temperatures", "code_lists", "ports",
                 "listen_log", "access_lines", "posts", "payments")

_NO_DATE = ", ".join(f"'{text}'" for text in ADMITTED_UNTIL_SENTINELS)
#: Signature and body of each function.  Spark puts the body in the place of a call, so plans stay free of function calls.
SQL_FUNCTIONS = {
    "sas_date(days DOUBLE) RETURNS DATE": "date_add(DATE'1960-01-01', CAST(days AS INT))",
    "compact_date(digits STRING) RETURNS DATE": r"CASE WHEN digits RLIKE '^[0-9]{8}$' THEN try_to_date(digits, 'yyyyMMdd') END",
    "admitted_until(digits STRING) RETURNS DATE": (
        f"CASE WHEN trim(digits) RLIKE '^[0-9]{{8}}$' AND trim(digits) NOT IN ({_NO_DATE}) THEN try_to_date(trim(digits), 'MMddyyyy') END"
    ),
    "region_suffix(region STRING) RETURNS STRING": "substring(region, 4)",
    "signed_degrees(degrees STRING, positive STRING) RETURNS DOUBLE": (
        "try_cast(left(degrees, length(degrees) - 1) AS DOUBLE) * CASE WHEN right(degrees, 1) = positive THEN 1 ELSE -1 END"
    ),
    "listed_state(state STRING) RETURNS STRING": (
        "coalesce((SELECT max(code) FROM code_lists WHERE list_name = 'state' AND rtrim(code) = rtrim(state)), '99')"
    ),
}


def add_function(spark: SparkSession, signature: str, body: str) -> None:
    """Name an SQL expression, such as ``add_function(spark, "nights(a DATE, b DATE) RETURNS INT", "datediff(b, a)")``.

    For what SQL cannot express, ``spark.udf.register`` names a Python function.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def register_functions(spark: SparkSession) -> None:
    """Make the warehouse's rules callable from SQL; :mod:`tern.functions` has them for Python.

    ``listed_state`` looks codes up in the view ``code_lists``, which must be registered before.
    """
    for signature, body in SQL_FUNCTIONS.items():
        add_function(spark, signature, body)


def register_views(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> list[str]:
    """Register the source tables and the five warehouse tables as temporary views; returns their names.

    The warehouse tables are those published under ``warehouse_root``, empty before
    the first refresh.  Without it they are built from the source tables
    when they are queried, reading only the columns and rows that a query needs.
    """
    views = {name: read_table(spark, data_dir, name) for name in SOURCE_TABLES}
    views |= built_tables(views) if warehouse_root is None else published_tables(spark, warehouse_root)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)


def built_tables(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five warehouse tables as lazy plans over the source tables."""
    fact = warehouse.build_arrival_fact(sources["arrivals"], sources["code_lists"], sources["ports"])
    cities = warehouse.build_city_demographics(sources["city_census"])
    return {
        "airport_codes": warehouse.build_airport_dimension(sources["airports"]),
        "i94_immigration": fact,
        "us_city_demographics": cities,
        "world_temperatures": warehouse.build_temperature_series(sources["temperatures"]),
        "us_state_visitor_demographics": warehouse.state_visitor_summary(fact, cities),
    }


def published_tables(spark: SparkSession, warehouse_root: str) -> dict[str, DataFrame]:
    """The five tables of the current version."""
    version = versions.read_version(spark, warehouse_root)
    return {name: versions.table(spark, version, name) for name in versions.PUBLISHED_TABLES}


#: How long visitors are admitted for, by visa type, beside what the published fact holds.  DuckDB cannot run it, see ADMISSIONS_SQL.
ADMISSIONS_REPORT = """
SELECT visatype, count(*) AS records, count(admitted_until(dtaddto)) AS with_limit,
       avg(datediff(admitted_until(dtaddto), sas_date(arrdate))) AS mean_days_admitted,
       avg(datediff(compact_date(dtadfile), sas_date(arrdate))) AS mean_days_to_file,
       any_value(fact_records) AS fact_records
FROM arrivals
LEFT JOIN (SELECT visatype, count(*) AS fact_records FROM i94_immigration GROUP BY visatype) USING (visatype)
GROUP BY visatype
"""

ADMISSIONS_SQL = r"""
WITH dated AS (
    SELECT visatype, DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER) AS arrived,
           CASE WHEN regexp_matches(trim(dtaddto, ' '), '^[0-9]{8}$') AND trim(dtaddto, ' ') NOT IN ('00000000', '12319999')
                THEN CAST(try_strptime(trim(dtaddto, ' '), '%m%d%Y') AS DATE) END AS until,
           CASE WHEN regexp_matches(dtadfile, '^[0-9]{8}$') THEN CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) END AS filed
    FROM arrivals)
SELECT visatype, COUNT(*) AS records, COUNT(until) AS with_limit, AVG(until - arrived) AS mean_days_admitted,
       AVG(filed - arrived) AS mean_days_to_file, COUNT(*) AS fact_records
FROM dated GROUP BY visatype
"""
