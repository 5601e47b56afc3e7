"""Quality reports over the built warehouse tables: contract violations, duplicate keys, lookup hygiene."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tern import schemas
from tern.operators.quality import contract_violations, duplicate_keys, rule_violations
from tern.plans.warehouse import (
    AIRPORT_DIMENSION_SQL,
    ARRIVAL_FACT_SQL,
    CITY_DEMOGRAPHICS_SQL,
    STATE_VISITOR_SUMMARY_SQL,
    TEMPERATURE_SERIES_SQL,
)


def airport_contract_violations(airports_dim: DataFrame) -> DataFrame:
    """NULL and length violations per column of the airport dimension."""
    return contract_violations(airports_dim, schemas.AIRPORT_DIMENSION)


def arrival_fact_contract_violations(fact: DataFrame) -> DataFrame:
    """NULL and length violations per column of the arrival fact."""
    return contract_violations(fact, schemas.ARRIVAL_FACT)


def duplicate_airport_idents(airports_dim: DataFrame) -> DataFrame:
    """Idents held by more than one airport row."""
    return duplicate_keys(airports_dim, ["ident"])


def duplicate_city_keys(cities: DataFrame) -> DataFrame:
    """(state_code, city) pairs held by more than one row of the city table."""
    return duplicate_keys(cities, ["state_code", "city"])


def duplicate_temperature_keys(series: DataFrame) -> DataFrame:
    """Repeated (country, city, latitude, longitude, dt) keys of the temperature series."""
    return duplicate_keys(series, list(schemas.TEMPERATURE_SERIES.key))


#: The built tables with their contracts and the keys they are checked for; the summary is keyed by state alone.
CHECKED_TABLES = {
    "airport": (schemas.AIRPORT_DIMENSION, ("ident",)),
    "arrival_fact": (schemas.ARRIVAL_FACT, ()),
    "city": (schemas.CITY_DEMOGRAPHICS, ("state_code", "city")),
    "temperature": (schemas.TEMPERATURE_SERIES, ("country", "city", "latitude", "longitude", "dt")),
    "summary": (schemas.STATE_VISITOR_SUMMARY, ("state_code",)),
}


def warehouse_contract_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Violations of every required column, text limit and key of the five built tables, rules without any included."""
    reports = [
        rule_violations(tables[name], contract, key).select(F.lit(name).alias("table_name"), "rule", "column_name", "violations")
        for name, (contract, key) in CHECKED_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def lookup_duplicate_ids(code_lists: DataFrame, ports: DataFrame) -> DataFrame:
    """Lookup codes listed more than once once trailing blanks are ignored, per list.

    Ports form the list 'port' with their id as code.  Such codes would
    multiply fact rows in a naive lookup join.
    """
    codes = code_lists.select("list_name", F.rtrim("code").alias("code")).unionByName(
        ports.select(F.lit("port").alias("list_name"), F.rtrim("id").alias("code"))
    )
    return duplicate_keys(codes, ["list_name", "code"])


def _violations_sql(contract: schemas.TableContract, source_sql: str) -> str:
    parts = []
    for f in contract.schema.fields:
        nulls = f"COUNT(*) FILTER (WHERE {f.name} IS NULL)" if f.name in contract.required else "0 * COUNT(*)"
        limit = contract.max_length.get(f.name)
        longer = (f"COUNT(*) FILTER (WHERE length({f.name}) > {limit})" if limit is not None
                  else "0 * COUNT(*)")
        parts.append(f"SELECT '{f.name}' AS column_name, CAST({nulls} AS BIGINT) AS null_violations, "
                     f"CAST({longer} AS BIGINT) AS length_violations FROM t")
    return f"WITH t AS ({source_sql})\n" + "\nUNION ALL\n".join(parts)


def _rules_sql(name: str, source_sql: str) -> str:
    contract, key = CHECKED_TABLES[name]
    rules = [("not_null", c, f"SELECT COUNT(*) FROM {name} WHERE {c} IS NULL") for c in contract.required]
    rules += [("max_length", c, f"SELECT COUNT(*) FROM {name} WHERE length({c}) > {n}") for c, n in contract.max_length.items()]
    if key:
        columns = ",".join(key)
        rules.append(("key", columns, f"SELECT COUNT(*) FROM (SELECT 1 FROM {name} GROUP BY {columns} HAVING COUNT(*) > 1)"))
    rows = "\nUNION ALL\n".join(f"SELECT '{name}' AS table_name, '{rule}' AS rule, '{column}' AS column_name, ({count}) AS violations"
                                for rule, column, count in rules)
    return f"(WITH {name} AS MATERIALIZED ({source_sql})\n{rows})"


# Reference SQL (DuckDB) of the reports above.
WAREHOUSE_CONTRACT_REPORT_SQL = "\nUNION ALL\n".join([
    _rules_sql("airport", AIRPORT_DIMENSION_SQL),
    _rules_sql("arrival_fact", ARRIVAL_FACT_SQL),
    _rules_sql("city", CITY_DEMOGRAPHICS_SQL),
    _rules_sql("temperature", TEMPERATURE_SERIES_SQL),
    _rules_sql("summary", STATE_VISITOR_SUMMARY_SQL),
])
AIRPORT_CONTRACT_VIOLATIONS_SQL = _violations_sql(schemas.AIRPORT_DIMENSION, AIRPORT_DIMENSION_SQL)
ARRIVAL_FACT_CONTRACT_VIOLATIONS_SQL = _violations_sql(schemas.ARRIVAL_FACT, ARRIVAL_FACT_SQL)

DUPLICATE_AIRPORT_IDENTS_SQL = f"""
SELECT ident, COUNT(*) AS copies FROM ({AIRPORT_DIMENSION_SQL}) GROUP BY ident HAVING COUNT(*) > 1
"""

DUPLICATE_CITY_KEYS_SQL = f"""
SELECT state_code, city, COUNT(*) AS copies FROM ({CITY_DEMOGRAPHICS_SQL})
GROUP BY state_code, city HAVING COUNT(*) > 1
"""

DUPLICATE_TEMPERATURE_KEYS_SQL = f"""
SELECT country, city, latitude, longitude, dt, COUNT(*) AS copies FROM ({TEMPERATURE_SERIES_SQL})
GROUP BY country, city, latitude, longitude, dt HAVING COUNT(*) > 1
"""

LOOKUP_DUPLICATE_IDS_SQL = """
SELECT list_name, code, COUNT(*) AS copies FROM (
    SELECT list_name, rtrim(code) AS code FROM code_lists
    UNION ALL
    SELECT 'port' AS list_name, rtrim(id) AS code FROM ports)
GROUP BY list_name, code HAVING COUNT(*) > 1
"""
