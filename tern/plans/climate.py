"""Analyses of the land-temperature series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tern.operators.relational import top_k
from tern.plans.warehouse import TEMPERATURE_SERIES_SQL


def country_yearly_temperature(temperatures: DataFrame) -> DataFrame:
    """Mean land temperature per country and year, with the number of readings behind it."""
    return temperatures.groupBy("country", F.year("dt").alias("year")).agg(
        F.count("average_temperature").alias("readings"),
        F.avg("average_temperature").alias("mean_temperature"),
    )


def temperature_coverage(temperatures: DataFrame) -> DataFrame:
    """Per country: rows, readings, missing readings, cities and the first and last month of the series.

    Shows how far back a country's readings are usable before joining them
    to arrivals; many early months carry no reading.
    """
    return temperatures.groupBy("country").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("average_temperature").alias("readings"),
        F.count_if(F.col("average_temperature").isNull()).cast("bigint").alias("missing_readings"),
        F.count_distinct("city").alias("cities"),
        F.min("dt").alias("first_month"),
        F.max("dt").alias("last_month"),
        F.min(F.when(F.col("average_temperature").isNotNull(), F.col("dt"))).alias("first_reading_month"),
    )


def warmest_city_months(series: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` warmest city-months of the built temperature series, in a total order."""
    readings = series.where(F.col("avg_temp").isNotNull()).select(
        "country", "city", "dt", "avg_temp", "latitude", "longitude"
    )
    order = [F.desc("avg_temp"), F.asc("country"), F.asc("city"), F.asc("dt"),
             F.asc_nulls_first("latitude"), F.asc_nulls_first("longitude")]
    return top_k(readings, order, k).select("rank", "country", "city", "dt", "avg_temp")


# Reference SQL (DuckDB) of the analyses above.

COUNTRY_YEARLY_TEMPERATURE_SQL = """
SELECT country, CAST(year(dt) AS INTEGER) AS year, COUNT(average_temperature) AS readings,
       AVG(average_temperature) AS mean_temperature
FROM temperatures GROUP BY 1, 2
"""

WARMEST_CITY_MONTHS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY avg_temp DESC, country, city, dt, latitude NULLS FIRST,
                                     longitude NULLS FIRST) AS INTEGER) AS rank,
       country, city, dt, avg_temp
FROM ({TEMPERATURE_SERIES_SQL}) WHERE avg_temp IS NOT NULL
ORDER BY rank LIMIT 10
"""

TEMPERATURE_COVERAGE_SQL = """
SELECT country, COUNT(*) AS rows, COUNT(average_temperature) AS readings,
       COUNT(*) FILTER (WHERE average_temperature IS NULL) AS missing_readings,
       COUNT(DISTINCT city) AS cities, MIN(dt) AS first_month, MAX(dt) AS last_month,
       MIN(dt) FILTER (WHERE average_temperature IS NOT NULL) AS first_reading_month
FROM temperatures GROUP BY country
"""
