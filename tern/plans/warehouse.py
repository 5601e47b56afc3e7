"""Builds of the travel-arrivals warehouse: four cleaned tables and the state summary mart.

Every builder takes staged DataFrames and returns the built table with its
declared column names, order and types (see ``tern.schemas``).  The builders
are lazy; writing them is up to the caller (``tern.plans.refresh``).
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tern import schemas
from tern.functions import (
    compact_date,
    guarded_date,
    region_suffix,
    sas_date,
    signed_degrees,
    split_coordinate,
)
from tern.operators.relational import CodeRule, conform_codes, pivot_sum, weighted_median, with_running_weight

# Region of US airports whose state is not assigned; such rows are left out of the dimension.
UNASSIGNED_US_REGION = "US-U-A"

# Race groups folded into columns of the city table, with their column names.
RACE_COLUMNS = {
    "American Indian and Alaska Native": "american_indian_and_alaska_native",
    "Asian": "asian",
    "Black or African-American": "black_or_african_american",
    "Hispanic or Latino": "hispanic_or_latino",
    "White": "white",
}

CITY_LEVEL_COLUMNS = [
    "state_code", "city", "state", "median_age", "male_population", "female_population",
    "total_population", "number_of_veterans", "foreign_born", "average_household_size",
]

# Defaults written for codes that are NULL or not in their lookup.
DEFAULT_COUNTRY = 999   # no country code
DEFAULT_PORT = "XXX"    # port not reported
DEFAULT_MODE = 9        # mode not reported
DEFAULT_STATE = "99"    # all other codes
DEFAULT_VISA = 2        # pleasure


def build_airport_dimension(airports: DataFrame) -> DataFrame:
    """Airports with an assigned region, a region-suffix state code and numeric coordinates.

    Rows whose ``iso_region`` is NULL or exactly 'US-U-A' are dropped; all
    other rows, repeated ones included, are kept.  ``coordinates`` holds
    'longitude, latitude'.
    """
    kept = airports.where(F.col("iso_region") != F.lit(UNASSIGNED_US_REGION))
    return kept.select(
        "ident", "type", "name", "elevation_ft", "continent", "iso_country", "iso_region",
        region_suffix("iso_region").alias("state_code"),
        "municipality", "gps_code", "iata_code", "local_code",
        split_coordinate("coordinates", 2).alias("latitude"),
        split_coordinate("coordinates", 1).alias("longitude"),
    )


def lookup(code_lists: DataFrame, list_name: str) -> DataFrame:
    """The rows of one code list."""
    return code_lists.where(F.col("list_name") == F.lit(list_name))


# Code lists whose codes are numbers, compared with the staged doubles by value.
NUMERIC_LISTS = ("country", "mode", "visa")
PORT_LIST = "port"


def code_lookup(code_lists: DataFrame, ports: DataFrame) -> DataFrame:
    """All codes of all lists as distinct (list_name, key, num) rows, normalised for matching.

    Numeric lists are keyed by value (``num``, a double, so '100' matches
    100.0 and 1.5 matches no code), state codes exactly and port ids without
    trailing blanks (``key``).  Port ids form the list 'port'.
    """
    numeric = code_lists.where(F.col("list_name").isin(*NUMERIC_LISTS)).select(
        "list_name", F.lit(None).cast("string").alias("key"), F.col("code").try_cast("double").alias("num"))
    states = lookup(code_lists, "state").select(
        "list_name", F.col("code").alias("key"), F.lit(None).cast("double").alias("num"))
    port_ids = ports.select(F.lit(PORT_LIST).alias("list_name"), F.rtrim("id").alias("key"),
                            F.lit(None).cast("double").alias("num"))
    codes = numeric.unionByName(states).unionByName(port_ids)
    return codes.where(F.col("key").isNotNull() | F.col("num").isNotNull()).distinct()


def arrival_code_rules() -> list[CodeRule]:
    """The six conformance rules of the arrival fact.

    Numeric codes are matched on the staged double, so 1.5 matches nothing,
    and only then narrowed; port ids match ignoring trailing blanks; state
    codes match exactly.
    """

    def numeric(column: str, list_name: str, default: int) -> CodeRule:
        return CodeRule(column, list_name, F.col(column), F.col(column).cast("smallint"),
                        F.lit(default).cast("smallint"), numeric=True)

    return [
        numeric("i94cit", "country", DEFAULT_COUNTRY),
        numeric("i94res", "country", DEFAULT_COUNTRY),
        CodeRule("i94port", PORT_LIST, F.rtrim(F.col("i94port")), F.col("i94port"), F.lit(DEFAULT_PORT)),
        numeric("i94mode", "mode", DEFAULT_MODE),
        CodeRule("i94addr", "state", F.col("i94addr"), F.col("i94addr"), F.lit(DEFAULT_STATE)),
        numeric("i94visa", "visa", DEFAULT_VISA),
    ]


def build_arrival_fact(arrivals: DataFrame, code_lists: DataFrame, ports: DataFrame,
                       keep: tuple[str, ...] = (), columns: Collection[str] = schemas.ARRIVAL_COLUMNS) -> DataFrame:
    """The arrival fact: one row per staged row, numbers narrowed, six codes conformed, four dates decoded.

    All code lists are combined into one small lookup.  Each coded column
    joins its part of it, which Spark's size-checked planning broadcasts, so
    the fact is scanned once and never shuffled.  A report names the
    ``columns`` it needs and pays for their lookups only.  Columns named in
    ``keep`` are carried through after the fact's own columns.
    """
    names = [c for c in schemas.ARRIVAL_COLUMNS if c in columns]
    rules = [rule for rule in arrival_code_rules() if rule.column in names]
    conformed = conform_codes(arrivals.select(*names, *keep), code_lookup(code_lists, ports), rules)
    derived = {
        "cicid": F.col("cicid").cast("int"),
        "i94yr": F.col("i94yr").cast("smallint"),
        "i94mon": F.col("i94mon").cast("smallint"),
        "arrdate": sas_date("arrdate"),
        "depdate": sas_date("depdate"),
        "i94bir": F.col("i94bir").cast("smallint"),
        "count": F.col("count").cast("smallint"),
        "dtadfile": compact_date("dtadfile"),
        "biryear": F.col("biryear").cast("smallint"),
        "dtaddto": guarded_date("dtaddto"),
        "admnum": F.col("admnum").cast("bigint"),
    }
    return conformed.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in names], *keep)


def build_city_demographics(cities: DataFrame) -> DataFrame:
    """City-by-race rows folded into one row per distinct set of city-level figures.

    A race column is the summed count of its rows, NULL when the group has none;
    unlisted races are ignored.  A city whose rows disagree stays split.
    """
    wide = pivot_sum(cities, CITY_LEVEL_COLUMNS, "race", "count", RACE_COLUMNS)
    out = schemas.CITY_DEMOGRAPHICS.schema
    return wide.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in out.fields])


def build_temperature_series(temperatures: DataFrame) -> DataFrame:
    """Temperature readings with signed numeric coordinates; every row is kept."""
    return temperatures.select(
        "country", "city",
        signed_degrees("latitude", "N").alias("latitude"),
        signed_degrees("longitude", "E").alias("longitude"),
        "dt",
        F.col("average_temperature").alias("avg_temp"),
        F.col("average_temperature_uncertainty").alias("avg_temp_uncert"),
    )


def census_by_state(cities: DataFrame) -> DataFrame:
    """Census figures of the city table per state code, as the summary mart reports them."""
    return cities.groupBy("state_code").agg(
        F.round(F.avg("median_age"), 1).cast("float").alias("census_median_age"),
        F.sum("male_population").cast("int").alias("census_male"),
        F.sum("female_population").cast("int").alias("census_female"),
        F.sum("total_population").cast("int").alias("census_total"),
        F.sum("foreign_born").cast("int").alias("census_foreign_born"),
        F.round(F.avg("average_household_size"), 2).cast("float").alias("census_average_household_size"),
    )


def visitors_by_state_year(fact: DataFrame) -> DataFrame:
    """Visitor age and gender per destination state and year of the arrival fact.

    The fact is aggregated once, into one row per (state, year, age) with its
    gender counts and travellers; totals and the exact median age both come
    from one aggregation of that histogram, so the fact is read and shuffled once.
    """
    keys = ["i94addr", "i94yr"]
    hist = fact.groupBy(*keys, "i94bir").agg(
        F.count(F.lit(1)).alias("__n"),
        F.count_if(F.col("gender") == "M").alias("__m"),
        F.count_if(F.col("gender") == "F").alias("__f"),
        F.sum("count").alias("__t"),
    )
    aged = F.when(F.col("i94bir").isNotNull(), F.col("__n")).otherwise(0)
    return with_running_weight(hist, keys, "i94bir", aged).groupBy(*keys).agg(
        F.sum("__m").cast("int").alias("visit_male"),
        F.sum("__f").cast("int").alias("visit_female"),
        F.sum("__t").cast("int").alias("visit_total"),
        F.round(weighted_median("i94bir"), 1).cast("float").alias("visit_median_age"),
    )


def state_visitor_summary(fact: DataFrame, cities: DataFrame) -> DataFrame:
    """The summary mart: visitors per state and year beside the state's census figures.

    Both sides are aggregated before they meet, so the join is between two
    tables with at most one row per state (and year).  The census side is kept:
    its states without visitors get one row whose state code and visitor
    columns are NULL, and visitor states missing from the census are dropped.
    """
    census = census_by_state(cities)
    visitors = visitors_by_state_year(fact)
    joined = census.join(visitors, census["state_code"] == visitors["i94addr"], "left")
    return joined.select(
        visitors["i94addr"].alias("state_code"),
        visitors["i94yr"].alias("visit_year"),
        "visit_median_age", "visit_male", "visit_female", "visit_total",
        "census_median_age", "census_male", "census_female", "census_total",
        "census_foreign_born", "census_average_household_size",
    )


def state_census_rollup(cities: DataFrame) -> DataFrame:
    """The city table rolled up to one row per (state_code, state): means of ages and household sizes, sums of counts."""
    sums = ["male_population", "female_population", "total_population", "asian",
            "black_or_african_american", "hispanic_or_latino", "white", "number_of_veterans", "foreign_born"]
    return cities.groupBy("state_code", "state").agg(
        F.avg("median_age").alias("median_age"),
        *[F.sum(c).cast("bigint").alias(c) for c in sums],
        F.avg("average_household_size").alias("average_household_size"),
    )


# Reference SQL (DuckDB) stating what each build returns, used by the tests.

AIRPORT_DIMENSION_SQL = """
SELECT ident, type, name, elevation_ft, continent, iso_country, iso_region,
       substr(iso_region, 4) AS state_code, municipality, gps_code, iata_code, local_code,
       TRY_CAST(trim(split_part(coordinates, ',', 2)) AS DOUBLE) AS latitude,
       TRY_CAST(trim(split_part(coordinates, ',', 1)) AS DOUBLE) AS longitude
FROM airports
WHERE iso_region <> 'US-U-A'
"""

ARRIVAL_FACT_SQL = """
SELECT CAST(trunc(cicid) AS INTEGER) AS cicid,
       CAST(trunc(i94yr) AS SMALLINT) AS i94yr,
       CAST(trunc(i94mon) AS SMALLINT) AS i94mon,
       CASE WHEN i94cit IN (SELECT TRY_CAST(code AS DOUBLE) FROM code_lists WHERE list_name = 'country')
            THEN CAST(trunc(i94cit) AS SMALLINT) ELSE CAST(999 AS SMALLINT) END AS i94cit,
       CASE WHEN i94res IN (SELECT TRY_CAST(code AS DOUBLE) FROM code_lists WHERE list_name = 'country')
            THEN CAST(trunc(i94res) AS SMALLINT) ELSE CAST(999 AS SMALLINT) END AS i94res,
       CASE WHEN rtrim(i94port) IN (SELECT rtrim(id) FROM ports) THEN i94port ELSE 'XXX' END AS i94port,
       DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER) AS arrdate,
       CASE WHEN i94mode IN (SELECT TRY_CAST(code AS DOUBLE) FROM code_lists WHERE list_name = 'mode')
            THEN CAST(trunc(i94mode) AS SMALLINT) ELSE CAST(9 AS SMALLINT) END AS i94mode,
       CASE WHEN i94addr IN (SELECT code FROM code_lists WHERE list_name = 'state')
            THEN i94addr ELSE '99' END AS i94addr,
       DATE '1960-01-01' + CAST(trunc(depdate) AS INTEGER) AS depdate,
       CAST(trunc(i94bir) AS SMALLINT) AS i94bir,
       CASE WHEN i94visa IN (SELECT TRY_CAST(code AS DOUBLE) FROM code_lists WHERE list_name = 'visa')
            THEN CAST(trunc(i94visa) AS SMALLINT) ELSE CAST(2 AS SMALLINT) END AS i94visa,
       CAST(trunc(count) AS SMALLINT) AS count,
       CASE WHEN regexp_full_match(dtadfile, '[0-9]{8}')
            THEN CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) END AS dtadfile,
       visapost, occup, entdepa, entdepd, entdepu, matflag,
       CAST(trunc(biryear) AS SMALLINT) AS biryear,
       CASE WHEN regexp_full_match(trim(dtaddto), '[0-9]{8}') AND trim(dtaddto) NOT IN ('00000000', '12319999')
            THEN CAST(try_strptime(trim(dtaddto), '%m%d%Y') AS DATE) END AS dtaddto,
       gender, insnum, airline,
       CAST(trunc(admnum) AS BIGINT) AS admnum,
       fltno, visatype
FROM arrivals
"""

CITY_DEMOGRAPHICS_SQL = """
SELECT state_code, city, state, median_age, male_population, female_population, total_population,
       CAST(SUM(CASE WHEN race = 'American Indian and Alaska Native' THEN count END) AS INTEGER)
           AS american_indian_and_alaska_native,
       CAST(SUM(CASE WHEN race = 'Asian' THEN count END) AS INTEGER) AS asian,
       CAST(SUM(CASE WHEN race = 'Black or African-American' THEN count END) AS INTEGER)
           AS black_or_african_american,
       CAST(SUM(CASE WHEN race = 'Hispanic or Latino' THEN count END) AS INTEGER) AS hispanic_or_latino,
       CAST(SUM(CASE WHEN race = 'White' THEN count END) AS INTEGER) AS white,
       number_of_veterans, foreign_born, average_household_size
FROM city_census
GROUP BY state_code, city, state, median_age, male_population, female_population, total_population,
         number_of_veterans, foreign_born, average_household_size
"""

TEMPERATURE_SERIES_SQL = """
SELECT country, city,
       CASE WHEN right(latitude, 1) = 'N' THEN 1 ELSE -1 END
           * TRY_CAST(substr(latitude, 1, length(latitude) - 1) AS DOUBLE) AS latitude,
       CASE WHEN right(longitude, 1) = 'E' THEN 1 ELSE -1 END
           * TRY_CAST(substr(longitude, 1, length(longitude) - 1) AS DOUBLE) AS longitude,
       dt,
       average_temperature AS avg_temp,
       average_temperature_uncertainty AS avg_temp_uncert
FROM temperatures
"""

STATE_VISITOR_SUMMARY_SQL = f"""
WITH fact AS ({ARRIVAL_FACT_SQL}),
cities AS ({CITY_DEMOGRAPHICS_SQL}),
census AS (
    SELECT state_code,
           CAST(round(AVG(median_age), 1) AS FLOAT) AS census_median_age,
           CAST(SUM(male_population) AS INTEGER) AS census_male,
           CAST(SUM(female_population) AS INTEGER) AS census_female,
           CAST(SUM(total_population) AS INTEGER) AS census_total,
           CAST(SUM(foreign_born) AS INTEGER) AS census_foreign_born,
           CAST(round(AVG(average_household_size), 2) AS FLOAT) AS census_average_household_size
    FROM cities GROUP BY state_code),
visitors AS (
    SELECT i94addr, i94yr,
           CAST(round(median(CAST(i94bir AS DOUBLE)), 1) AS FLOAT) AS visit_median_age,
           CAST(COUNT(*) FILTER (WHERE gender = 'M') AS INTEGER) AS visit_male,
           CAST(COUNT(*) FILTER (WHERE gender = 'F') AS INTEGER) AS visit_female,
           CAST(SUM(count) AS INTEGER) AS visit_total
    FROM fact GROUP BY i94addr, i94yr)
SELECT v.i94addr AS state_code, v.i94yr AS visit_year, v.visit_median_age, v.visit_male, v.visit_female,
       v.visit_total, c.census_median_age, c.census_male, c.census_female, c.census_total,
       c.census_foreign_born, c.census_average_household_size
FROM census c LEFT JOIN visitors v ON c.state_code = v.i94addr
"""

STATE_CENSUS_ROLLUP_SQL = f"""
WITH cities AS ({CITY_DEMOGRAPHICS_SQL})
SELECT state_code, state,
       AVG(median_age) AS median_age,
       CAST(SUM(male_population) AS BIGINT) AS male_population,
       CAST(SUM(female_population) AS BIGINT) AS female_population,
       CAST(SUM(total_population) AS BIGINT) AS total_population,
       CAST(SUM(asian) AS BIGINT) AS asian,
       CAST(SUM(black_or_african_american) AS BIGINT) AS black_or_african_american,
       CAST(SUM(hispanic_or_latino) AS BIGINT) AS hispanic_or_latino,
       CAST(SUM(white) AS BIGINT) AS white,
       CAST(SUM(number_of_veterans) AS BIGINT) AS number_of_veterans,
       CAST(SUM(foreign_born) AS BIGINT) AS foreign_born,
       AVG(average_household_size) AS average_household_size
FROM cities GROUP BY state_code, state
"""
