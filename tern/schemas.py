"""Declared schemas of the staged inputs and the built warehouse tables.

Each built table also carries its column contract: which columns are required
(must not be NULL) and the maximum length in characters of text columns.
Parquet accepts NULLs in any column, so the contract is checked by
``tern.operators.quality.contract_violations`` rather than enforced on write.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


# Staged arrival records: 28 declared columns, as the monthly source files carry them.
ARRIVAL_COLUMNS = [
    "cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", "arrdate", "i94mode", "i94addr",
    "depdate", "i94bir", "i94visa", "count", "dtadfile", "visapost", "occup", "entdepa", "entdepd",
    "entdepu", "matflag", "biryear", "dtaddto", "gender", "insnum", "airline", "admnum", "fltno",
    "visatype",
]
_ARRIVAL_TEXT = {
    "i94port", "i94addr", "dtadfile", "visapost", "occup", "entdepa", "entdepd", "entdepu",
    "matflag", "dtaddto", "gender", "insnum", "airline", "fltno", "visatype",
}
STAGED_ARRIVALS = T.StructType(
    [T.StructField(c, T.StringType() if c in _ARRIVAL_TEXT else T.DoubleType()) for c in ARRIVAL_COLUMNS]
)
# Columns that only the June 2016 source file carries; staging drops them.
JUNE_EXTRA_COLUMNS = ["validres", "delete_days", "delete_mexl", "delete_dup", "delete_visa", "delete_recdup"]
SOURCE_FILE = "source_file"
STAGED_ARRIVALS_WITH_SOURCE = T.StructType(STAGED_ARRIVALS.fields + [T.StructField(SOURCE_FILE, T.StringType())])

STAGED_AIRPORTS = T.StructType([
    T.StructField("ident", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("elevation_ft", T.ShortType()),
    T.StructField("continent", T.StringType()),
    T.StructField("iso_country", T.StringType()),
    T.StructField("iso_region", T.StringType()),
    T.StructField("municipality", T.StringType()),
    T.StructField("gps_code", T.StringType()),
    T.StructField("iata_code", T.StringType()),
    T.StructField("local_code", T.StringType()),
    T.StructField("coordinates", T.StringType()),
])

STAGED_CITIES = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("median_age", T.FloatType()),
    T.StructField("male_population", T.IntegerType()),
    T.StructField("female_population", T.IntegerType()),
    T.StructField("total_population", T.IntegerType()),
    T.StructField("number_of_veterans", T.IntegerType()),
    T.StructField("foreign_born", T.IntegerType()),
    T.StructField("average_household_size", T.FloatType()),
    T.StructField("state_code", T.StringType()),
    T.StructField("race", T.StringType()),
    T.StructField("count", T.IntegerType()),
])

STAGED_TEMPERATURES = T.StructType([
    T.StructField("dt", T.DateType()),
    T.StructField("average_temperature", T.DoubleType()),
    T.StructField("average_temperature_uncertainty", T.DoubleType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
])

CODE_LIST = T.StructType([T.StructField("code", T.StringType()), T.StructField("label", T.StringType())])
CODE_LISTS = T.StructType([T.StructField("list_name", T.StringType())] + CODE_LIST.fields)
PORTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("us_city", T.StringType()),
    T.StructField("us_state_code", T.StringType()),
    T.StructField("source", T.StringType()),
])

LISTEN_LOG = T.StructType([
    T.StructField("artist", T.StringType()),
    T.StructField("auth", T.StringType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("itemInSession", T.LongType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("level", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("sessionId", T.LongType()),
    T.StructField("song", T.StringType()),
    T.StructField("status", T.LongType()),
    T.StructField("ts", T.LongType()),
    T.StructField("userId", T.StringType()),
])

PAYMENTS = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("staff_id", T.LongType()),
    T.StructField("rental_id", T.LongType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("payment_date", T.StringType()),
])

POST_DATA = T.StructType([
    T.StructField("author", T.StringType()),
    T.StructField("created_utc", T.LongType()),
    T.StructField("forum", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("num_comments", T.LongType()),
    T.StructField("score", T.LongType()),
    T.StructField("title", T.StringType()),
])
POSTS = T.StructType([T.StructField("data", POST_DATA), T.StructField("kind", T.StringType())])


@dataclass(frozen=True)
class TableContract:
    """Declared shape of a built table: schema, required columns and text limits."""

    name: str
    schema: T.StructType
    required: tuple[str, ...]
    max_length: dict[str, int] = field(default_factory=dict)
    key: tuple[str, ...] = ()


AIRPORT_DIMENSION = TableContract(
    name="airport_codes",
    schema=T.StructType([
        T.StructField("ident", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("elevation_ft", T.ShortType()),
        T.StructField("continent", T.StringType()),
        T.StructField("iso_country", T.StringType()),
        T.StructField("iso_region", T.StringType()),
        T.StructField("state_code", T.StringType()),
        T.StructField("municipality", T.StringType()),
        T.StructField("gps_code", T.StringType()),
        T.StructField("iata_code", T.StringType()),
        T.StructField("local_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]),
    required=("ident", "type", "name", "continent", "iso_country", "iso_region", "state_code",
              "municipality", "latitude", "longitude"),
    # Maximum text lengths declared for the airport dimension.
    max_length={"ident": 7, "type": 14, "name": 128, "continent": 2, "iso_country": 2,
                "iso_region": 7, "state_code": 4, "municipality": 60, "gps_code": 4,
                "iata_code": 3, "local_code": 7},
    key=("ident",),
)

_FACT_TYPES = {
    "cicid": T.IntegerType(), "i94yr": T.ShortType(), "i94mon": T.ShortType(), "i94cit": T.ShortType(),
    "i94res": T.ShortType(), "arrdate": T.DateType(), "i94mode": T.ShortType(), "depdate": T.DateType(),
    "i94bir": T.ShortType(), "i94visa": T.ShortType(), "count": T.ShortType(), "dtadfile": T.DateType(),
    "biryear": T.ShortType(), "dtaddto": T.DateType(), "admnum": T.LongType(),
}
ARRIVAL_FACT = TableContract(
    name="i94_immigration",
    schema=T.StructType([T.StructField(c, _FACT_TYPES.get(c, T.StringType())) for c in ARRIVAL_COLUMNS]),
    required=("cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", "arrdate", "i94mode",
              "i94addr", "i94visa", "count", "admnum", "visatype"),
    # Maximum text lengths declared for the arrival fact.
    max_length={"i94port": 3, "i94addr": 2, "visapost": 3, "occup": 3, "entdepa": 1, "entdepd": 1,
                "entdepu": 1, "matflag": 1, "gender": 1, "insnum": 6, "airline": 3, "fltno": 5,
                "visatype": 3},
)

CITY_DEMOGRAPHICS = TableContract(
    name="us_city_demographics",
    schema=T.StructType([
        T.StructField("state_code", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("median_age", T.FloatType()),
        T.StructField("male_population", T.IntegerType()),
        T.StructField("female_population", T.IntegerType()),
        T.StructField("total_population", T.IntegerType()),
        T.StructField("american_indian_and_alaska_native", T.IntegerType()),
        T.StructField("asian", T.IntegerType()),
        T.StructField("black_or_african_american", T.IntegerType()),
        T.StructField("hispanic_or_latino", T.IntegerType()),
        T.StructField("white", T.IntegerType()),
        T.StructField("number_of_veterans", T.IntegerType()),
        T.StructField("foreign_born", T.IntegerType()),
        T.StructField("average_household_size", T.FloatType()),
    ]),
    required=("state_code", "city", "state", "median_age", "total_population"),
    max_length={"state_code": 2, "city": 47, "state": 20},
    key=("state_code", "city"),
)

TEMPERATURE_SERIES = TableContract(
    name="world_temperatures",
    schema=T.StructType([
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("dt", T.DateType()),
        T.StructField("avg_temp", T.DoubleType()),
        T.StructField("avg_temp_uncert", T.DoubleType()),
    ]),
    required=("country", "city", "latitude", "longitude", "dt"),
    max_length={"country": 34, "city": 25},
    key=("country", "city", "latitude", "longitude", "dt"),
)

STATE_VISITOR_SUMMARY = TableContract(
    name="us_state_visitor_demographics",
    schema=T.StructType([
        T.StructField("state_code", T.StringType()),
        T.StructField("visit_year", T.ShortType()),
        T.StructField("visit_median_age", T.FloatType()),
        T.StructField("visit_male", T.IntegerType()),
        T.StructField("visit_female", T.IntegerType()),
        T.StructField("visit_total", T.IntegerType()),
        T.StructField("census_median_age", T.FloatType()),
        T.StructField("census_male", T.IntegerType()),
        T.StructField("census_female", T.IntegerType()),
        T.StructField("census_total", T.IntegerType()),
        T.StructField("census_foreign_born", T.IntegerType()),
        T.StructField("census_average_household_size", T.FloatType()),
    ]),
    required=("state_code", "visit_year", "visit_median_age", "visit_male", "visit_female",
              "visit_total", "census_median_age", "census_male", "census_female", "census_total"),
    max_length={"state_code": 2},
    key=("state_code", "visit_year"),
)
