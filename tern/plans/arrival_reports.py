"""Reports over the arrival fact and its staged records: volumes, code quality, stays, ports and states."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tern.functions import sas_date

from tern.operators.relational import match_flags, top_k, weighted_median, with_running_weight
from tern.plans.warehouse import (
    AIRPORT_DIMENSION_SQL,
    ARRIVAL_FACT_SQL,
    CITY_DEMOGRAPHICS_SQL,
    STATE_VISITOR_SUMMARY_SQL,
    arrival_code_rules,
    code_lookup,
    lookup,
)

CODED_COLUMNS = ["i94cit", "i94res", "i94port", "i94mode", "i94addr", "i94visa"]


def _volumes(df: DataFrame, keys: list) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("count").cast("bigint").alias("travellers"),
    )


def _labels(code_lists: DataFrame, list_name: str, alias: str) -> DataFrame:
    """One label per code of a numeric list, as column ``alias``, with the code as ``__<alias>``."""
    rows = lookup(code_lists, list_name).select(
        F.col("code").try_cast("int").alias(f"__{alias}"), F.col("label").alias(alias)
    ).where(F.col(f"__{alias}").isNotNull())
    return rows.groupBy(f"__{alias}").agg(F.min(alias).alias(alias))


def port_names(ports: DataFrame) -> DataFrame:
    """One name per port id (trailing blanks ignored): the smallest name when listed more than once."""
    return ports.groupBy(F.rtrim("id").alias("__port")).agg(F.min("name").alias("port_name"))


def arrivals_by_port_month(fact: DataFrame, ports: DataFrame) -> DataFrame:
    """Records and travellers per conformed port and arrival year and month, with the port's name.

    The fact is aggregated first (partial aggregation absorbs a hot port), and
    only the small result meets the port list; adaptive execution broadcasts
    whichever side its measured size allows.
    """
    volumes = _volumes(
        fact.select("i94port", F.year("arrdate").alias("arrival_year"),
                    F.month("arrdate").alias("arrival_month"), "count"),
        ["i94port", "arrival_year", "arrival_month"],
    )
    names = port_names(ports)
    joined = volumes.join(names, F.rtrim(volumes["i94port"]) == names["__port"], "left")
    return joined.select("i94port", "port_name", "arrival_year", "arrival_month", "records", "travellers")


def arrivals_by_residence_and_visa(fact: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Records and travellers per country of residence and visa category, with both labels."""
    volumes = _volumes(fact, ["i94res", "i94visa"])
    country, visa = _labels(code_lists, "country", "country_label"), _labels(code_lists, "visa", "visa_label")
    joined = volumes.join(country, volumes["i94res"] == country["__country_label"], "left").join(
        visa, volumes["i94visa"] == visa["__visa_label"], "left"
    )
    return joined.select("i94res", "country_label", "i94visa", "visa_label", "records", "travellers")


def monthly_arrivals_by_mode(fact: DataFrame) -> DataFrame:
    """Records and travellers per arrival year, month (of the arrival date) and travel mode."""
    return _volumes(
        fact.select(F.year("arrdate").alias("arrival_year"), F.month("arrdate").alias("arrival_month"),
                    "i94mode", "count"),
        ["arrival_year", "arrival_month", "i94mode"],
    )


def unknown_code_rates(arrivals: DataFrame, code_lists: DataFrame, ports: DataFrame) -> DataFrame:
    """Per coded column of the staged arrivals, rows that are NULL or unlisted and so take the default.

    One scan with six broadcast membership flags and one aggregation.
    """
    flagged = match_flags(arrivals.select(*CODED_COLUMNS), code_lookup(code_lists, ports), arrival_code_rules())
    parts = []
    for c in CODED_COLUMNS:
        nulls = F.count_if(F.col(c).isNull())
        unmatched = F.count_if(F.col(c).isNotNull() & ~F.col(f"{c}__listed"))
        parts.append(F.struct(
            F.lit(c).alias("code_column"),
            F.count(F.lit(1)).alias("total_rows"),
            nulls.cast("bigint").alias("null_rows"),
            unmatched.cast("bigint").alias("unmatched_rows"),
            (nulls + unmatched).cast("bigint").alias("defaulted_rows"),
        ))
    return flagged.agg(F.array(*parts).alias("__r")).select(F.inline("__r"))


def stay_length_by_visa(fact: DataFrame) -> DataFrame:
    """Stay in days (departure minus arrival) per visa category: counts, mean and exact median.

    Negative stays are counted and left out of the mean and median.  Every
    figure comes from one aggregation of a histogram of (visa, stay) counts, so the
    fact is read once and a large visa category never lands whole in one task.
    """
    stays = fact.select("i94visa", F.date_diff("depdate", "arrdate").alias("stay"))
    hist = stays.groupBy("i94visa", "stay").agg(F.count(F.lit(1)).alias("__n"))
    kept = F.col("stay") >= 0
    weighed = with_running_weight(hist, ["i94visa"], "stay", F.when(kept, F.col("__n")).otherwise(0))
    return weighed.groupBy("i94visa").agg(
        F.sum(F.when(F.col("stay").isNotNull(), F.col("__n")).otherwise(0)).cast("bigint").alias("with_departure"),
        F.sum(F.when(F.col("stay") < 0, F.col("__n")).otherwise(0)).cast("bigint").alias("negative_stays"),
        (F.sum(F.when(kept, F.col("stay") * F.col("__n"))) / F.sum(F.when(kept, F.col("__n")))).alias("mean_stay"),
        weighted_median("stay").alias("median_stay"),
    )


def top_airlines_by_travellers(arrivals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` airlines with the most travellers, ties by airline code."""
    totals = arrivals.where(F.col("airline").isNotNull()).groupBy("airline").agg(
        F.sum("count").alias("travellers")
    )
    return top_k(totals, [F.desc("travellers"), F.asc("airline")], k)


def state_airports_and_arrivals(code_lists: DataFrame, airports_dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Per state code of the state list: its US airports (all and large) and its arrival records."""
    states = lookup(code_lists, "state").select(F.col("code").alias("state_code")).distinct()
    airports = airports_dim.where(F.col("iso_country") == "US").groupBy(F.col("state_code").alias("__s")).agg(
        F.count(F.lit(1)).alias("airports"),
        F.count_if(F.col("type") == "large_airport").cast("bigint").alias("large_airports"),
    )
    arrivals = fact.groupBy(F.col("i94addr").alias("__a")).agg(
        F.count(F.lit(1)).alias("arrival_records"), F.sum("count").cast("bigint").alias("travellers")
    )
    joined = states.join(airports, states["state_code"] == airports["__s"], "left").join(
        arrivals, states["state_code"] == arrivals["__a"], "left"
    )
    return joined.select(
        "state_code",
        F.coalesce("airports", F.lit(0)).cast("bigint").alias("airports"),
        F.coalesce("large_airports", F.lit(0)).cast("bigint").alias("large_airports"),
        F.coalesce("arrival_records", F.lit(0)).cast("bigint").alias("arrival_records"),
        F.coalesce("travellers", F.lit(0)).cast("bigint").alias("travellers"),
    )


def _port_cities(ports: DataFrame) -> DataFrame:
    """The US city of each port (trailing blanks of its id ignored): the smallest when listed more than once."""
    return ports.where(F.col("us_city").isNotNull()).groupBy(F.rtrim("id").alias("__port")).agg(
        F.min("us_city").alias("us_city")
    )


def _city_climate(temperatures: DataFrame, **figures: Column) -> DataFrame:
    """``figures`` per US city and calendar month of the readings."""
    return temperatures.where(F.col("country") == "United States").groupBy(
        F.lower(F.trim("city")).alias("__city"), F.month("dt").alias("__month")
    ).agg(*[figure.alias(name) for name, figure in figures.items()])


def enrich_arrivals(
    fact: DataFrame, cities: DataFrame, airports_dim: DataFrame, ports: DataFrame, temperatures: DataFrame
) -> DataFrame:
    """Every arrival beside its port city's climate and its destination state's demographics and airports.

    Each side has one row per key, so no join drops or multiplies arrivals, and is
    aggregated first, so that Spark can broadcast it after checking its size.
    """
    climate = _city_climate(temperatures, port_mean_temperature=F.avg("average_temperature"))
    states = cities.groupBy(F.col("state_code").alias("__state")).agg(
        F.avg("median_age").alias("state_median_age"),
        F.sum("total_population").alias("state_population"),
        F.sum("foreign_born").alias("state_foreign_born"),
    )
    airports = airports_dim.where(F.col("iso_country") == "US").groupBy(F.col("state_code").alias("__a")).agg(
        F.count(F.lit(1)).alias("__airports")
    )
    in_city_month = (F.lower(F.trim("us_city")) == F.col("__city")) & (F.month("arrdate") == F.col("__month"))
    joined = (
        fact.join(_port_cities(ports), F.rtrim("i94port") == F.col("__port"), "left")
        .join(climate, in_city_month, "left")
        .join(states, F.col("i94addr") == F.col("__state"), "left")
        .join(airports, F.col("i94addr") == F.col("__a"), "left")
    )
    return joined.select(
        "cicid", "admnum", "arrdate", "i94cit", "i94port", "us_city", "port_mean_temperature", "i94addr",
        "state_median_age", "state_population", "state_foreign_born",
        F.coalesce("__airports", F.lit(0)).cast("bigint").alias("state_airports"), "i94visa", "i94bir", "gender", "count",
    )


def port_city_climate(fact: DataFrame, ports: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Per US port city and calendar month: arrival records beside the city's long-run mean temperature.

    Arrivals are counted per (port, month) and temperatures averaged per
    (city, month) before the two small results are joined through the port list.
    """
    cities = _port_cities(ports)
    volumes = fact.groupBy("i94port", F.month("arrdate").alias("month")).agg(
        F.count(F.lit(1)).alias("records")
    )
    climate = _city_climate(temperatures, mean_temperature=F.avg("average_temperature"))
    with_city = volumes.join(cities, F.rtrim(volumes["i94port"]) == F.col("__port"), "inner")
    joined = with_city.join(
        climate,
        (F.lower(F.trim(with_city["us_city"])) == climate["__city"]) & (with_city["month"] == climate["__month"]),
        "left",
    )
    return joined.select("i94port", "us_city", F.col("month").cast("int").alias("month"), "records",
                         "mean_temperature")


def port_temperature_anomaly(
    fact: DataFrame, ports: DataFrame, temperatures: DataFrame, updates: DataFrame, year: int = 2016
) -> DataFrame:
    """Per US port city and month of ``year``: arrival records, that month's temperature and its long-run mean.

    ``updates`` holds readings that came after ``temperatures`` was closed.
    The long-run mean takes the same calendar month of all earlier years.
    """
    cities = _port_cities(ports)
    volumes = fact.where(F.year("arrdate") == year).groupBy("i94port", F.month("arrdate").alias("month")).agg(
        F.count(F.lit(1)).alias("records")
    )
    reading, taken = F.col("average_temperature"), F.year("dt")
    climate = _city_climate(
        temperatures.unionByName(updates),
        temperature=F.avg(F.when(taken == year, reading)), long_run_mean=F.avg(F.when(taken < year, reading)),
    )
    with_city = volumes.join(cities, F.rtrim("i94port") == F.col("__port"))
    joined = with_city.join(
        climate, (F.lower(F.trim("us_city")) == F.col("__city")) & (F.col("month") == F.col("__month")), "left"
    )
    return joined.select("i94port", "us_city", "month", "records", "temperature", "long_run_mean",
                         (F.col("temperature") - F.col("long_run_mean")).alias("anomaly"))


#: Census figures of a state that may go with its visitor numbers, from the columns of the state visitor summary.
POPULATION_FACTORS = {
    "median_age": "census_median_age",
    "household_size": "census_average_household_size",
    "female_share": "census_female / census_total",
    "foreign_born_share": "census_foreign_born / census_total",
}


def arrival_pattern_drivers(anomalies: DataFrame, summary: DataFrame, year: int = 2016) -> DataFrame:
    """Correlation of visitor numbers with temperatures (by port and month) and with census figures (by state).

    ``anomalies`` comes from :func:`port_temperature_anomaly` and ``summary`` is the state visitor summary.
    A month counts by its share of the port's records, a state by its visitors
    per inhabitant.  ``correlation`` is NULL where one side never varies.
    """
    share = F.col("records") / F.sum("records").over(Window.partitionBy("i94port"))
    months = anomalies.withColumn("measure", share)
    states = summary.where((F.col("visit_year") == year) & (F.col("census_total") > 0)).withColumn(
        "measure", F.col("visit_total") / F.col("census_total"))

    def observed(rows: DataFrame, factors: dict[str, str]) -> DataFrame:
        pairs = [F.struct(F.lit(name).alias("factor"), F.expr(value).cast("double").alias("x"), F.col("measure").alias("y"))
                 for name, value in factors.items()]
        # A row without values for each factor reports those that nothing was observed for.
        none = F.array(*[F.struct(F.lit(name).alias("factor"), F.lit(None).cast("double").alias("x"), F.lit(None).cast("double").alias("y"))
                         for name in factors])
        return rows.select(F.inline(F.array(*pairs))).where("x IS NOT NULL AND y IS NOT NULL").unionByName(
            rows.sparkSession.range(1).select(F.inline(none)))

    pairs = observed(months, {"temperature": "temperature", "anomaly": "anomaly"}).unionByName(observed(states, POPULATION_FACTORS))
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.corr("x", "y")))
    return pairs.groupBy("factor").agg(F.count("x").alias("observations"), F.when(varies, bounded).alias("correlation"))


def overstays_by_country(fact: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Per country of citizenship and visa category: records that left after their admitted-until date or never left."""
    limited, late = F.col("dtaddto").isNotNull(), F.col("depdate") > F.col("dtaddto")
    stays = fact.groupBy("i94cit", "i94visa").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("dtaddto").alias("with_limit"),
        F.count_if(late).alias("left_late"),
        F.count_if(limited & F.col("depdate").isNull()).alias("no_departure"),
        F.avg(F.when(late, F.date_diff("depdate", "dtaddto"))).alias("mean_days_late"),
    )
    labelled = stays.join(_labels(code_lists, "country", "country_label"), F.col("i94cit") == F.col("__country_label"), "left")
    return labelled.select("i94cit", "country_label", "i94visa", "records", "with_limit", "left_late", "no_departure",
                           "mean_days_late")


def visitors_present_by_day(fact: DataFrame) -> DataFrame:
    """Records and visitors present in each destination state on each day from arrival to departure.

    Arrivals and departures are summed per (state, day) first.  Running sums
    over those few rows give who is present, so a long stay costs no more
    than a short one and a busy state no more than a quiet one.
    """
    stays = fact.where(F.col("depdate") >= F.col("arrdate"))

    def change(day: Column, sign: int) -> Column:
        return F.struct(day.alias("day"), F.lit(sign).alias("records"), (F.col("count") * sign).alias("visitors"),
                        F.when(F.col("count").isNotNull(), sign).alias("counted"))

    both = F.array(change(F.col("arrdate"), 1), change(F.date_add("depdate", 1), -1))
    parts = ["records", "visitors", "counted"]
    changes = stays.select("i94addr", F.inline(both)).groupBy("i94addr", "day").agg(*[F.sum(c).alias(c) for c in parts])
    by_day = Window.partitionBy("i94addr").orderBy("day")
    present = changes.select("i94addr", "day", F.lead("day").over(by_day).alias("__next"),
                             *[F.sum(c).over(by_day).alias(c) for c in parts]).where(F.col("records") > 0)
    return present.select(
        "i94addr", F.explode(F.sequence("day", F.date_sub("__next", 1))).alias("day"), "records",
        F.when(F.col("counted") > 0, F.col("visitors")).alias("visitors"),
    )


def late_arrival_records(arrivals: DataFrame) -> DataFrame:
    """Per monthly source file, the rows that arrived in an earlier month than the file covers.

    A file's month is the latest arrival month among its rows; rows with an
    earlier arrival month are late, and a monthly reload of that file touches
    their months too.  Rows are first counted per (file, arrival month), so
    the per-file step works on at most a few dozen rows per file.
    """
    month_start = F.trunc(sas_date("arrdate"), "month")
    per_month = arrivals.groupBy("source_file", month_start.alias("arrival_month")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("count").alias("travellers")
    )
    file_month = F.max("arrival_month").over(Window.partitionBy("source_file"))
    flagged = per_month.withColumn("file_month", file_month)
    late = F.col("arrival_month") < F.col("file_month")
    return flagged.groupBy("source_file", "file_month").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.sum(F.when(late, F.col("records")).otherwise(0)).cast("bigint").alias("late_records"),
        F.sum(F.when(late, F.col("travellers")).otherwise(0.0)).alias("late_travellers"),
        F.min("arrival_month").alias("earliest_arrival_month"),
    )


def visa_type_mix_by_state(fact: DataFrame) -> DataFrame:
    """Share of each visa type among the arrival records of every destination state and year."""
    counts = fact.groupBy("i94addr", "i94yr", "visatype").agg(F.count(F.lit(1)).alias("records"))
    total = F.sum("records").over(Window.partitionBy("i94addr", "i94yr"))
    return counts.withColumn("share", F.col("records") / total).select(
        F.col("i94addr").alias("state_code"), F.col("i94yr").alias("visit_year"), "visatype", "records", "share"
    )


def approx_visit_age_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate age quartiles per destination state and year.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/``accuracy`` of the group size), merged map-side, so it stays cheap at
    any scale.
    """
    q = F.percentile_approx(F.col("i94bir").cast("double"), [0.25, 0.5, 0.75], accuracy)
    grouped = fact.where(F.col("i94bir").isNotNull()).groupBy("i94addr", "i94yr").agg(q.alias("__q"))
    return grouped.select(
        F.col("i94addr").alias("state_code"), F.col("i94yr").alias("visit_year"),
        F.col("__q")[0].alias("p25"), F.col("__q")[1].alias("p50"), F.col("__q")[2].alias("p75"),
    )


def approx_distinct_admissions(arrivals: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct admission numbers per staged port value.

    A DataSketches HLL sketch per port (2^``lg_config_k`` slots) is built
    map-side and merged, so a port holding a tenth of all rows costs one small
    sketch per task; small ports are counted exactly.  Admission numbers are
    whole numbers and are sketched as bigints.
    """
    return arrivals.groupBy("i94port").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("admnum").cast("bigint"), lg_config_k))
        .alias("distinct_admissions")
    )


# Reference SQL (DuckDB) stating what each report returns, used by the tests.

ARRIVALS_BY_PORT_MONTH_SQL = f"""
WITH fact AS ({ARRIVAL_FACT_SQL}),
names AS (SELECT rtrim(id) AS port, MIN(name) AS port_name FROM ports GROUP BY rtrim(id)),
v AS (SELECT i94port, CAST(year(arrdate) AS INTEGER) AS arrival_year, CAST(month(arrdate) AS INTEGER) AS arrival_month,
             COUNT(*) AS records, CAST(SUM(count) AS BIGINT) AS travellers
      FROM fact GROUP BY 1, 2, 3)
SELECT v.i94port, n.port_name, v.arrival_year, v.arrival_month, v.records, v.travellers
FROM v LEFT JOIN names n ON rtrim(v.i94port) = n.port
"""

ARRIVALS_BY_RESIDENCE_AND_VISA_SQL = f"""
WITH fact AS ({ARRIVAL_FACT_SQL}),
country AS (SELECT TRY_CAST(code AS INTEGER) AS code, MIN(label) AS label FROM code_lists
            WHERE list_name = 'country' AND TRY_CAST(code AS INTEGER) IS NOT NULL GROUP BY 1),
visa AS (SELECT TRY_CAST(code AS INTEGER) AS code, MIN(label) AS label FROM code_lists
         WHERE list_name = 'visa' AND TRY_CAST(code AS INTEGER) IS NOT NULL GROUP BY 1),
v AS (SELECT i94res, i94visa, COUNT(*) AS records, CAST(SUM(count) AS BIGINT) AS travellers
      FROM fact GROUP BY 1, 2)
SELECT v.i94res, c.label AS country_label, v.i94visa, s.label AS visa_label, v.records, v.travellers
FROM v LEFT JOIN country c ON v.i94res = c.code LEFT JOIN visa s ON v.i94visa = s.code
"""

MONTHLY_ARRIVALS_BY_MODE_SQL = f"""
WITH fact AS ({ARRIVAL_FACT_SQL})
SELECT CAST(year(arrdate) AS INTEGER) AS arrival_year, CAST(month(arrdate) AS INTEGER) AS arrival_month, i94mode,
       COUNT(*) AS records, CAST(SUM(count) AS BIGINT) AS travellers
FROM fact GROUP BY 1, 2, 3
"""

UNKNOWN_CODE_RATES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{column}' AS code_column, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE {column} IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE {column} IS NOT NULL AND NOT ({listed})) AS unmatched_rows,
       COUNT(*) FILTER (WHERE {column} IS NULL OR NOT ({listed})) AS defaulted_rows
FROM arrivals"""
    for column, listed in [
        ("i94cit", "i94cit IN (SELECT TRY_CAST(code AS DOUBLE) FROM code_lists WHERE list_name = 'country')"),
        ("i94res", "i94res IN (SELECT TRY_CAST(code AS DOUBLE) FROM code_lists WHERE list_name = 'country')"),
        ("i94port", "rtrim(i94port) IN (SELECT rtrim(id) FROM ports)"),
        ("i94mode", "i94mode IN (SELECT TRY_CAST(code AS DOUBLE) FROM code_lists WHERE list_name = 'mode')"),
        ("i94addr", "i94addr IN (SELECT code FROM code_lists WHERE list_name = 'state')"),
        ("i94visa", "i94visa IN (SELECT TRY_CAST(code AS DOUBLE) FROM code_lists WHERE list_name = 'visa')"),
    ]
)

STAY_LENGTH_BY_VISA_SQL = f"""
WITH fact AS ({ARRIVAL_FACT_SQL}),
s AS (SELECT i94visa, depdate - arrdate AS stay FROM fact)
SELECT i94visa, COUNT(stay) AS with_departure,
       COUNT(*) FILTER (WHERE stay < 0) AS negative_stays,
       AVG(stay) FILTER (WHERE stay >= 0) AS mean_stay,
       median(CAST(stay AS DOUBLE)) FILTER (WHERE stay >= 0) AS median_stay
FROM s GROUP BY i94visa
"""

TOP_AIRLINES_BY_TRAVELLERS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY travellers DESC, airline) AS INTEGER) AS rank, airline, travellers
FROM (SELECT airline, SUM(count) AS travellers FROM arrivals WHERE airline IS NOT NULL GROUP BY airline)
ORDER BY rank LIMIT 10
"""

STATE_AIRPORTS_AND_ARRIVALS_SQL = f"""
WITH fact AS ({ARRIVAL_FACT_SQL}),
dim AS ({AIRPORT_DIMENSION_SQL}),
states AS (SELECT DISTINCT code AS state_code FROM code_lists WHERE list_name = 'state'),
a AS (SELECT state_code, COUNT(*) AS airports, COUNT(*) FILTER (WHERE type = 'large_airport') AS large_airports
      FROM dim WHERE iso_country = 'US' GROUP BY state_code),
f AS (SELECT i94addr, COUNT(*) AS arrival_records, SUM(count) AS travellers FROM fact GROUP BY i94addr)
SELECT s.state_code,
       CAST(coalesce(a.airports, 0) AS BIGINT) AS airports,
       CAST(coalesce(a.large_airports, 0) AS BIGINT) AS large_airports,
       CAST(coalesce(f.arrival_records, 0) AS BIGINT) AS arrival_records,
       CAST(coalesce(f.travellers, 0) AS BIGINT) AS travellers
FROM states s LEFT JOIN a ON s.state_code = a.state_code LEFT JOIN f ON s.state_code = f.i94addr
"""

PORT_CITY_CLIMATE_SQL = f"""
WITH fact AS ({ARRIVAL_FACT_SQL}),
cities AS (SELECT rtrim(id) AS port, MIN(us_city) AS us_city FROM ports WHERE us_city IS NOT NULL GROUP BY 1),
v AS (SELECT i94port, CAST(month(arrdate) AS INTEGER) AS month, COUNT(*) AS records FROM fact GROUP BY 1, 2),
climate AS (SELECT lower(trim(city)) AS city, CAST(month(dt) AS INTEGER) AS month,
                   AVG(average_temperature) AS mean_temperature
            FROM temperatures WHERE country = 'United States' GROUP BY 1, 2)
SELECT v.i94port, c.us_city, v.month, v.records, t.mean_temperature
FROM v JOIN cities c ON rtrim(v.i94port) = c.port
LEFT JOIN climate t ON lower(trim(c.us_city)) = t.city AND v.month = t.month
"""

LATE_ARRIVAL_RECORDS_SQL = """
WITH m AS (
    SELECT source_file, date_trunc('month', DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER)) AS arrival_month,
           COUNT(*) AS records, SUM(count) AS travellers
    FROM arrivals GROUP BY 1, 2),
f AS (SELECT *, MAX(arrival_month) OVER (PARTITION BY source_file) AS file_month FROM m)
SELECT source_file, CAST(file_month AS DATE) AS file_month, CAST(SUM(records) AS BIGINT) AS records,
       CAST(SUM(CASE WHEN arrival_month < file_month THEN records ELSE 0 END) AS BIGINT) AS late_records,
       SUM(CASE WHEN arrival_month < file_month THEN travellers ELSE 0 END) AS late_travellers,
       CAST(MIN(arrival_month) AS DATE) AS earliest_arrival_month
FROM f GROUP BY source_file, file_month
"""

VISA_TYPE_MIX_BY_STATE_SQL = f"""
WITH fact AS ({ARRIVAL_FACT_SQL}),
c AS (SELECT i94addr, i94yr, visatype, COUNT(*) AS records FROM fact GROUP BY 1, 2, 3)
SELECT i94addr AS state_code, i94yr AS visit_year, visatype, records,
       records / SUM(records) OVER (PARTITION BY i94addr, i94yr) AS share
FROM c
"""

PORT_TEMPERATURE_ANOMALY_SQL = f"""
WITH v AS (SELECT i94port, CAST(month(arrdate) AS INTEGER) AS month, COUNT(*) AS records
           FROM ({ARRIVAL_FACT_SQL}) WHERE year(arrdate) = 2016 GROUP BY ALL),
cities AS (SELECT rtrim(id) AS port, MIN(us_city) AS us_city FROM ports WHERE us_city IS NOT NULL GROUP BY ALL),
readings AS (SELECT lower(trim(city)) AS city, dt, average_temperature AS t
             FROM (SELECT * FROM temperatures UNION ALL SELECT * FROM temperature_updates)
             WHERE country = 'United States'),
climate AS (SELECT city, month(dt) AS month, AVG(t) FILTER (WHERE year(dt) = 2016) AS temperature,
                   AVG(t) FILTER (WHERE year(dt) < 2016) AS long_run_mean FROM readings GROUP BY ALL)
SELECT v.i94port, c.us_city, v.month, v.records, r.temperature, r.long_run_mean, r.temperature - r.long_run_mean AS anomaly
FROM v JOIN cities c ON rtrim(v.i94port) = c.port
LEFT JOIN climate r ON lower(trim(c.us_city)) = r.city AND v.month = r.month
"""

ARRIVAL_PATTERN_DRIVERS_SQL = f"""
WITH a AS (SELECT *, records / SUM(records) OVER (PARTITION BY i94port) AS share FROM ({PORT_TEMPERATURE_ANOMALY_SQL})),
s AS (SELECT *, visit_total / census_total AS rate FROM ({STATE_VISITOR_SUMMARY_SQL}) WHERE visit_year = 2016 AND census_total > 0),
f AS (SELECT UNNEST(['temperature', 'anomaly', 'median_age', 'household_size', 'female_share', 'foreign_born_share']) AS factor),
o AS (SELECT 'temperature' AS factor, CAST(temperature AS DOUBLE) AS x, share AS y FROM a
      UNION ALL SELECT 'anomaly', anomaly, share FROM a
      UNION ALL SELECT 'median_age', census_median_age, rate FROM s
      UNION ALL SELECT 'household_size', census_average_household_size, rate FROM s
      UNION ALL SELECT 'female_share', census_female / census_total, rate FROM s
      UNION ALL SELECT 'foreign_born_share', census_foreign_born / census_total, rate FROM s)
SELECT factor, COUNT(x) AS observations, CASE WHEN MIN(x) < MAX(x) AND MIN(y) < MAX(y) THEN CORR(y, x) END AS correlation
FROM f LEFT JOIN (SELECT * FROM o WHERE x IS NOT NULL AND y IS NOT NULL) USING (factor) GROUP BY factor
"""

OVERSTAYS_BY_COUNTRY_SQL = f"""
WITH labels AS (SELECT TRY_CAST(code AS INTEGER) AS code, MIN(label) AS country_label
                FROM code_lists WHERE list_name = 'country' GROUP BY ALL)
SELECT i94cit, country_label, i94visa, COUNT(*) AS records, COUNT(dtaddto) AS with_limit,
       COUNT(*) FILTER (WHERE depdate > dtaddto) AS left_late,
       COUNT(*) FILTER (WHERE dtaddto IS NOT NULL AND depdate IS NULL) AS no_departure,
       AVG(depdate - dtaddto) FILTER (WHERE depdate > dtaddto) AS mean_days_late
FROM ({ARRIVAL_FACT_SQL}) LEFT JOIN labels ON i94cit = labels.code GROUP BY ALL
"""

VISITORS_PRESENT_BY_DAY_SQL = f"""
SELECT i94addr, CAST(day AS DATE) AS day, COUNT(*) AS records, CAST(SUM(count) AS BIGINT) AS visitors
FROM (SELECT i94addr, count, UNNEST(generate_series(arrdate, depdate, INTERVAL 1 DAY)) AS day
      FROM ({ARRIVAL_FACT_SQL}) WHERE depdate >= arrdate)
GROUP BY ALL
"""

ENRICHED_ARRIVALS_SQL = f"""
WITH port_cities AS (SELECT rtrim(id) AS port, MIN(us_city) AS us_city FROM ports WHERE us_city IS NOT NULL GROUP BY ALL),
climate AS (SELECT lower(trim(city)) AS city, month(dt) AS month, AVG(average_temperature) AS port_mean_temperature
            FROM temperatures WHERE country = 'United States' GROUP BY ALL),
states AS (SELECT state_code, AVG(median_age) AS state_median_age, CAST(SUM(total_population) AS BIGINT) AS state_population,
                  CAST(SUM(foreign_born) AS BIGINT) AS state_foreign_born FROM ({CITY_DEMOGRAPHICS_SQL}) GROUP BY ALL),
airports_of AS (SELECT state_code, COUNT(*) AS n FROM ({AIRPORT_DIMENSION_SQL}) WHERE iso_country = 'US' GROUP BY ALL)
SELECT cicid, admnum, arrdate, i94cit, i94port, us_city, port_mean_temperature, i94addr, state_median_age,
       state_population, state_foreign_born, COALESCE(n, 0) AS state_airports, i94visa, i94bir, gender, count
FROM ({ARRIVAL_FACT_SQL}) f LEFT JOIN port_cities p ON rtrim(f.i94port) = p.port
LEFT JOIN climate c ON lower(trim(p.us_city)) = c.city AND month(f.arrdate) = c.month
LEFT JOIN states s ON f.i94addr = s.state_code LEFT JOIN airports_of a ON f.i94addr = a.state_code
"""
