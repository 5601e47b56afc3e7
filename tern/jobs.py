"""Runnable jobs: one function per job, each taking ``(spark, data_dir)`` and returning a DataFrame.

``data_dir`` is the folder holding the source tables as ``<name>.parquet``.
Jobs that publish a table write it under a fresh folder of the session's
shared checkpoint root (``spark.checkpoint.dir``) and return the table read
back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tern import schemas
from tern.operators import quality
from tern.plans import (
    arrival_reports,
    churn,
    cities,
    clickstream,
    climate,
    posts,
    quality_reports,
    quarantine,
    refresh,
    revenue,
    staging,
    views,
    warehouse,
    weblogs,
)
from tern.session import new_work_dir
from tern.sources import read_clustered, read_csv_typed, read_table, write_clustered, write_csv_new
from tern.sources.sinks import write_parquet


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _written(spark: SparkSession, df: DataFrame, purpose: str, schema=None) -> DataFrame:
    path = new_work_dir(spark, purpose)
    write_parquet(df, path)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


# Warehouse builds -------------------------------------------------------------------------------

def airport_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.build_airport_dimension(_t(spark, data_dir, "airports"))


def arrival_fact(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The arrival fact, or only some of its columns."""
    return warehouse.build_arrival_fact(
        _t(spark, data_dir, "arrivals"), _t(spark, data_dir, "code_lists"), _t(spark, data_dir, "ports"),
        columns=columns or schemas.ARRIVAL_COLUMNS,
    )


def city_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.build_city_demographics(_t(spark, data_dir, "city_census"))


def temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.build_temperature_series(_t(spark, data_dir, "temperatures"))


def build_airport_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the airport dimension, then read it back."""
    return _written(spark, airport_dimension(spark, data_dir), "airport_codes",
                    schemas.AIRPORT_DIMENSION.schema)


def build_arrival_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the arrival fact, then read it back."""
    return _written(spark, arrival_fact(spark, data_dir), "i94_immigration", schemas.ARRIVAL_FACT.schema)


def build_city_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the city demographics table, then read it back."""
    return _written(spark, city_demographics(spark, data_dir), "us_city_demographics",
                    schemas.CITY_DEMOGRAPHICS.schema)


def build_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the temperature series, then read it back."""
    return _written(spark, temperature_series(spark, data_dir), "world_temperatures",
                    schemas.TEMPERATURE_SERIES.schema)


def state_visitor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the state visitor summary mart from the fact and city tables, then read it back."""
    return _written(spark, state_visitor_summary_plan(spark, data_dir), "us_state_visitor_demographics", schemas.STATE_VISITOR_SUMMARY.schema)


def state_visitor_summary_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state visitor summary as a lazy plan, without writing it."""
    fact = arrival_fact(spark, data_dir, "i94addr", "i94yr", "i94bir", "gender", "count")
    return warehouse.state_visitor_summary(fact, city_demographics(spark, data_dir))


def state_census_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.state_census_rollup(city_demographics(spark, data_dir))


# Quality checks ---------------------------------------------------------------------------------

def airport_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_reports.airport_contract_violations(airport_dimension(spark, data_dir))


def arrival_fact_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_reports.arrival_fact_contract_violations(arrival_fact(spark, data_dir))


def warehouse_contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared rule of the five built tables with its violations."""
    return quality_reports.warehouse_contract_report({
        "airport": airport_dimension(spark, data_dir),
        "arrival_fact": arrival_fact(spark, data_dir),
        "city": city_demographics(spark, data_dir),
        "temperature": temperature_series(spark, data_dir),
        "summary": state_visitor_summary_plan(spark, data_dir),
    })


def duplicate_airport_idents(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_reports.duplicate_airport_idents(airport_dimension(spark, data_dir))


def duplicate_city_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_reports.duplicate_city_keys(city_demographics(spark, data_dir))


def duplicate_temperature_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_reports.duplicate_temperature_keys(temperature_series(spark, data_dir))


def lookup_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_reports.lookup_duplicate_ids(_t(spark, data_dir, "code_lists"), _t(spark, data_dir, "ports"))


# Arrival reports --------------------------------------------------------------------------------

def arrivals_by_port_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_reports.arrivals_by_port_month(
        arrival_fact(spark, data_dir, "i94port", "arrdate", "count"), _t(spark, data_dir, "ports")
    )


def arrivals_by_residence_and_visa(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_reports.arrivals_by_residence_and_visa(
        arrival_fact(spark, data_dir, "i94res", "i94visa", "count"), _t(spark, data_dir, "code_lists")
    )


def monthly_arrivals_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_reports.monthly_arrivals_by_mode(arrival_fact(spark, data_dir, "arrdate", "i94mode", "count"))


def unknown_code_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_reports.unknown_code_rates(
        _t(spark, data_dir, "arrivals"), _t(spark, data_dir, "code_lists"), _t(spark, data_dir, "ports")
    )


def stay_length_by_visa(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_reports.stay_length_by_visa(arrival_fact(spark, data_dir, "i94visa", "arrdate", "depdate"))


def top_airlines_by_travellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_reports.top_airlines_by_travellers(_t(spark, data_dir, "arrivals"))


def state_airports_and_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_reports.state_airports_and_arrivals(
        _t(spark, data_dir, "code_lists"), airport_dimension(spark, data_dir),
        arrival_fact(spark, data_dir, "i94addr", "count"),
    )


def port_city_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_reports.port_city_climate(
        arrival_fact(spark, data_dir, "i94port", "arrdate"), _t(spark, data_dir, "ports"), _t(spark, data_dir, "temperatures")
    )


def enrich_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every arrival beside its port city's climate and its state's figures, then read the table back."""
    columns = ("cicid", "admnum", "arrdate", "i94cit", "i94port", "i94addr", "i94visa", "i94bir", "gender", "count")
    enriched = arrival_reports.enrich_arrivals(
        arrival_fact(spark, data_dir, *columns), city_demographics(spark, data_dir), airport_dimension(spark, data_dir),
        _t(spark, data_dir, "ports"), _t(spark, data_dir, "temperatures"),
    )
    return _written(spark, enriched, "enriched-arrivals")


def port_temperature_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_reports.port_temperature_anomaly(
        arrival_fact(spark, data_dir, "i94port", "arrdate"), _t(spark, data_dir, "ports"),
        _t(spark, data_dir, "temperatures"), _t(spark, data_dir, "temperature_updates"),
    )


def arrival_pattern_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether visitor numbers go with temperatures or with the population's figures."""
    return arrival_reports.arrival_pattern_drivers(port_temperature_anomaly(spark, data_dir), state_visitor_summary_plan(spark, data_dir))


def overstays_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_reports.overstays_by_country(
        arrival_fact(spark, data_dir, "i94cit", "i94visa", "depdate", "dtaddto"), _t(spark, data_dir, "code_lists")
    )


def visitors_present_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_reports.visitors_present_by_day(arrival_fact(spark, data_dir, "i94addr", "arrdate", "depdate", "count"))


def late_arrival_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_reports.late_arrival_records(_t(spark, data_dir, "arrivals"))


def visa_type_mix_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_reports.visa_type_mix_by_state(arrival_fact(spark, data_dir, "i94addr", "i94yr", "visatype"))


def approx_visit_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_reports.approx_visit_age_quantiles(arrival_fact(spark, data_dir, "i94addr", "i94yr", "i94bir"))


def approx_distinct_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_reports.approx_distinct_admissions(_t(spark, data_dir, "arrivals"))


# Temperatures -----------------------------------------------------------------------------------

def country_yearly_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.country_yearly_temperature(_t(spark, data_dir, "temperatures"))


def temperature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.temperature_coverage(_t(spark, data_dir, "temperatures"))


def warmest_city_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.warmest_city_months(temperature_series(spark, data_dir))


# Event log --------------------------------------------------------------------------------------

def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "listen_log")


def plays_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return clickstream.plays_per_hour(_log(spark, data_dir))


def label_downgrade_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    return clickstream.label_downgrade_phases(_log(spark, data_dir))


def mean_songs_between_home_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return clickstream.mean_songs_between_home_visits(_log(spark, data_dir))


def mean_songs_between_home_visits_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clickstream.mean_songs_between_home_visits(_log(spark, data_dir), advance_by_row=True)


def pages_never_visited_by_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    return clickstream.pages_never_visited_by_guests(_log(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return clickstream.page_transitions(_log(spark, data_dir))


def count_female_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    return clickstream.count_female_listeners(_log(spark, data_dir))


def top_artist_by_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return clickstream.top_artist_by_plays(_log(spark, data_dir))


def artists_at_max_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return clickstream.artists_at_max_plays(_log(spark, data_dir))


def listen_page_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return clickstream.listen_page_catalog(_log(spark, data_dir))


def listen_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return clickstream.listen_log_profile(_log(spark, data_dir))


def song_title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return clickstream.song_title_variants(_log(spark, data_dir))


def approx_daily_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    return clickstream.approx_daily_listeners(_log(spark, data_dir))


def song_length_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median length of the songs that paying and other listeners play, by gender."""
    return clickstream.song_length_medians(_log(spark, data_dir), new_work_dir(spark, "song-lengths"))


def downgrade_risk(spark: SparkSession, data_dir: str, learn_from: str = "2018-10-01", current: str = "2018-11-01") -> DataFrame:
    """How likely each current listener is to downgrade, by a model of the month before."""
    return churn.downgrade_risk(_log(spark, data_dir), learn_from, current, new_work_dir(spark, "downgrade-risk"))


# Access log -------------------------------------------------------------------------------------

def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return weblogs.parse_access_log(_t(spark, data_dir, "access_lines"))


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parsed(spark, data_dir)


def access_top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return weblogs.access_top_hosts(_parsed(spark, data_dir))


def access_top_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return weblogs.access_top_endpoints(_parsed(spark, data_dir))


def access_largest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return weblogs.access_largest_responses(_parsed(spark, data_dir))


def access_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return weblogs.access_status_counts(_parsed(spark, data_dir))


def access_requests_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return weblogs.access_requests_per_hour(_parsed(spark, data_dir))


def access_not_found_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return weblogs.access_not_found_endpoints(_parsed(spark, data_dir))


def access_daily_unique_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return weblogs.access_daily_unique_hosts(_parsed(spark, data_dir))


def approx_daily_unique_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return weblogs.approx_daily_unique_hosts(_parsed(spark, data_dir))


def busiest_host_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten pairs of host and page with the most requests."""
    return weblogs.busiest_host_pages(_parsed(spark, data_dir))


def web_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of each host, with where they begin and end."""
    return weblogs.web_visits(_parsed(spark, data_dir))


# Posts ------------------------------------------------------------------------------------------

def title_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.title_word_count(_t(spark, data_dir, "posts"))


def annotate_title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.annotate_tokens(_t(spark, data_dir, "posts"))


def proper_noun_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.proper_noun_count(posts.annotate_tokens(_t(spark, data_dir, "posts")))


# Payments ---------------------------------------------------------------------------------------

def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monthly_revenue(_t(spark, data_dir, "payments"))


def revenue_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_by_year_month(_t(spark, data_dir, "payments"))


def top_customers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.top_customers_by_revenue(_t(spark, data_dir, "payments"))


def payments_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the de-duplicated payments table and read it back."""
    return _written(spark, revenue.payments_dedup(_t(spark, data_dir, "payments")), "payments_clean",
                    schemas.PAYMENTS)


def payments_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """All payments in time order with the running totals of their customer and of the business."""
    return revenue.payments_ledger(_t(spark, data_dir, "payments"), new_work_dir(spark, "ledger"))


# Staging, publishing and exports ----------------------------------------------------------------

_RAW_TABLES = ("arrivals", "airports", "city_census", "temperatures", "code_lists", "ports")


def stage_arrival_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each monthly arrival file into its own Parquet folder, then read all staged folders back."""
    return staging.stage_arrival_batches(spark, _t(spark, data_dir, "arrivals"), new_work_dir(spark, "staged"))


def quarantine_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the arrivals into a clean and a quarantine table; returns what was quarantined and why."""
    faulty = quarantine.quarantine_arrivals(_t(spark, data_dir, "arrivals"), new_work_dir(spark, "quarantine"))
    return faulty.select("source_file", "cicid", "admnum", "arrdate", "depdate", "i94bir", "dtaddto", "reasons")


def load_staging_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the nine staging tables and report their count checks (fails after reporting if one differs)."""
    tables = {name: _t(spark, data_dir, name) for name in _RAW_TABLES}
    return staging.load_staging_tables(spark, staging.staging_sources(tables), new_work_dir(spark, "staging"))


def full_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild, check and publish the whole warehouse; returns the report of the final checks."""
    tables = {name: _t(spark, data_dir, name) for name in _RAW_TABLES}
    return refresh.full_warehouse_refresh(spark, tables, new_work_dir(spark, "warehouse")).report


def analyst_sql_report(spark: SparkSession, data_dir: str, sql: str = views.ADMISSIONS_REPORT) -> DataFrame:
    """The result of an analyst's SQL over the raw and the published tables, while the warehouse is refreshed around it."""
    tables, root = {name: _t(spark, data_dir, name) for name in _RAW_TABLES}, new_work_dir(spark, "warehouse")
    refresh.full_warehouse_refresh(spark, tables, root)
    views.register_views(spark, data_dir, root)
    views.register_functions(spark)
    report = spark.sql(sql)
    refresh.full_warehouse_refresh(spark, tables, root)
    return report


def incremental_month_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact stored by source file, then reload the first monthly file in place; returns the fact."""
    arrivals, code_lists, ports = (_t(spark, data_dir, n) for n in ("arrivals", "code_lists", "ports"))
    fact_path = new_work_dir(spark, "fact-by-file")
    refresh.write_fact_by_file(refresh.build_fact_by_file(arrivals, code_lists, ports), fact_path)
    first_file = arrivals.agg({schemas.SOURCE_FILE: "min"}).first()[0]
    return refresh.incremental_month_reload(spark, arrivals, code_lists, ports, fact_path, first_file)


def write_clustered_arrival_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The arrival fact stored so that filters by state, by day of arrival or by both open few files, and read back."""
    path = new_work_dir(spark, "clustered-fact")
    write_clustered(_written(spark, arrival_fact(spark, data_dir), "i94_immigration", schemas.ARRIVAL_FACT.schema), path, ["i94addr", "arrdate"])
    return read_clustered(spark, path, schemas.ARRIVAL_FACT.schema)


def write_arrival_fact_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact partitioned by arrival year and month, sorted by state in files; read it back."""
    path = new_work_dir(spark, "fact-by-month")
    refresh.write_arrival_fact_layout(arrival_fact(spark, data_dir), path)
    return refresh.read_arrival_fact_layout(spark, path)


def export_listen_log_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the event log as CSV with a header into a new folder, then read the folder back."""
    path = new_work_dir(spark, "listen-log-csv")
    write_csv_new(_log(spark, data_dir), path)
    return read_csv_typed(spark, path, schemas.LISTEN_LOG)


# Raw tables -------------------------------------------------------------------------------------

def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, blank and distinct values and the range of every column of the raw tables."""
    names = [*views.SOURCE_TABLES, "temperature_updates"]
    tables = {name: _t(spark, data_dir, name) for name in names}
    tables["posts"] = tables["posts"].select("kind", *[F.col(f"data.{f.name}").alias(f"data.{f.name}") for f in schemas.POST_DATA.fields])
    return quality.profile_tables(tables)


def city_name_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    return cities.city_name_crosswalk(*[_t(spark, data_dir, n) for n in ("city_census", "temperatures", "temperature_updates", "ports", "airports")])
