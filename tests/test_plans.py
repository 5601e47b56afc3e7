"""Physical-plan properties the jobs rely on at scale."""

import pytest

from tern import jobs
from tern.plans import posts

from .support import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

NATIVE_JOBS = [
    "airport_dimension", "arrival_fact", "city_demographics", "temperature_series", "state_visitor_summary_plan",
    "state_census_rollup", "airport_contract_violations", "arrival_fact_contract_violations",
    "duplicate_airport_idents", "duplicate_city_keys", "duplicate_temperature_keys", "lookup_duplicate_ids",
    "arrivals_by_port_month", "arrivals_by_residence_and_visa", "monthly_arrivals_by_mode", "unknown_code_rates",
    "stay_length_by_visa", "top_airlines_by_travellers", "state_airports_and_arrivals", "port_city_climate",
    "late_arrival_records", "visa_type_mix_by_state", "approx_visit_age_quantiles", "approx_distinct_admissions",
    "country_yearly_temperature", "warmest_city_months", "temperature_coverage", "plays_per_hour", "label_downgrade_phases",
    "mean_songs_between_home_visits", "mean_songs_between_home_visits_rows", "pages_never_visited_by_guests",
    "count_female_listeners", "top_artist_by_plays", "artists_at_max_plays", "listen_page_catalog",
    "listen_log_profile", "song_title_variants", "approx_daily_listeners", "parse_access_log", "access_top_hosts",
    "access_top_endpoints", "access_largest_responses", "access_status_counts", "access_requests_per_hour",
    "access_not_found_endpoints", "access_daily_unique_hosts", "approx_daily_unique_hosts", "title_word_count",
    "annotate_title_tokens", "proper_noun_count", "monthly_revenue", "revenue_by_year_month",
    "top_customers_by_revenue", "port_temperature_anomaly", "overstays_by_country", "visitors_present_by_day",
    "page_transitions", "warehouse_contract_report",
]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", NATIVE_JOBS)
def test_no_python_in_the_plan(spark, capsys, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")), capsys)
    assert not [node for node in PYTHON_NODES if node in plan]


def test_model_tagging_runs_python_batch_wise(spark, capsys):
    df = posts.annotate_with_model(spark.read.parquet(data_dir("sf0.001") + "/posts.parquet"),
                                   lambda tokens: [["NN"] * len(t) for t in tokens])
    plan = _plan(df, capsys)
    assert "MapInPandas" in plan and "BatchEvalPython" not in plan


def test_fact_lookups_are_broadcast(spark, capsys):
    plan = _plan(jobs.arrival_fact(spark, data_dir("sf0.01")), capsys)
    assert plan.count("BroadcastHashJoin") >= 6
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("name", ["state_visitor_summary_plan", "stay_length_by_visa", "monthly_arrivals_by_mode"])
def test_reports_read_the_arrivals_once_with_one_lookup(spark, capsys, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")), capsys)
    scans = [line for line in plan.splitlines() if line.startswith("Location:") and "arrivals.parquet" in line]
    lookups = [line for line in plan.splitlines() if line.startswith("Right keys") and "__k_" in line]
    assert len(scans) == 1 and len(lookups) == 1


def test_running_counts_are_split_by_user_and_hour(spark, capsys):
    plan = _plan(jobs.label_downgrade_phases(spark, data_dir("sf0.01")), capsys)
    windows = [line for line in plan.splitlines() if line.strip().startswith("Arguments:") and "__b" in line
               and "__gk" in line]
    assert windows, "the row-level window must be partitioned by user and time bucket"


def test_top_k_is_a_per_partition_take(spark, capsys):
    plan = _plan(jobs.access_top_hosts(spark, data_dir("sf0.01")), capsys)
    assert "TakeOrderedAndProject" in plan


def test_scans_prune_columns_and_push_filters(spark, capsys):
    plan = _plan(jobs.plays_per_hour(spark, data_dir("sf0.01")), capsys)
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "struct<page:string,ts:bigint>" in read_schema
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan
