"""Approximate jobs within their stated error, and jobs whose output order is part of the result."""

import pytest

from tern import jobs

from .support import data_dir, duckdb_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_approx_daily_listeners_within_five_percent(spark, folder):
    got = {r.day: r.listeners for r in jobs.approx_daily_listeners(spark, folder).collect()}
    _, exact = duckdb_rows(folder, """
        SELECT CAST(to_timestamp(floor(ts / 1000)) AS DATE) AS day, COUNT(DISTINCT userId)
        FROM listen_log GROUP BY 1""")
    assert set(got) == {d for d, _ in exact}
    for day, n in exact:
        assert abs(got[day] - n) <= 0.05 * n


def test_approx_daily_unique_hosts_within_five_percent(spark, folder):
    approx = {r.day: (r.hosts, r.requests) for r in jobs.approx_daily_unique_hosts(spark, folder).collect()}
    exact = {r.day: (r.hosts, r.requests) for r in jobs.access_daily_unique_hosts(spark, folder).collect()}
    assert set(approx) == set(exact)
    for day, (hosts, requests) in exact.items():
        assert approx[day][1] == requests
        assert abs(approx[day][0] - hosts) <= 0.05 * hosts


def test_approx_distinct_admissions_within_five_percent(spark, folder):
    got = {r.i94port: r.distinct_admissions for r in jobs.approx_distinct_admissions(spark, folder).collect()}
    _, exact = duckdb_rows(folder, "SELECT i94port, COUNT(DISTINCT admnum) FROM arrivals GROUP BY i94port")
    assert set(got) == {p for p, _ in exact}
    for port, n in exact:
        assert abs(got[port] - n) <= 0.05 * n


def test_approx_visit_age_quantiles_rank_error(spark, folder):
    got = {(r.state_code, r.visit_year): (r.p25, r.p50, r.p75)
           for r in jobs.approx_visit_age_quantiles(spark, folder).collect()}
    ages = {}
    for r in jobs.arrival_fact(spark, folder).select("i94addr", "i94yr", "i94bir").collect():
        if r.i94bir is not None:
            ages.setdefault((r.i94addr, r.i94yr), []).append(r.i94bir)
    assert set(got) == set(ages)
    for key, values in ages.items():
        values.sort()
        n = len(values)
        p = got[key]
        assert p[0] <= p[1] <= p[2]
        for q, v in zip((0.25, 0.5, 0.75), p):
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_plays_per_hour_in_hour_order(spark, folder):
    hours = [r.hour for r in jobs.plays_per_hour(spark, folder).collect()]
    assert hours == sorted(hours)


def test_monthly_revenue_highest_first(spark, folder):
    revenue = [r.revenue for r in jobs.monthly_revenue(spark, folder).collect()]
    assert revenue == sorted(revenue, reverse=True)


def test_page_catalog_in_page_order(spark, folder):
    pages = [r.page for r in jobs.listen_page_catalog(spark, folder).collect()]
    assert pages == sorted(pages)


def test_top_k_ranks_are_ordered(spark, folder):
    rows = jobs.access_top_hosts(spark, folder).collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert [r.lines for r in rows] == sorted((r.lines for r in rows), reverse=True)
