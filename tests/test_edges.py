"""Hand-made edge rows for the warehouse builds and the event-log analyses."""

import pytest

from tern import schemas
from tern.plans import clickstream, revenue, warehouse


def _arrival(**values):
    # Arrival records made up for the test.
    row = {c: None for c in schemas.ARRIVAL_COLUMNS}
    row.update(cicid=1.0, i94yr=2016.0, i94mon=1.0, i94cit=1.0, i94res=1.0, i94port="XXX", arrdate=20545.0,
               i94mode=1.0, count=1.0, admnum=1.0, visatype="B2")
    row.update(values)
    return tuple(row[c] for c in schemas.ARRIVAL_COLUMNS)


def _fact(spark, rows):
    code_lists = spark.createDataFrame(
        [("state", "AA", "A state"), ("state", "BB", "B state"), ("state", "99", "All other"),
         ("country", "1", "C"), ("mode", "1", "Air"), ("visa", "2", "Pleasure")], schemas.CODE_LISTS)
    ports = spark.createDataFrame([("XXX", "Not reported", None, None, "s")], schemas.PORTS)
    return warehouse.build_arrival_fact(spark.createDataFrame(rows, schemas.STAGED_ARRIVALS), code_lists, ports)


def _cities(spark, rows):
    full = [(city, "State", median, 10, 10, 20, None, 1, hh, state, "Asian", 5) for city, state, median, hh in rows]
    return warehouse.build_city_demographics(spark.createDataFrame(full, schemas.STAGED_CITIES))


def test_summary_median_gender_and_total(spark):
    fact = _fact(spark, [
        _arrival(i94addr="AA", i94bir=20.0, gender="M"),
        _arrival(i94addr="AA", i94bir=31.0, gender="F"),
        _arrival(i94addr="AA", i94bir=None, gender=None, count=2.0),
    ])
    cities = _cities(spark, [("c1", "AA", 30.0, 2.0), ("c2", "AA", 41.0, 3.0)])
    row = warehouse.state_visitor_summary(fact, cities).collect()
    assert len(row) == 1
    r = row[0]
    assert (r.state_code, r.visit_year, r.visit_median_age, r.visit_male, r.visit_female, r.visit_total) == (
        "AA", 2016, 25.5, 1, 1, 4)
    assert r.census_median_age == pytest.approx(35.5)
    assert r.census_average_household_size == pytest.approx(2.5)


def test_summary_unmatched_states_and_years(spark):
    fact = _fact(spark, [
        _arrival(i94addr="AA", i94yr=2015.0, i94bir=40.0),
        _arrival(i94addr="AA", i94yr=2016.0, i94bir=50.0),
        _arrival(i94addr="ZZ", i94bir=60.0),  # unlisted, conformed to 99, which the census lacks
    ])
    cities = _cities(spark, [("c1", "AA", 30.0, 2.0), ("c2", "BB", 35.0, 2.0)])
    rows = warehouse.state_visitor_summary(fact, cities).collect()
    keys = sorted(((r.state_code or ""), r.visit_year or 0) for r in rows)
    assert keys == [("", 0), ("AA", 2015), ("AA", 2016)]
    empty = [r for r in rows if r.state_code is None][0]
    assert empty.visit_total is None and empty.census_median_age == pytest.approx(35.0)


def test_airport_dimension_drops_unassigned_regions(spark):
    rows = [("a", "small_airport", "A", 10, "NA", "US", "US-U-A", "M", None, None, None, "1, 2"),
            ("b", "small_airport", "B", 10, "NA", "US", None, "M", None, None, None, "1, 2"),
            ("c", "small_airport", "C", 10, "SA", "BR", "BR-U-A", "", None, None, None, "-70.5, 41.25")]
    dim = warehouse.build_airport_dimension(spark.createDataFrame(rows, schemas.STAGED_AIRPORTS)).collect()
    assert [(r.ident, r.state_code, r.municipality, r.latitude, r.longitude) for r in dim] == [
        ("c", "U-A", "", 41.25, -70.5)]


def _log(spark, events):
    # Listening events made up for the test.
    rows = []
    for i, (user, ts, page) in enumerate(events):
        rows.append((None, "Logged In", None, "F", i, None, "free", "GET", page, 1, None, 200, ts, user))
    return spark.createDataFrame(rows, schemas.LISTEN_LOG)


def test_downgrade_phases_count_backwards(spark):
    log = _log(spark, [("u", 1, "NextSong"), ("u", 2, "Submit Downgrade"), ("u", 3, "NextSong"),
                       ("", 4, "Submit Downgrade"), (None, 5, "NextSong")])
    got = sorted((r.ts, r.downgraded, r.phase) for r in clickstream.label_downgrade_phases(log).collect())
    assert got == [(1, 0, 1), (2, 1, 1), (3, 0, 0)]


def test_mean_songs_between_home_visits(spark):
    log = _log(spark, [("u", 1, "NextSong"), ("u", 2, "NextSong"), ("u", 3, "Home"), ("u", 4, "Home"),
                       ("u", 5, "NextSong")])
    assert clickstream.mean_songs_between_home_visits(log).first().mean_songs == pytest.approx(1.5)


def test_mean_songs_rows_variant_on_tied_home_visit(spark):
    # A home visit tied with a song: RANGE puts the song after the visit, ROWS before it.
    log = _log(spark, [("u", 1, "NextSong"), ("u", 2, "Home"), ("u", 2, "NextSong"), ("u", 3, "NextSong")])
    assert clickstream.mean_songs_between_home_visits(log).first().mean_songs == pytest.approx(1.5)
    rows_variant = clickstream.mean_songs_between_home_visits(log, advance_by_row=True).first().mean_songs
    assert rows_variant == pytest.approx(1.5)


def test_pages_never_visited_by_guests(spark):
    log = _log(spark, [("", 1, "a"), ("", 2, None), ("u", 3, "a"), ("u", 4, "b"), ("u", 5, None)])
    assert [r.page for r in clickstream.pages_never_visited_by_guests(log).collect()] == ["b"]


def test_song_title_variants_case_insensitive(spark):
    # Song titles made up for the test.
    rows = [(None, "Logged In", None, None, 1, None, "free", "GET", "NextSong", 1, s, 200, 1, "u")
            for s in ["Hello", "HELLO", "hello", "Straße"]]
    got = {r.title: (r.plays, r.variants) for r in
           clickstream.song_title_variants(spark.createDataFrame(rows, schemas.LISTEN_LOG)).collect()}
    assert got == {"hello": (3, 3), "straße": (1, 1)}


def test_equal_totals_do_not_depend_on_row_order(spark):
    amounts = [0.1, 0.2, 0.3, 1e6, 0.7]
    rows = [(2, a) for a in amounts] + [(1, a) for a in reversed(amounts)]
    payments = spark.createDataFrame(rows, "customer_id int, amount double").coalesce(1)
    top = revenue.top_customers_by_revenue(payments).collect()
    assert [r["customer_id"] for r in top] == [1, 2] and top[0]["paid"] == top[1]["paid"]
