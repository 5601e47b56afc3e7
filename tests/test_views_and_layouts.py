"""SQL over the registered views, and bucketed tables that join without a shuffle."""

import datetime

from tern import jobs
from tern.plans.views import register_views
from tern.sources import read_clustered, write_bucketed, write_clustered

from .support import assert_same_bag, data_dir


def test_sql_over_registered_views_matches_the_jobs(spark):
    folder = data_dir("sf0.01")
    names = register_views(spark, folder)
    assert {"listen_log", "i94_immigration", "us_state_visitor_demographics"} <= set(names)
    summary = spark.sql("SELECT * FROM us_state_visitor_demographics")
    assert_same_bag(summary.collect(), jobs.state_visitor_summary_plan(spark, folder).collect())
    plays = spark.sql("""
        SELECT CAST(pmod(floor(ts / 3600000), 24) AS INT) AS hour, COUNT(*) AS plays
        FROM listen_log WHERE page = 'NextSong' GROUP BY 1""")
    assert_same_bag(plays.collect(), jobs.plays_per_hour(spark, folder).collect())


def test_bucketed_tables_join_without_a_shuffle(spark, tmp_path, capsys):
    folder = data_dir("sf0.01")
    fact = jobs.arrival_fact(spark, folder).select("i94addr", "i94yr", "count")
    cities = jobs.city_demographics(spark, folder).select("state_code", "city", "total_population")
    write_bucketed(fact, "fact_by_state", str(tmp_path / "fact"), 8, ["i94addr"], ["i94addr"])
    write_bucketed(cities, "cities_by_state", str(tmp_path / "cities"), 8, ["state_code"], ["state_code"])
    left, right = spark.table("fact_by_state"), spark.table("cities_by_state")
    joined = left.join(right, left.i94addr == right.state_code)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        capsys.readouterr()
        joined.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        expected = fact.join(cities, fact.i94addr == cities.state_code)
        assert joined.count() == expected.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_filters_on_either_clustering_column_open_few_files(spark, tmp_path):
    fact = jobs.arrival_fact(spark, data_dir("sf0.01"), "cicid", "i94addr", "arrdate")
    path = str(tmp_path / "clustered")
    write_clustered(fact, path, ["i94addr", "arrdate"], files=64)
    assert_same_bag(read_clustered(spark, path, fact.schema).collect(), fact.collect())
    day = datetime.date(2016, 6, 10)
    for within in ({"i94addr": ("NY", "NY")}, {"arrdate": (day, day)}, {"i94addr": ("CA", "FL"), "arrdate": (day, datetime.date(2016, 6, 30))}):
        found = read_clustered(spark, path, fact.schema, **within)
        expected = fact
        for column, ends in within.items():
            expected = expected.where(expected[column].between(*ends))
        assert_same_bag(found.collect(), expected.collect())
        assert len(found.inputFiles()) <= 24
    assert read_clustered(spark, path, fact.schema, arrdate=(datetime.date(1990, 1, 1), datetime.date(1990, 1, 2))).count() == 0


def test_clustering_odd_columns(spark, tmp_path):
    rows = [(None, None), (float("nan"), ""), (1.5, "é"), *[(7.0, "same")] * 50]
    table = spark.createDataFrame(rows, "number double, text string")
    for name, frame in (("odd", table), ("empty", table.where("false"))):
        write_clustered(frame, str(tmp_path / name), ["number", "text"], files=4)
        assert read_clustered(spark, str(tmp_path / name), frame.schema).count() == frame.count()
    assert read_clustered(spark, str(tmp_path / "odd"), table.schema, text=("same", "same")).count() == 50
