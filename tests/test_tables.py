"""Running sums, value profiles, columns from maps, city names and CSV round trips, against plain Python."""

import math
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tern.operators import quality
from tern.operators.quality import profile_tables
from tern.operators.relational import map_to_columns, running_sums
from tern.plans.cities import city_key
from tern.sources import read_csv_typed, write_csv_new


def test_running_sums_equal_a_loop(spark, tmp_path):
    chance = random.Random(3)
    # One group holds most rows, and the first column of the order has ties and NULLs.
    rows = [(i, chance.choice(["hot", "hot", "hot", "b", None]), chance.choice([None, 1.5, 2.5, 3.5]), Decimal(chance.randint(-500, 500)) / 100)
            for i in range(2000)]
    frame = spark.createDataFrame(rows, "id int, who string, at double, amount decimal(9,2)")
    order = [F.col("at").desc_nulls_last(), F.col("id").asc()]
    sums = {"own": (F.col("amount"), ["who"]), "total": (F.col("amount"), []), "place": (F.lit(1), [])}
    found = {r.id: (r.own, r.total, r.place) for r in running_sums(frame, order, sums, str(tmp_path / "sums")).collect()}
    own, total = {}, Decimal(0)
    for place, (i, who, _, amount) in enumerate(sorted(rows, key=lambda r: (r[2] is None, -(r[2] or 0), r[0])), 1):
        own[who], total = own.get(who, 0) + amount, total + amount
        assert found[i] == (own[who], total, place)
    assert running_sums(frame.limit(0), order, sums, str(tmp_path / "none")).count() == 0


def test_profile_counts_text_numbers_and_dates(spark):
    rows = [("", 1.0, None), (" ", -0.0, None), (None, 0.0, None), ("ab", None, None), ("ab", 4.0, None)]
    frame = spark.createDataFrame(rows, "`a.b` string, n double, d date")
    found = {r.column_name: tuple(r)[2:] for r in profile_tables({"t": frame}).collect()}
    assert found["a.b"] == (5, 1, 2, 3, "", "ab", None, None, None)
    assert found["n"] == (5, 1, None, 3, None, None, 0.0, 4.0, 1.25)
    assert found["d"] == (5, 5, None, 0, None, None, None, None, None)


def test_profile_of_undefined_numbers(spark):
    frame = spark.createDataFrame([(float("nan"),), (1.0,)], "n double")
    row = profile_tables({"t": frame}).first()
    assert row.distinct_values == 2 and row.min_number == 1.0 and math.isnan(row.mean_number)


def test_profile_of_many_values_takes_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(quality, "VALUES_IN_A_TASK", 100, raising=False)
    coalesce, before = "spark.sql.adaptive.coalescePartitions.enabled", spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set(coalesce, False)
    spark.sparkContext.setJobGroup("profile", "profile of many values")
    try:
        rows = profile_tables({"t": spark.range(1000).select("id", (-F.col("id")).alias("less"))}).collect()
    finally:
        spark.conf.unset(coalesce)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [r.distinct_values for r in rows] == [1000, 1000]
    seen = spark.sparkContext.statusTracker()
    stages = [seen.getStageInfo(stage) for job in seen.getJobIdsForGroup("profile") for stage in seen.getJobInfo(job).stageIds]
    assert max(stage.numTasks for stage in stages if stage) == 20
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_every_key_of_a_map_becomes_a_column(spark):
    frame = spark.createDataFrame([({"b": "1", "x y": "2"},), ({},), (None,), ({"b": None, "q.r": "3"},)], "m map<string,string>")
    table = map_to_columns(frame, "m", declared=["a", "b"])
    assert table.columns == ["a", "b", "q.r", "x y"]
    assert sorted(map(tuple, table.collect()), key=repr) == sorted(
        [(None, "1", None, "2"), (None,) * 4, (None,) * 4, (None, None, "3", None)], key=repr)


def test_city_names_without_accents_case_and_marks(spark):
    names = ["Coeur d’Alène ", "COEUR D ALENE", "St. Louis", "--", None, "東京 2"]
    found = spark.createDataFrame([(n,) for n in names], "n string").select(city_key("n")).collect()
    assert [r[0] for r in found] == ["coeur d alene", "coeur d alene", "st louis", "", None, "東京 2"]


def test_csv_keeps_line_breaks_blanks_and_nulls(spark, tmp_path):
    rows = [(1, 'two\nlines, "quoted"'), (2, ""), (3, None), (4, " a\r\nb "), (5, "\n")]
    frame = spark.createDataFrame(rows, "id int, text string")
    write_csv_new(frame, str(tmp_path / "csv"))
    assert sorted(map(tuple, read_csv_typed(spark, str(tmp_path / "csv"), frame.schema).collect())) == rows
