"""Visits across hours and days, and rows that are repeated very often."""

from pyspark.sql import functions as F

from tern.plans import quarantine, weblogs
from tern.sources import read_table

from .support import data_dir


# Log lines made up for the test.
def test_visits_cross_hours_and_end_after_a_longer_pause(spark):
    requests = [("a", "01/Jan/2024:22:55:00", "/in", "5"), ("a", "01/Jan/2024:23:25:00", "/b", "-"), ("a", "01/Jan/2024:23:54:59", "/c", "1"),
                ("a", "02/Jan/2024:00:24:59", "/z", "1"), ("a", "02/Jan/2024:00:24:59", "/out", "1"), ("a", "02/Jan/2024:00:55:00", "/new", "2"),
                ("A", "02/Jan/2024:00:55:00", "/new", "2"), ("a", "99/Jan/2024:00:55:00", "/bad", "2")]
    lines = spark.createDataFrame([(f'{host} - - [{time} +0000] "GET {page} HTTP/1.0" 200 {size}',) for host, time, page, size in requests], "value string")
    got = weblogs.web_visits(weblogs.parse_access_log(lines))
    rows = got.select("host", F.unix_seconds("visit_end") - F.unix_seconds("visit_start"), "requests", "bytes", "entry_endpoint", "exit_endpoint")
    assert sorted(map(tuple, rows.collect())) == [("A", 0, 1, 2, "/new", "/new"), ("a", 0, 1, 2, "/new", "/new"), ("a", 5399, 5, 8, "/in", "/out")]


def test_copies_of_one_row_are_dealt_to_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(quarantine, "COPIES_IN_A_TASK", 3)
    row = read_table(spark, data_dir("odd"), "arrivals").limit(1).withColumns({
        "dtaddto": F.lit(" D/S "), "i94bir": F.lit(-1.0), "arrdate": F.lit(2.0), "depdate": F.lit(None).cast("double")})
    for copies in (1, 2, 4, 8):
        found = quarantine.quarantine_arrivals(row.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(copies)))).drop("n"), str(tmp_path / str(copies)))
        counts = dict(found.groupBy("reasons").count().collect())
        assert counts == {"negative_age": 1, **({"repeated,negative_age": copies - 1} if copies > 1 else {})}
        assert spark.read.parquet(str(tmp_path / str(copies) / "clean")).count() == 0
