import datetime as dt

from pyspark.sql import functions as F

from tern import functions as tf


def _values(spark, rows, ddl, expr):
    df = spark.createDataFrame(rows, ddl)
    return [r[0] for r in df.select(expr.alias("v")).collect()]


def test_region_suffix(spark):
    assert _values(spark, [("US-PA",), ("GB-ENG",), ("BR-U-A",)], "r string", tf.region_suffix("r")) == [
        "PA", "ENG", "U-A"]


def test_split_coordinates(spark):
    rows = [("-70.5, 41.25",), (None,), ("abc, 1",)]
    assert _values(spark, rows, "c string", tf.split_coordinate("c", 1)) == [-70.5, None, None]
    assert _values(spark, rows, "c string", tf.split_coordinate("c", 2)) == [41.25, None, 1.0]


def test_signed_degrees(spark):
    rows = [("12.50N",), ("12.50S",), ("12.50n",), (None,)]
    assert _values(spark, rows, "t string", tf.signed_degrees("t", "N")) == [12.5, -12.5, -12.5, None]


def test_sas_date(spark):
    rows = [(0.0,), (20545.0,), (-1.0,), (None,)]
    assert _values(spark, rows, "d double", tf.sas_date("d")) == [
        dt.date(1960, 1, 1), dt.date(2016, 4, 1), dt.date(1959, 12, 31), None]


def test_compact_date(spark):
    assert _values(spark, [("20160401",), (None,), ("2016041",), ("20161301",)], "t string",
                   tf.compact_date("t")) == [dt.date(2016, 4, 1), None, None, None]


def test_guarded_date(spark):
    rows = [("10292016",), ("D/S",), ("00000000",), ("12319999",), ("1029201",), ("02302016",), (" 08062016",), (None,)]
    assert _values(spark, rows, "t string", tf.guarded_date("t")) == [
        dt.date(2016, 10, 29), None, None, None, None, None, dt.date(2016, 8, 6), None]


def test_hour_of_epoch_millis_is_utc(spark):
    assert _values(spark, [(1700000000123,)], "ms long", tf.epoch_hour_of_day("ms")) == [22]
    assert _values(spark, [(1700000000123,)], "ms long", tf.epoch_day("ms")) == [dt.date(2023, 11, 14)]


def test_flexible_timestamp(spark):
    rows = [("2007-03-06 14:40:13.316919",), ("2007-11-03 15:37:27",), ("2007-02-30",), ("n/a",), (None,),
            ("2007-03-06",)]
    got = _values(spark, rows, "t string", tf.flexible_timestamp("t"))
    assert got == [dt.datetime(2007, 3, 6, 14, 40, 13, 316919), dt.datetime(2007, 11, 3, 15, 37, 27), None, None,
                   None, dt.datetime(2007, 3, 6)]


def test_parse_log_line(spark):
    # Log lines made up for the test, including a malformed one.
    rows = [('h1 - - [02/Mar/2024:10:00:01 -0400] "GET /a" 304 -',), ("not a log line",), ("",),
            ('h2 - u [02/Mar/2024:10:00:01 -0400] "GET /b HTTP/1.0" 200 12x trailing',)]
    df = spark.createDataFrame(rows, "value string").select(*tf.parse_log_line("value"))
    got = [tuple(r) for r in df.collect()]
    assert got[0] == ("h1", "-", "-", "02/Mar/2024:10:00:01 -0400", "GET", "/a", "", 304, 0)
    assert got[1] == (None,) * 9
    assert got[2] == (None,) * 9
    assert got[3][-2:] == (200, None)
    instant = spark.createDataFrame(rows[:1], "value string").select(*tf.parse_log_line("value")).select(
        F.unix_seconds(tf.log_instant("date_time"))).first()[0]
    assert instant == int(dt.datetime(2024, 3, 2, 14, 0, 1, tzinfo=dt.timezone.utc).timestamp())
