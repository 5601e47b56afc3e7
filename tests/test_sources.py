"""Readers and writers on small files the tests write themselves."""

import gzip
import os

import pytest
from pyspark.sql import types as T

from tern import schemas
from tern.sources import (
    read_code_lists,
    read_csv_inferred,
    read_csv_typed,
    read_csv_untyped,
    read_delimited,
    read_json,
    read_json_glob,
    read_parquet_tree,
    read_text_lines,
    write_csv_new,
)


def test_csv_round_trip_keeps_empty_apart_from_null(spark, tmp_path):
    # Rows made up for the test.
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("n", T.LongType()),
                           T.StructField("b", T.StringType())])
    rows = [("", 1, None), (None, None, 'say "hi", then go'), ("  padded  ", 3, "Zoë")]
    target = str(tmp_path / "out")
    write_csv_new(spark.createDataFrame(rows, schema), target)
    assert sorted(map(tuple, read_csv_typed(spark, target, schema).collect()), key=repr) == sorted(rows, key=repr)
    with pytest.raises(Exception):
        write_csv_new(spark.createDataFrame(rows, schema), target)
    assert sorted(map(tuple, read_csv_typed(spark, target, schema).collect()), key=repr) == sorted(rows, key=repr)


def test_typed_csv_fails_on_a_value_that_does_not_fit(spark, tmp_path):
    # An airport line made up for the test, with an elevation too large for its type.
    path = tmp_path / "airports.csv"
    path.write_text("ident,type,name,elevation_ft,continent,iso_country,iso_region,municipality,gps_code,"
                    "iata_code,local_code,coordinates\n"
                    'X1,small_airport,"A ""quoted"" name",99999,NA,US,US-PA,,,,,"1.0, 2.0"\n')
    with pytest.raises(Exception):
        read_csv_typed(spark, str(path), schemas.STAGED_AIRPORTS).collect()


def test_headerless_code_lists_with_crlf_and_quoted_commas(spark, tmp_path):
    # Code lists made up for the test.
    (tmp_path / "country.csv").write_bytes(b'100,"NORTH, AND SOUTH"\r\n101,PLAIN\r\n')
    (tmp_path / "mode.csv").write_bytes(b"1,Air\r\n9,Not reported\r\n")
    got = read_code_lists(spark, {"country": str(tmp_path / "country.csv"), "mode": str(tmp_path / "mode.csv")})
    assert sorted(map(tuple, got.collect())) == [
        ("country", "100", "NORTH, AND SOUTH"), ("country", "101", "PLAIN"), ("mode", "1", "Air"),
        ("mode", "9", "Not reported")]


def test_semicolon_text_without_quoting(spark, tmp_path):
    # A census line made up for the test.
    path = tmp_path / "cities.txt"
    path.write_text("City;State;Median Age;Male;Female;Total;Veterans;Foreign;Household;Code;Race;Count\n"
                    'Sào "Town";Stateland;33.5;10;;30;;1;2.5;ST;Asian;5\n', encoding="utf-8")
    row = read_delimited(spark, str(path), schemas.STAGED_CITIES).first()
    assert row.city == 'Sào "Town"' and row.female_population is None and row.median_age == 33.5


def test_untyped_and_inferred_csv(spark, tmp_path):
    # Payments made up for the test.
    path = tmp_path / "payments.csv"
    path.write_text("payment_id;customer_id;amount;payment_date\n1; 7;1.5;2007-01-01 10:00:00\n"
                    "2;8;-2;n/a\n3;9;0;\n")
    untyped = read_csv_untyped(spark, str(path), sep=";")
    assert [tuple(r) for r in untyped.orderBy("payment_id").collect()][0] == ("1", " 7", "1.5", "2007-01-01 10:00:00")
    inferred = read_csv_inferred(spark, str(path), sep=";")
    types = {f.name: f.dataType.simpleString() for f in inferred.schema.fields}
    assert types["payment_id"] == "bigint" and types["amount"] == "double"
    assert types["payment_date"] == "string"


def test_parquet_tree_reads_every_depth_and_skips_markers(spark, tmp_path):
    schema = T.StructType([T.StructField("x", T.LongType())])
    for i, sub in enumerate(["a", "b/c", "b/d/e"]):
        spark.createDataFrame([(i,), (i,)], schema).write.parquet(str(tmp_path / "root" / sub))
    assert os.path.exists(tmp_path / "root" / "a" / "_SUCCESS")
    got = sorted(r.x for r in read_parquet_tree(spark, str(tmp_path / "root"), schema).collect())
    assert got == [0, 0, 1, 1, 2, 2]


def test_json_lines_and_globs(spark, tmp_path):
    (tmp_path / "part-1.json").write_text('{"b": 1, "a": ""}\n{"b": 2}\n')
    (tmp_path / "part-2.json").write_text('{"b": 3, "a": "Zoë"}\n')
    (tmp_path / "other.txt").write_text("not json\n")
    got = read_json_glob(spark, str(tmp_path / "part-*.json"))
    assert got.columns == ["a", "b"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([("", 1), (None, 2), ("Zoë", 3)], key=repr)
    assert read_json(spark, str(tmp_path / "part-1.json")).count() == 2


def test_gzip_lines_are_spread_over_tasks(spark, tmp_path):
    lines = [f"line {i}" for i in range(1000)] + ["", "line 5"]
    for k in range(2):
        with gzip.open(tmp_path / f"log{k}.gz", "wt") as fh:
            fh.write("\n".join(lines) + "\n")
    df = read_text_lines(spark, str(tmp_path), partitions=6)
    assert df.rdd.getNumPartitions() == 6
    assert sorted(r.value for r in df.collect()) == sorted(lines * 2)
