import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tern import schemas
from tern.operators import quality
from tern.operators.relational import (
    count_flags_at_or_after,
    exact_median,
    pivot_sum,
    rows_at_max,
    top_k,
)
from tern.plans import warehouse


def test_exact_median_matches_statistics(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", None]), rng.choice([None] + list(range(30)))) for _ in range(500)]
    rows += [("hot", v) for v in [5] * 200 + [6] * 3]  # one group holding most rows
    df = spark.createDataFrame(rows, "k string, v int")
    got = {r.k: r.median for r in exact_median(df, ["k"], "v").collect()}
    groups = defaultdict(list)
    for k, v in rows:
        if v is not None:
            groups[k].append(v)
    assert got == {k: float(statistics.median(vs)) for k, vs in groups.items()}


def _brute_suffix(rows, strict):
    out = []
    for key, ts, flag in rows:
        out.append(sum(f for k, t, f in rows if k == key and (t > ts if strict else t >= ts)))
    return out


@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize("width", [1, 3, 1000])
def test_count_flags_at_or_after_matches_brute_force(spark, strict, width):
    rng = random.Random(width)
    rows = [(rng.choice(["u1", "u2", "", None]), rng.randint(0, 20), rng.choice([0, 0, 1])) for _ in range(300)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id int, k string, ts long, f int")
    got = count_flags_at_or_after(df, ["k"], "ts", "f", "n", width, strict=strict)
    by_id = {r.id: r.n for r in got.collect()}
    assert [by_id[i] for i in range(len(rows))] == _brute_suffix(rows, strict)


def test_running_sum_range_and_rows_on_ties(spark):
    # (ts, flag) in window order (3,0), (2,0), (2,1), (1,0): RANGE shares a value across the tie.
    df = spark.createDataFrame([(1, "u", 3, 0), (2, "u", 2, 0), (3, "u", 2, 1), (4, "u", 1, 0)],
                               "id int, k string, ts long, f int")
    got = {r.id: r.n for r in count_flags_at_or_after(df, ["k"], "ts", "f", "n", 2).collect()}
    assert [got[i] for i in (1, 2, 3, 4)] == [0, 1, 1, 1]


def test_conform_codes_edges(spark):
    # Lookups and arrival records made up for the test.
    code_lists = spark.createDataFrame(
        [("mode", "1", "Air"), ("mode", "9", "Not reported"), ("visa", "3", "Student"), ("visa", "2", "Pleasure"),
         ("state", "CA", "California"), ("country", "100", "X")],
        schemas.CODE_LISTS)
    ports = spark.createDataFrame(
        [("CP ", "A", None, None, "s"), ("CP ", "B", None, None, "t"), ("LAX", "L", "Los Angeles", "CA", "s")],
        schemas.PORTS)
    staged = [
        (1.0, 3.0, "CP", "CA"), (7.0, 8.0, "LAX", "ca"), (1.5, None, "ZZZ", None), (None, 3.0, None, "CA"),
    ]
    rows = []
    for mode, visa, port, addr in staged:
        r = {c: None for c in schemas.ARRIVAL_COLUMNS}
        r.update(cicid=1.0, i94yr=2016.0, i94mon=1.0, i94cit=100.0, i94res=5.0, i94mode=mode, i94visa=visa,
                 i94port=port, i94addr=addr, arrdate=20545.0, count=1.0, admnum=1.0, visatype="B2")
        rows.append(tuple(r[c] for c in schemas.ARRIVAL_COLUMNS))
    arrivals = spark.createDataFrame(rows, schemas.STAGED_ARRIVALS)
    fact = warehouse.build_arrival_fact(arrivals, code_lists, ports).collect()
    assert len(fact) == 4
    assert [r.i94mode for r in fact] == [1, 9, 9, 9]
    assert [r.i94visa for r in fact] == [3, 2, 2, 3]
    assert [r.i94port for r in fact] == ["CP", "LAX", "XXX", "XXX"]
    assert [r.i94addr for r in fact] == ["CA", "99", "99", "CA"]
    assert {r.i94cit for r in fact} == {100} and {r.i94res for r in fact} == {999}


def test_pivot_sum_city(spark):
    rows = [("Springfield", "Asian", 10), ("Springfield", "White", 30), ("Springfield", "Two or More Races", 5)]
    df = spark.createDataFrame(rows, "city string, race string, count int")
    got = pivot_sum(df, ["city"], "race", "count", warehouse.RACE_COLUMNS).first().asDict()
    assert got["asian"] == 10 and got["white"] == 30
    assert got["hispanic_or_latino"] is None and got["american_indian_and_alaska_native"] is None


def test_rows_at_max_and_top_k_ties(spark):
    df = spark.createDataFrame([("a", 2), ("b", 2), ("c", 1)], "k string, n long")
    assert sorted(r.k for r in rows_at_max(df, "n").collect()) == ["a", "b"]
    top = top_k(df, [F.desc("n"), F.asc("k")], 1).collect()
    assert [(r.rank, r.k) for r in top] == [(1, "a")]


def test_contract_violations_counts(spark):
    contract = schemas.TableContract("t", schemas.T.StructType([
        schemas.T.StructField("a", schemas.T.StringType()), schemas.T.StructField("b", schemas.T.StringType())]),
        required=("a",), max_length={"a": 2})
    df = spark.createDataFrame([("abc", None), (None, "x"), ("", "y"), ("é", None)], "a string, b string")
    got = {r.column_name: (r.null_violations, r.length_violations) for r in
           quality.contract_violations(df, contract).collect()}
    assert got == {"a": (1, 1), "b": (0, 0)}


def test_duplicate_keys_null_equal(spark):
    df = spark.createDataFrame([(None, "x"), (None, "x"), ("a", "x"), ("a", "y")], "s string, c string")
    got = {(r.s, r.c): r.copies for r in quality.duplicate_keys(df, ["s", "c"]).collect()}
    assert got == {(None, "x"): 2}


def test_check_suite_reports_all_then_fails(spark):
    df = spark.createDataFrame([(1,), (None,)], "a int")
    checks = [
        quality.Check("nulls", quality.not_null_count(df, "a"), 0),
        quality.Check("rows", quality.row_count(df), 2),
        quality.Check("rows_again", quality.row_count(df), quality.row_count(df)),
    ]
    report = quality.run_checks(checks)
    rows = report.collect()
    assert [(r.check_name, r.expected, r.actual, r.passed) for r in rows] == [
        ("nulls", 0, 1, False), ("rows", 2, 2, True), ("rows_again", 2, 2, True)]
    with pytest.raises(quality.CheckFailed) as err:
        quality.gate(report)
    assert len(err.value.report) == 3
