"""Staging batches, staging loads, the gated refresh, monthly reloads and the fact layout."""

import os

import pytest
from pyspark.sql import functions as F

from tern import jobs, schemas
from tern.operators.quality import CheckFailed
from tern.plans import refresh, versions, warehouse
from tern.sources import read_table

from .support import data_dir


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def odd(spark):
    return data_dir("odd")


def test_refresh_keeps_published_tables_when_a_check_fails(spark, odd, tmp_path):
    tables = {n: read_table(spark, odd, n) for n in ("arrivals", "airports", "city_census", "temperatures",
                                                     "code_lists", "ports")}
    root = str(tmp_path / "wh")
    good = refresh.full_warehouse_refresh(spark, tables, root)
    assert good.published and all(r.passed for r in good.report.collect())
    published = versions.read_version(spark, root)
    # An airport row without an ident (made up for the test) breaks a final check.
    bad_airport = tables["airports"].limit(1).withColumn("ident", F.lit(None).cast("string")).withColumn(
        "iso_region", F.lit("US-PA"))
    broken = dict(tables, airports=tables["airports"].unionByName(bad_airport))
    with pytest.raises(CheckFailed) as err:
        refresh.full_warehouse_refresh(spark, broken, root)
    failed = [r.check_name for r in err.value.report if not r.passed]
    assert failed == ["airport_null_ident"] and len(err.value.report) == 5
    assert versions.read_version(spark, root) == published


def test_monthly_reload_replaces_only_that_file(spark, odd, tmp_path):
    arrivals, code_lists, ports = (read_table(spark, odd, n) for n in ("arrivals", "code_lists", "ports"))
    path = str(tmp_path / "fact")
    refresh.write_fact_by_file(refresh.build_fact_by_file(arrivals, code_lists, ports), path)
    expected = _bag(jobs.arrival_fact(spark, odd))
    month = "arr_2016_02.sas7bdat"
    once = refresh.incremental_month_reload(spark, arrivals, code_lists, ports, path, month)
    assert _bag(once) == expected
    # The month is corrected, then withdrawn.
    in_month = F.col("source_file") == month
    corrected = arrivals.where(~in_month | (F.col("cicid") % 2 == 0))
    changed = refresh.incremental_month_reload(spark, corrected, code_lists, ports, path, month)
    assert _bag(changed) == _bag(warehouse.build_arrival_fact(corrected, code_lists, ports)) != expected
    withdrawn = arrivals.where(~in_month)
    rest = refresh.incremental_month_reload(spark, withdrawn, code_lists, ports, path, month)
    assert _bag(rest) == _bag(warehouse.build_arrival_fact(withdrawn, code_lists, ports))


def test_monthly_update_changes_what_was_delivered_and_the_summary(spark, odd, tmp_path, monkeypatch):
    tables = {n: read_table(spark, odd, n) for n in ("arrivals", "airports", "city_census", "temperatures",
                                                     "code_lists", "ports")}
    arrivals, lists, ports = tables["arrivals"], tables["code_lists"], tables["ports"]
    root, file = str(tmp_path / "wh"), F.col("source_file")
    refresh.full_warehouse_refresh(spark, tables, root)
    files = [r[0] for r in arrivals.select(file).distinct().orderBy(file.desc()).limit(2).collect()]
    # Made up for the test: one file loses half of its rows, the other all.
    now = arrivals.where(~file.isin(files) | file.isNull() | ((file == files[0]) & (F.col("cicid") % 2 == 0)))
    readings = tables["temperatures"].limit(7)
    fact, cities = warehouse.build_arrival_fact(now, lists, ports), warehouse.build_city_demographics(tables["city_census"])

    def current(table):
        return versions.table(spark, versions.read_version(spark, root), table)

    before = _bag(current("i94_immigration"))
    assert before == _bag(jobs.arrival_fact(spark, odd))

    def update():
        return refresh.monthly_update(spark, now, files, lists, ports, readings, "october", root)

    with monkeypatch.context() as stopped:
        stopped.setattr(warehouse, "state_visitor_summary", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            update()
    assert _bag(current("i94_immigration")) == before
    for _ in range(2):
        assert _bag(update()) == _bag(warehouse.state_visitor_summary(fact, cities))
        assert _bag(current("i94_immigration")) == _bag(fact) != before
        assert current("world_temperatures").count() == tables["temperatures"].count() + 7


def test_fact_layout_prunes_by_month(spark, odd, tmp_path, capsys):
    fact = jobs.arrival_fact(spark, odd)
    path = str(tmp_path / "layout")
    refresh.write_arrival_fact_layout(fact, path)
    back = refresh.read_arrival_fact_layout(spark, path)
    assert back.schema == schemas.ARRIVAL_FACT.schema
    assert _bag(back) == _bag(fact)
    one = back.where((F.col("i94yr") == 2016) & (F.col("i94mon") == 3))
    capsys.readouterr()
    one.explain(mode="formatted")
    plan = capsys.readouterr().out
    pruned = [line for line in plan.splitlines() if line.strip().startswith("PartitionFilters")]
    assert pruned and "i94yr" in pruned[0] and "i94mon" in pruned[0]
    assert _bag(one) == _bag(fact.where((F.col("i94yr") == 2016) & (F.col("i94mon") == 3)))
    folders = [d for d in os.listdir(path) if not d.startswith((".", "_"))]
    assert folders and all(d.startswith("i94yr=") for d in folders)
