"""Versions of the published warehouse, and SQL over them while it is refreshed."""

import datetime

import pytest

from tern import jobs, schemas
from tern.plans import versions, views
from tern.session import list_names

from .support import data_dir


def _store(spark, folder, table, rows):
    """A table made up for the test: every column but the first is NULL."""
    schema = versions.PUBLISHED_TABLES[table].schema
    spark.createDataFrame([(row, *[None] * (len(schema) - 1)) for row in rows], schema).write.parquet(folder)
    return folder


@pytest.fixture
def published(spark, tmp_path):
    root = str(tmp_path / "wh")
    empty = {t: {"all": _store(spark, f"{root}/{t}", t, [])} for t in versions.PUBLISHED_TABLES}
    parts = empty | {"airport_codes": {p: _store(spark, f"{root}/airports-{p}", "airport_codes", rows) for p, rows in (("a", ["A", "A"]), ("b", ["B"]))}}
    return root, parts, versions.publish(spark, root, parts, None)


def _airports(spark, version):
    return sorted(r.ident for r in versions.table(spark, version, "airport_codes").collect())


def test_all_tables_switch_at_once_and_go_back(spark, published, monkeypatch):
    root, parts, first = published
    new = parts | {"airport_codes": {"a": parts["airport_codes"]["a"], "b": _store(spark, f"{root}/airports-c", "airport_codes", ["C", "D", "A"])}}
    with monkeypatch.context() as stopped:
        stopped.setattr(versions, "write_new_file", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            versions.publish(spark, root, new, first)
    assert versions.read_version(spark, root) == first
    second = versions.publish(spark, root, new, first)
    assert versions.read_version(spark, root) == second
    assert _airports(spark, first) == ["A", "A", "B"] and _airports(spark, second) == ["A", "A", "A", "C", "D"]
    row = versions.changes(spark, first, second, {"airport_codes": "airport"}).first()
    assert tuple(row) == ("airport", 3, 5, 1, 3)
    assert tuple(versions.changes(spark, first, first, {"airport_codes": "airport"}).first()) == ("airport", 3, 3, 0, 0)
    assert _airports(spark, versions.restore(spark, root, 1)) == ["A", "A", "B"]
    assert versions.numbers(spark, root) == [1, 2, 3]


def test_two_runs_cannot_publish_the_same_version(spark, published):
    root, parts, first = published
    versions.publish(spark, root, parts, first)
    with pytest.raises(Exception, match="exist"):
        versions.publish(spark, root, parts, first)
    assert versions.numbers(spark, root) == [1, 2]


def test_refresh_works_while_tables_are_named(spark, capsys):
    folder = data_dir("odd")
    views.register_views(spark, folder)
    first = jobs.analyst_sql_report(spark, folder)
    rows = first.collect()
    assert rows and all(r.records == r.fact_records for r in rows)
    capsys.readouterr()
    first.explain()
    assert "Python" not in capsys.readouterr().out
    assert spark.sql("SELECT count(*) FROM us_state_visitor_demographics").first()[0] > 0


def test_rules_in_sql_equal_those_in_python(spark):
    spark.createDataFrame([("state", "PA", "x"), ("state", "99", "x"), ("mode", "QQ", "x")], schemas.CODE_LISTS).createOrReplaceTempView("code_lists")
    views.register_functions(spark)
    views.add_function(spark, "nights(a DATE, b DATE) RETURNS INT", "datediff(b, a)")
    row = spark.sql("""
        SELECT sas_date(20454.0D), compact_date('20160229'), compact_date('20160230'), admitted_until(' 02292016'), admitted_until('12319999'),
               admitted_until('D/S'), region_suffix('BR-U-A'), signed_degrees('12.50N', 'N'), signed_degrees('12.50n', 'N'), signed_degrees('x', 'N'),
               nights(DATE'2016-01-01', DATE'2016-01-04')""").first()
    leap = datetime.date(2016, 2, 29)
    assert tuple(row) == (datetime.date(2016, 1, 1), leap, None, leap, None, None, "U-A", 12.5, -12.5, None, 3)
    states = spark.sql("SELECT s, listed_state(s) FROM VALUES ('PA'), ('QQ'), (NULL) AS t(s)").collect()
    assert sorted(map(tuple, states), key=repr) == [("PA", "PA"), ("QQ", "99"), (None, "99")]


def test_no_version_gives_empty_tables(spark, tmp_path):
    assert versions.read_version(spark, str(tmp_path)) is None and list_names(spark, str(tmp_path / "none")) == []
    assert all(df.count() == 0 for df in views.published_tables(spark, str(tmp_path)).values())
