"""The visitor dashboard over several deliveries, made up for the tests."""

import datetime

import pytest

from tern.plans import dashboard, versions

DAY, LATER = datetime.date(2016, 3, 31), datetime.date(2016, 4, 1)
FIRST = [(1, "TX", 2, DAY, 1), (1, "TX", 2, DAY, 1), (2, "TX", 2, DAY, 3), (3, None, 1, None, None), (4, "NY", 2, LATER, 1)]
SECOND = [(1, "TX", 2, DAY, 1), (2, "FL", 2, DAY, 3), (3, None, 1, None, 5), (4, "NY", 2, LATER, 1), (None, "NY", None, LATER, 2)]


def _fact(spark, rows):
    return spark.createDataFrame(rows, "cicid int, i94addr string, i94visa smallint, arrdate date, count smallint")


def _rows(frame):
    return {tuple(row) for row in frame.collect()}


def test_a_delivery_changes_only_what_it_touches(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "dashboard")
    assert dashboard.dashboard(spark, root).count() == 0
    first = dashboard.take_delivery(spark, _fact(spark, FIRST), root)
    assert _rows(first) == {("TX", 2, DAY, 0, 3, 0, 5), (None, 1, None, 0, 1, 0, 0), ("NY", 2, LATER, 0, 1, 0, 1)}
    old = _rows(dashboard.dashboard(spark, root))
    with monkeypatch.context() as stopped:
        stopped.setattr(versions, "write_new_file", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            dashboard.take_delivery(spark, _fact(spark, SECOND), root)
    assert _rows(dashboard.dashboard(spark, root)) == old
    second = dashboard.take_delivery(spark, _fact(spark, SECOND), root)
    assert _rows(second) == {
        ("TX", 2, DAY, 3, 1, 5, 1), ("FL", 2, DAY, 0, 1, 0, 3), (None, 1, None, 1, 1, 0, 5), ("NY", None, LATER, 0, 1, 0, 2)}
    assert dashboard.take_delivery(spark, _fact(spark, SECOND), root).count() == 0
    fresh = str(tmp_path / "fresh")
    dashboard.take_delivery(spark, _fact(spark, SECOND), fresh)
    assert _rows(dashboard.dashboard(spark, root)) == _rows(dashboard.dashboard(spark, fresh))


def test_months_without_changes_keep_their_files_and_empty_deliveries_clear_all(spark, tmp_path):
    root = str(tmp_path / "dashboard")
    dashboard.take_delivery(spark, _fact(spark, FIRST), root)
    before = versions.read_version(spark, root).parts["visitor_dashboard"]
    dashboard.take_delivery(spark, _fact(spark, FIRST[1:]), root)
    after = versions.read_version(spark, root).parts["visitor_dashboard"]
    assert {month for month in after if after[month] != before[month]} == {"month=2016-03"}
    assert dashboard.take_delivery(spark, _fact(spark, []), root).count() == 3
    assert dashboard.dashboard(spark, root).count() == 0
