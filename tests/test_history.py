"""History of complete lists, on small lists made up for the test."""

import datetime

from tern.plans.history import apply_list

DAYS = [datetime.date(2020, month, 1) for month in (1, 2, 3)]
LISTS = [
    [("a", 1), ("b", None), ("b", None)],
    [("a", 2), ("b", None), ("c", 3)],
    [("a", 1), (None, None)],
]
HISTORY = {
    ("a", 1, DAYS[0], DAYS[1]), ("a", 1, DAYS[2], None), ("a", 2, DAYS[1], DAYS[2]),
    ("b", None, DAYS[0], DAYS[2]), ("c", 3, DAYS[1], DAYS[2]), (None, None, DAYS[2], None),
}


def test_history_keeps_every_run_of_lists(spark):
    history = None
    for day, rows in zip(DAYS, LISTS):
        latest = spark.createDataFrame(rows, "ident string, size int")
        history = apply_list(history, latest, day)
    once, again = history.collect(), apply_list(history, latest, DAYS[2]).collect()
    assert len(once) == len(again) == len(HISTORY)
    assert set(map(tuple, once)) == set(map(tuple, again)) == HISTORY


def test_an_empty_list_ends_every_row(spark):
    history = apply_list(None, spark.createDataFrame(LISTS[0], "ident string, size int"), DAYS[0])
    ended = apply_list(history, spark.createDataFrame([], "ident string, size int"), DAYS[1])
    assert {row.valid_to for row in ended.collect()} == {DAYS[1]}
