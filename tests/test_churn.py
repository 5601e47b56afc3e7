"""Downgrade risks against the same model fitted by Newton's method in numpy."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timezone

import numpy as np
import pytest

from tern import jobs, schemas
from tern.plans import churn
from tern.sources import read_table

from .support import data_dir


def _expected(log):
    pages = defaultdict(Counter)
    for user, page, ts in log:
        if user:
            pages[user, datetime.fromtimestamp(ts / 1000, timezone.utc).strftime("%Y-%m")][page] += 1
    features = {key: [1.0, *[math.log1p(seen[page]) for page in churn.SIGNAL_PAGES]] for key, seen in pages.items()}
    past = [user for user, month in pages if month == "2018-10"]
    x = np.array([features[user, "2018-10"] for user in past])
    y = np.array([pages[user, "2018-11"]["Submit Downgrade"] > 0 if (user, "2018-11") in pages else False for user in past], float)
    weights, penalty = np.zeros(6), np.diag([0.0, 1, 1, 1, 1, 1])
    if 0 < y.sum() < len(y):
        for _ in range(60):
            p = 1 / (1 + np.exp(-x @ weights))
            weights -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (p - y) + penalty @ weights)
    else:
        weights[0] = math.inf if y.any() else -math.inf
    with np.errstate(over="ignore"):
        return {user: (seen["NextSong"], 1 / (1 + np.exp(-(weights[0] + np.dot(weights[1:], features[user, month][1:])))))
                for (user, month), seen in pages.items() if month == "2018-11"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_risks_equal_the_exact_optimum(spark, folder):
    got = {r["userId"]: (r["songs"], r["risk"]) for r in jobs.downgrade_risk(spark, data_dir(folder)).collect()}
    expected = _expected(read_table(spark, data_dir(folder), "listen_log").select("userId", "page", "ts").collect())
    assert got.keys() == expected.keys() and got
    for user, (songs, risk) in expected.items():
        assert got[user][0] == songs and got[user][1] == pytest.approx(risk, abs=1e-6)


# Events made up for the test.
def _log(spark, events):
    rows = [{"userId": user, "page": page, "ts": int(datetime(2018, month, 5, tzinfo=timezone.utc).timestamp() * 1000)} for user, page, month in events]
    return spark.createDataFrame(rows, schemas.LISTEN_LOG)


def test_equal_labels_and_nobody_to_learn_from(spark, tmp_path):
    stay = _log(spark, [("1", "NextSong", 10), ("2", "Error", 10), ("1", "NextSong", 11), ("", "NextSong", 11), (None, "Home", 11)])
    leave = _log(spark, [("1", "NextSong", 10), ("1", "Submit Downgrade", 11)])
    new = _log(spark, [("3", "NextSong", 11)])
    found = [churn.downgrade_risk(log, "2018-10-01", "2018-11-01", str(tmp_path / name)).collect()
             for name, log in (("stay", stay), ("leave", leave), ("new", new))]
    assert [[tuple(row) for row in rows] for rows in found] == [[("1", 1, 0.0)], [("1", 0, 1.0)], [("3", 1, None)]]
