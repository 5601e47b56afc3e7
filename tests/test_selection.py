"""Medians and most frequent values against plain counts, with a group or value that holds most rows."""

import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from tern.operators import selection


def test_medians_of_continuous_values(spark, tmp_path):
    rng = np.random.default_rng(2)
    rows = [("hot", float(v)) for v in rng.lognormal(0, 9, 30001)] + [("even", float(v)) for v in rng.normal(size=20000)]
    rows += [("common", 5.0)] * 9000 + [("common", float(v)) for v in rng.normal(5, 1e-9, 9000)]
    rows += [(None, 1.0), (None, 4.0), (None, None), ("one", -0.5), ("none", None), ("two", 2.0), ("two", 2.0), ("between", 1.0), ("between", 1.0), ("between", 2.0), ("between", 9.0)]
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    table = spark.createDataFrame(rows, "key string, value double")
    got = selection.narrowed_median(table, ["key"], "value", str(tmp_path / "medians"))
    assert dict(map(tuple, got.collect())) == {key: statistics.median(values) for key, values in groups.items()}
    assert selection.narrowed_median(table.limit(0), ["key"], "value", str(tmp_path / "empty")).count() == 0


@pytest.mark.parametrize("log_size", [5, 14])
@pytest.mark.parametrize("common", [0, 400])
def test_most_frequent_values_are_exact(spark, log_size, common):
    rows = [(f"rare{i}", None) for i in range(3000)] + [(None, i % 3) for i in range(3 * common)] + [("b", 1), ("a", 1)] * common
    counts = Counter(rows)
    last = ("￿", 99)
    order = sorted(counts, key=lambda row: (-counts[row], *[last[i] if v is None else v for i, v in enumerate(row)]))[:4]
    got = selection.frequent_top_k(spark.createDataFrame(rows, "name string, n int"), ["name", "n"], 4, log_size)
    assert [tuple(row) for row in got.orderBy("rank").collect()] == [(i + 1, *row, counts[row]) for i, row in enumerate(order)]
    assert selection.frequent_top_k(spark.createDataFrame([], "name string"), ["name"], 4, log_size).count() == 0
