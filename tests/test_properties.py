"""Property tests of the custom operators against plain-Python definitions."""

import statistics
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tern.operators.relational import count_flags_at_or_after, exact_median

KEYS = st.sampled_from(["a", "b", "", None])
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=st.lists(st.tuples(KEYS, st.one_of(st.none(), st.integers(-5, 40))), min_size=1, max_size=60))
def test_exact_median_property(spark, rows):
    df = spark.createDataFrame(rows, "k string, v int")
    got = {r.k: r.median for r in exact_median(df, ["k"], "v").collect()}
    groups = defaultdict(list)
    for k, v in rows:
        if v is not None:
            groups[k].append(v)
    assert got == {k: float(statistics.median(vs)) for k, vs in groups.items()}


@SETTINGS
@given(
    rows=st.lists(st.tuples(KEYS, st.one_of(st.none(), st.integers(0, 30)), st.integers(0, 1)),
                  min_size=1, max_size=60),
    width=st.integers(1, 12),
    strict=st.booleans(),
)
def test_count_flags_property(spark, rows, width, strict):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id int, k string, ts long, f int")
    got = {r.id: r.n for r in count_flags_at_or_after(df, ["k"], "ts", "f", "n", width, strict=strict).collect()}
    def after(t2, ts):
        # Descending order with NULLs last: a NULL comes after every value and ties with other NULLs.
        if ts is None:
            return t2 is not None if strict else True
        return t2 is not None and (t2 > ts if strict else t2 >= ts)

    for i, (k, ts, _) in enumerate(rows):
        want = sum(f for k2, t2, f in rows if k2 == k and after(t2, ts))
        assert got[i] == want
