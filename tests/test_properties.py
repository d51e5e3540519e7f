"""Laws of the Type 2 history on random small inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.operators import scd2

DAY0 = dt.date(2026, 1, 1)
VALUES = st.sampled_from(["a", "b", "", None])
SCHEMA = "d date, k int, v string"

# Each day: a set of keys (0-4) with a value each; values include '' and NULL.
days_strategy = st.lists(st.dictionaries(st.integers(0, 4), VALUES, max_size=5),
                         min_size=1, max_size=4)


def sort_rows(rows):
    return sorted(rows, key=lambda t: tuple((v is None, v) for v in t))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(days_strategy)
def test_merges_keep_type2_laws_and_replay_agrees(spark, days):
    dates = [DAY0 + dt.timedelta(days=i + 1) for i in range(len(days))]
    rows = [(d, k, v) for d, day in zip(dates, days) for k, v in day.items()]
    sources = spark.createDataFrame(rows, SCHEMA)
    empty = spark.createDataFrame([], "k int, v string, valid_from_uda date, valid_to_uda date, "
                                      "is_current_uda boolean")
    history = empty
    for d in dates:
        history = scd2.merge(history, sources.where(sources.d == d).drop("d"), ["k"], d) \
            .checkpoint(eager=True)
    got = [tuple(r) for r in history.collect()]
    # at most one current row per key, and it holds the key's latest value
    current = {}
    for k, v, start, end, flag in got:
        if flag:
            assert k not in current
            current[k] = v
        assert flag == (end is None)
    latest = {}
    for day in days:
        latest.update(day)
    assert current == latest
    # a key's ranges never overlap
    by_key = {}
    for k, v, start, end, flag in got:
        by_key.setdefault(k, []).append((start, end or dt.date.max))
    for spans in by_key.values():
        spans.sort()
        for (s1, e1), (s2, e2) in zip(spans, spans[1:]):
            assert e1 < s2
    rebuilt, _ = scd2.replay(empty, sources, ["k"], "d")
    assert sort_rows(tuple(r) for r in rebuilt.collect()) == sort_rows(got)
