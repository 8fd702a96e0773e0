"""The closed-form floored backlog equals the day-by-day recursion, and its laws hold."""

import datetime as dt

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rakecast.operators import backlog as bl

flows = st.lists(st.lists(st.tuples(st.integers(0, 60), st.integers(0, 60)), min_size=1, max_size=30),
                 min_size=1, max_size=12)


def _recursion(series, floor):
    close, out = 0, []
    for demand, met in series:
        nxt = close + demand - met
        close = max(0, nxt) if floor else nxt
        out.append(close)
    return out


@settings(max_examples=6, deadline=None)
@given(flows)
def test_closed_form_matches_recursion(spark, data):
    start = dt.date(2020, 1, 1)
    rows = [(f"S{k}", start + dt.timedelta(days=i), d, m) for k, series in enumerate(data)
            for i, (d, m) in enumerate(series)]
    df = spark.createDataFrame(rows, "station string, day date, demand long, met long").repartition(3)
    both = bl.floored_and_signed(df).collect()
    got = {}
    for r in both:
        got.setdefault(r.station, []).append((r.day, r.close, r.signed_close))
    for k, series in enumerate(data):
        days = sorted(got[f"S{k}"])
        floored = [c for _, c, _ in days]
        signed = [s for _, _, s in days]
        assert floored == _recursion(series, True)
        assert signed == _recursion(series, False)
        assert all(f >= max(0, s) for f, s in zip(floored, signed))
        assert signed[-1] == sum(d for d, _ in series) - sum(m for _, m in series)


def test_features_ignore_row_order_and_partitioning(spark, small_dir):
    from rakecast.plans.extract_jobs import demand_table

    demand = demand_table(spark, small_dir)
    a = bl.build_features(demand, "2020-04-01", "2020-06-30").collect()
    b = bl.build_features(demand.repartition(7).orderBy("qty"), "2020-04-01", "2020-06-30").collect()
    assert sorted(a) == sorted(b)
    days = (dt.date(2020, 6, 30) - dt.date(2020, 4, 1)).days + 1
    assert len(a) == len({r.station for r in a}) * days
    assert all(r.total >= r.demand for r in a)


@pytest.mark.parametrize("slice_days", [1, 3, 10, 1000])
def test_slices_give_the_same_backlog(spark, slice_days):
    rng = np.random.default_rng(slice_days)
    rows = [(s, dt.date(2020, 1, 1) + dt.timedelta(days=k), int(rng.integers(0, 9)), int(rng.integers(0, 12 if k < 40 else 8))) for s in ("A", "B", None) for k in range(90)]
    dense = spark.createDataFrame(rows, "station string, day date, demand long, met long")
    want = bl.floored_and_signed(dense)
    got = bl.sliced_backlog(dense, slice_days)
    assert got.columns == want.columns and sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
