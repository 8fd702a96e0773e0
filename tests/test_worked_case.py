"""A hand-worked twelve-day case: both backlogs, totals, extrema, samples and labels."""

import datetime as dt

import pytest

from rakecast import schemas
from rakecast.functions.labels import origin_label
from rakecast.functions.metrics import abs_pct_error
from rakecast.operators import backlog as bl
from rakecast.operators import samples as sm

D = dt.datetime

# Made-up demand rows for two stations; each row exercises one rule.
ROWS = [
    ("A", "CEMT", D(2019, 12, 30), D(2020, 1, 1), 30),   # floor on the first row
    ("A", "CEMT", D(2020, 1, 1), D(2020, 1, 3), 10),     # first day included
    ("A", "CEMT", D(2020, 1, 2), D(2020, 1, 5), 40),     # two demands on one day
    ("A", "CEMT", D(2020, 1, 2), None, 5),               # never met
    ("A", "CEMT", D(2019, 12, 31), D(2020, 1, 5), 25),   # floor in mid-series
    ("A", "CEMT", D(2020, 1, 6), D(2020, 1, 6), 20),     # met the same day
    ("A", "CEMT", D(2020, 1, 7), D(2020, 1, 10), 60),    # a new peak reaches the maximum a day late
    ("A", "CEMT", D(2020, 1, 9), D(2020, 1, 15), 15),    # met after the window
    ("A", "CEMT", D(2020, 1, 11), D(2020, 1, 12), 8),    # met on the last day
    ("A", "CEMT", D(2020, 1, 12, 23, 59, 59), None, 2),  # last second included
    ("A", "COAL", D(2020, 1, 4), D(2020, 1, 5), 99),     # filtered out
    ("B", "CEMT", D(2019, 6, 1), D(2019, 6, 2), 7),      # twelve all-zero rows
]

DEMAND = [10, 45, 0, 0, 0, 20, 60, 0, 15, 0, 8, 2]
MET = [30, 0, 10, 0, 65, 20, 0, 0, 0, 60, 0, 8]
SIGNED = [-20, 25, 15, 15, -50, -50, 10, 10, 25, -35, -27, -33]
SIGNED_TOTAL = [10, 25, 25, 15, 15, -30, 10, 10, 25, 25, -27, -25]
SIGNED_MAX = [10, 25, 25, 25, 25, 25, 25, 25, 15, 25, 25, 25]
SIGNED_MIN = [10, 10, 10, 10, 10, 10, -30, -30, -30, -30, -30, -27]
FLOORED = [0, 45, 35, 35, 0, 0, 60, 60, 75, 15, 23, 17]
FLOORED_TOTAL = [10, 45, 45, 35, 35, 20, 60, 60, 75, 75, 23, 25]
FLOORED_MAX = [10, 45, 45, 45, 45, 45, 45, 60, 60, 75, 75, 75]
FLOORED_MIN = [10, 10, 10, 10, 10, 10, 20, 20, 20, 20, 20, 23]


@pytest.fixture(scope="module")
def demand(spark):
    full = [(None, None, None, None, r, None, m, None, s, c, q, 1, None) for s, c, r, m, q in ROWS]
    return spark.createDataFrame(full, schemas.DEMAND)


def _series(df, station):
    return [r for r in df.where(df.station == station).orderBy("day").collect()]


@pytest.mark.parametrize("floor", [False, True])
def test_features(demand, floor):
    f = bl.build_features(demand, "2020-01-01", "2020-01-12", floor=floor)
    a = _series(f, "A")
    assert [r.demand for r in a] == DEMAND
    assert [r.met for r in a] == MET
    assert [r.close for r in a] == (FLOORED if floor else SIGNED)
    assert [r.total for r in a] == (FLOORED_TOTAL if floor else SIGNED_TOTAL)
    assert [r.max_total for r in a] == (FLOORED_MAX if floor else SIGNED_MAX)
    assert [r.min_total for r in a] == (FLOORED_MIN if floor else SIGNED_MIN)
    b = _series(f, "B")
    assert len(b) == 12 and all(r.demand == r.met == r.close == r.total == 0 for r in b)


def test_samples(demand):
    f = bl.build_features(demand, "2020-01-01", "2020-01-12", floor=False).where("station = 'A'")
    strict = {r.day.day - 1: r for r in sm.training_samples(f, "strict").collect()}
    padded = {r.day.day - 1: r for r in sm.training_samples(f, "padded").collect()}
    assert sorted(strict) == [5, 6, 7]
    assert sorted(padded) == [5, 6, 7, 8, 9, 10]
    assert strict[5].x == [[10, -20, 10, 10], [25, 25, 25, 10], [25, 15, 25, 10], [15, 15, 25, 10],
                           [15, -50, 25, 10]]
    assert strict[5].y == [-30, 10, 10, 25, 25]
    assert strict[7].y == [10, 25, 25, -27, -25]
    assert padded[7].y == [10, 25, 25, -27, 10]
    assert padded[8].y == [25, 25, -27, 10, 25]
    assert padded[9].y == [25, -27, 10, 25, 25]
    assert padded[10].y == [-27, 10, 25, 25, -27]


def test_short_series_sample_counts(demand):
    nine = bl.build_features(demand, "2020-01-01", "2020-01-09", floor=False)
    ten = bl.build_features(demand, "2020-01-01", "2020-01-10", floor=False)
    assert sm.training_samples(nine, "strict").count() == 0
    assert sm.training_samples(ten, "strict").groupBy("station").count().collect()[0]["count"] == 1


def test_origin_labels(spark):
    rows = [("Z", "D", "A", "A"), ("Z", "D", "A", "S"), ("Z", "D", "A", None), (None, "D", "A", "A")]
    df = spark.createDataFrame(rows, "zone string, division string, code string, serving string")
    got = [r[0] for r in df.select(origin_label(df.zone, df.division, df.code, df.serving)).collect()]
    assert got == ["Z/D/A", "Z/D/S/A", "Z/D//A", "/D/A"]


def test_abs_pct_error(spark):
    df = spark.createDataFrame([(80, 60.0), (0, 5.0), (-20, 10.0)], "a long, p double")
    got = [r[0] for r in df.select(abs_pct_error(df.a, df.p)).collect()]
    assert got == [25.0, None, -150.0]
