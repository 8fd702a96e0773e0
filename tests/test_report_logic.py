"""Scoring yesterday's forecast: full, partial, repeated and empty history."""

import datetime as dt

from rakecast import schemas
from rakecast.operators import report as rp

R = dt.date(2020, 12, 1)
Y = dt.date(2020, 11, 30)


def _history(spark, rows):
    return spark.createDataFrame(rows, schemas.REPORT)


def _actuals(spark):
    return spark.createDataFrame([("A", 80), ("B", 0), ("C", 50)], "station string, actual long")


def test_empty_previous_day_gives_zeros(spark):
    h = _history(spark, [(dt.date(2020, 11, 28), "A", 1.0, 1.0, 5.0, 5.0, 5.0, 5.0, 5.0)])
    got = {r.station: (r.prev_forecast, r.ape) for r in rp.score_previous(_actuals(spark), h, R).collect()}
    assert got == {"A": (0.0, 0.0), "B": (0.0, 0.0), "C": (0.0, 0.0)}


def test_missing_station_and_repeats(spark):
    h = _history(spark, [(Y, "A", None, None, 70.0, 1.0, 1.0, 1.0, 1.0),
                         (Y, "A", None, None, 60.0, 1.0, 1.0, 1.0, 1.0),
                         (Y, "B", None, None, 3.0, 1.0, 1.0, 1.0, 1.0)])
    got = {r.station: (r.prev_forecast, r.ape) for r in rp.score_previous(_actuals(spark), h, R).collect()}
    assert got["A"] == (60.0, 25.0)
    assert got["B"] == (3.0, None)
    assert got["C"] == (None, None)


def test_report_columns_and_missing_forecast(spark):
    h = _history(spark, [])
    forecasts = spark.createDataFrame([("A", [1.0, 2.0, 3.0, 4.0, 5.0])], "station string, yhat array<double>")
    out = {r.station: r for r in rp.build_report(forecasts, _actuals(spark), h, R).collect()}
    assert out["A"].t4 == 5.0 and out["A"].run_date == R
    assert out["C"].t0 is None
    assert list(rp.build_report(forecasts, _actuals(spark), h, R).columns) == schemas.REPORT_COLUMNS
