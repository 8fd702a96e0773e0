"""Daily runs from changes equal runs built anew from all rows known on their date."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from rakecast.functions.dates import run_window
from rakecast.operators import backlog as bl
from rakecast.operators import forecaster as fc
from rakecast.operators import known_flows as kf
from rakecast.operators import report as rp
from rakecast.operators import samples as sm
from rakecast.plans import daily_jobs, feature_jobs
from rakecast.sources import tables
from rakecast.sources.history_store import read_history
from tests.helpers import norm

DAYS = [dt.date(2020, 12, 1) + dt.timedelta(days=k) for k in range(31)]


def compared(df):
    return sorted(tuple(norm(round(v, 4) if isinstance(v, float) else v) for v in r) for r in df.collect())


@pytest.mark.parametrize("calls", [("2020-12-04",), ("2020-12-01", "2020-12-03", "2020-12-03", "2020-12-04")])
def test_each_run_equals_one_from_scratch(spark, small_dir, tmp_path, calls):
    weights = np.linspace(0.1, 0.9, (1 + fc.INPUTS) * 5).reshape(-1, 5)
    fc.save_forecaster(spark, weights, f"{tmp_path}/forecaster")
    for day in calls:
        path = daily_jobs.run_until(spark, small_dir, day, str(tmp_path))
    got = read_history(spark, path)
    rows = feature_jobs.cemt_rows(spark, small_dir).cache()
    history = tables.history(spark, small_dir).where("run_date < '2020-12-01'")
    for day in DAYS[:4]:
        features = bl.build_features(rows.where(F.col("raised_at") < F.lit(day)), *run_window(day))
        report = rp.build_report(fc.forecast(sm.latest_window(features), weights), sm.actual_total(features), history, day).cache()
        mine = compared(got.where(F.col("run_date") == F.lit(day)))
        assert mine and mine == compared(report)
        history = report


def test_only_new_rows_are_read_and_late_ones_correct_past_days(spark, tmp_path):
    row = lambda s, raised, met, q: (s, "CEMT", dt.datetime(2020, 5, raised, 8), met and dt.datetime(2020, 5, met, 8), q)
    schema = "station string, commodity string, raised_at timestamp_ntz, met_at timestamp_ntz, qty bigint"
    old = [row("A", 1, 12, 5), row("A", 11, None, 3)]
    late = [row("A", 13, 11, 2), row("B", 14, None, 9)]  # met before it was raised; a new station
    store, first = str(tmp_path / "known"), dt.date(2020, 5, 12)
    kf.extend(spark, spark.createDataFrame(old, schema), store, first, first)
    # of the old demands, only the one met since then is there any more
    kf.extend(spark, spark.createDataFrame([old[0], *late], schema), store, first, dt.date(2020, 5, 15))
    kf.extend(spark, spark.createDataFrame([row("C", 1, 2, 9)], schema), store, first, dt.date(2020, 5, 15))
    flows = kf.known_flows(spark, store, first, dt.date(2020, 5, 15))
    found = {(r.run_date.day, r.station, r.day.day): (r.demand, r.met) for r in bl.run_date_features(flows, first, dt.date(2020, 5, 15)).collect() if r.demand or r.met}
    a = {(r, "A", 11): (3, 2 if r > 13 else 0) for r in range(12, 16)} | {(r, "A", 12): (0, 5) for r in range(13, 16)} | {(r, "A", 13): (2, 0) for r in range(14, 16)}
    assert found == a | {(15, "B", 14): (9, 0)}
    stations = {(r.known_on.day, r.station) for r in flows.where("day is null").collect()}
    assert {s for _, s in stations} == {"A", "B"} and min(k for k, s in stations if s == "B") == 15
