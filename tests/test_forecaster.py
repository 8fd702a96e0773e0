"""The shared forecaster: samples, an exact solution, and daily runs that continue their history."""

import datetime as dt
import os

import numpy as np

from rakecast.operators import backlog as bl
from rakecast.operators import forecaster as fc
from rakecast.operators import samples as sm
from rakecast.operators.series import densify
from rakecast.plans.model_jobs import daily_run, stored_forecaster
from rakecast.sources.history_store import read_history


def test_samples_equal_the_windows_of_daily_runs(spark):
    rng = np.random.default_rng(1)
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=k) for k in range(24)]
    rows = [(s, d, int(rng.integers(0, 9)), int(rng.integers(0, 9))) for s in "AB" for d in days if rng.random() < 0.6]
    flows = spark.createDataFrame(rows + [("idle", None, 0, 0)], "station string, day date, demand long, met long")
    got = {(r.station, r.run_date): r for r in fc.run_samples(densify(flows, days[0], days[-1])).collect()}
    keys = ["run_date", "station"]
    features = bl.run_date_features(flows, "2020-01-11", "2020-01-25", floor=True)
    seen = {(r.station, r.run_date): r.x for r in sm.latest_window(features, keys=keys).collect()}
    last = {(r.station, r.run_date): r.actual for r in sm.actual_total(features, keys=keys).collect()}
    assert {k[1] for k in got} == {dt.date(2020, 1, 11) + dt.timedelta(days=k) for k in range(10)} and len(got) == 30
    for (station, day), r in got.items():
        assert r.x == [v for vector in seen[station, day] for v in vector] and r.latest == last[station, day]
        assert r.y == [last[station, day + dt.timedelta(days=k + 1)] for k in range(5)]


def test_exact_line_is_found_and_errors_are_right(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(0, 50, (300, fc.INPUTS)).astype(float)
    y = np.stack([3 + k + 2 * x[:, 0] - x[:, 7] for k in range(5)], 1)
    y[:, 4] += rng.normal(size=300)
    rows = [("all", a.tolist(), b.tolist(), float(a[0])) for a, b in zip(x, y, strict=True)]
    sums = fc.products(spark.createDataFrame(rows, "part string, x array<double>, y array<double>, latest double").repartition(3))["all"]
    weights = fc.solve(sums)
    assert np.allclose(weights[[0, 1, 8], 0], [3, 2, -1]) and np.allclose(np.delete(weights[:, 0], [0, 1, 8]), 0, atol=1e-8)
    design = np.hstack([np.ones((300, 1)), x])
    best = np.linalg.lstsq(design, y, rcond=None)[0]
    model, last = fc.errors(sums, weights)[4]
    assert np.allclose(weights, best) and np.isclose(model, np.mean((y[:, 4] - design @ best[:, 4]) ** 2)) and np.isclose(last, np.mean((y[:, 4] - x[:, 0]) ** 2))
    windows = spark.createDataFrame([("A", x[0].reshape(5, 4).tolist())], "station string, x array<array<double>>")
    assert np.allclose(fc.forecast(windows, weights).first().yhat, design[0] @ best)


def test_each_run_scores_the_one_before_and_writes_only_its_day(spark, small_dir, tmp_path):
    work = str(tmp_path)
    fc.save_forecaster(spark, np.full((1 + fc.INPUTS, 5), 0.5), f"{work}/forecaster")
    files = lambda day: sorted(os.listdir(f"{work}/history/run_date={day}"))
    history = daily_run(spark, small_dir, "2020-12-30", work)
    first, older = files("2020-12-30"), files("2020-12-29")
    daily_run(spark, small_dir, "2020-12-31", work)
    rows = read_history(spark, history)
    before = {r.station: r.t0 for r in rows.where("run_date = '2020-12-30'").collect()}
    after = rows.where("run_date = '2020-12-31'").collect()
    assert after and all(r.prev_forecast == before[r.station] for r in after)
    assert files("2020-12-30") == first and files("2020-12-29") == older
    n = rows.count()
    daily_run(spark, small_dir, "2020-12-31", work)
    assert read_history(spark, history).count() == n


def test_unfinished_forecaster_is_fitted_anew(spark, small_dir, tmp_path):
    (tmp_path / "f").mkdir()
    weights = stored_forecaster(spark, small_dir, str(tmp_path / "f"))
    assert weights.shape == (21, 5) and np.array_equal(stored_forecaster(spark, small_dir, str(tmp_path / "f")), weights)
