"""Forecasters by station, refits from stored days, published versions and intervals, on small made-up series."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from rakecast import schemas
from rakecast.operators import day_sums as ds
from rakecast.operators import forecaster as fc
from rakecast.operators import series as se
from rakecast.operators import station_forecasters as sf
from rakecast.plans import station_jobs as sj
from rakecast.sources import versions

DAY = dt.timedelta(days=1)


def demands(spark, seed, first, days, stations="ABC"):
    """Demands of each day, some met a few days later."""
    rng, rows = np.random.default_rng(seed), []
    for k in range(days):
        for s in stations:
            for _ in range(rng.integers(0, 3)):
                raised = dt.datetime.combine(first + k * DAY, dt.time(9))
                met = raised + int(rng.integers(0, 5)) * DAY if rng.random() < 0.8 else None
                rows.append((f"D{len(rows)}", None, None, None, raised, None, met, "M", s, "CEMT", int(rng.integers(0, 9)), 1, "Z/D/B"))
    return spark.createDataFrame(rows, schemas.DEMAND)


def test_station_weights_have_the_least_sum_of_both_means(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(90, fc.INPUTS)).round(2)
    y = np.stack([x[:, 0] * (1 + np.arange(90) // 30) + k + rng.normal(size=90) for k in range(5)], 1)
    rows = [("ABC"[k // 30], "test" if k % 30 > 24 else "train", x[k].tolist(), y[k].tolist(), float(y[k, 0])) for k in range(90)] + [("idle", "test", x[0].tolist(), y[0].tolist(), 1.0)]
    samples = spark.createDataFrame(rows, "station string, part string, x array<double>, y array<double>, latest double")
    table = fc.products(samples.where("part = 'train'"))["train"]
    shared = fc.solve(table)
    got = {(r.station, r.step): r for r in sf.fit_stations(samples, table, shared).collect()}
    train, design = np.arange(90) % 30 <= 24, np.hstack([np.ones((90, 1)), x])
    assert len(got) == 20
    for s in range(3):
        own = np.arange(90) // 30 == s
        a, b, every = design[own & train], y[own & train], design[train]
        best = np.linalg.lstsq(np.vstack([a / 25**0.5, every / 75**0.5]), np.vstack([b / 25**0.5, every @ shared / 75**0.5]), rcond=None)[0]
        for k in range(5):
            r = got["ABC"[s], k]
            assert np.allclose([r.constant, *r.weights], best[:, k]) and (r.n_train, r.n_test) == (25, 5)
            unseen = own & ~train
            assert np.isclose(r.own_mse, np.mean((design[unseen] @ best[:, k] - y[unseen, k]) ** 2))
            assert np.isclose(r.shared_mse, np.mean((design[unseen] @ shared[:, k] - y[unseen, k]) ** 2))
            assert np.isclose(r.baseline_mse, np.mean((y[unseen, 0] - y[unseen, k]) ** 2))
    assert np.allclose([got["idle", 2].constant, *got["idle", 2].weights], shared[:, 2]) and got["idle", 2].n_train == 0


def test_refit_reads_only_new_days_and_equals_a_full_fit(spark, tmp_path):
    first = dt.date(2020, 1, 1)
    rows = demands(spark, 2, first, 60).unionByName(demands(spark, 3, first + 50 * DAY, 5, "N"))
    start, middle, last = first + 10 * DAY, first + 40 * DAY, first + 50 * DAY
    whole, step = str(tmp_path / "whole"), str(tmp_path / "step")
    ds.extend(spark, rows, whole, start, last)
    ds.extend(spark, rows, step, start, middle)
    # older demands are gone: only the ten days before a new run date are looked at
    recent = rows.where(F.col("raised_at") >= F.lit(str(middle - 9 * DAY)))
    late = rows.where((F.col("raised_at") < F.lit(str(middle - 9 * DAY))) & (F.col("met_at") >= F.lit(str(middle - 9 * DAY))))
    ds.extend(spark, recent.unionByName(late), step, start, last)
    ds.extend(spark, rows.limit(0), step, start, last)
    a, b = ds.load_sums(spark, whole), ds.load_sums(spark, step)
    assert a.first == b.first == start and all(np.array_equal(a.span(start + k * DAY, start + k * DAY), b.span(start + k * DAY, start + k * DAY)) for k in range(41))
    samples = fc.run_samples(se.dense_daily_flows(rows, first, first + 59 * DAY))
    direct = fc.products(samples.where(F.col("run_date").between(F.lit(start + DAY), F.lit(last))).withColumn("part", F.lit("p")))["p"]
    assert np.array_equal(a.span(start + DAY, last), direct)
    with pytest.raises(ValueError):
        a.span(first, last)


def test_readers_see_whole_versions_only(spark, tmp_path):
    root = str(tmp_path / "models")
    table = lambda v: spark.createDataFrame([(s, v) for s in "ABCDE"], "station string, value long")
    assert versions.versions(spark, root) == []
    with pytest.raises(ValueError):
        versions.load(spark, root)
    versions.publish(table(1), root, "2020-07-01")
    reader = versions.load(spark, root)
    (tmp_path / "models" / "2020-07-08").mkdir()  # a refresh that has not ended
    assert versions.versions(spark, root) == ["2020-07-01"]
    versions.publish(table(2), root, "2020-07-08")
    versions.publish(table(3), root, "2020-07-08")
    assert {r.value for r in reader.collect()} == {1} and {r.value for r in versions.load(spark, root).collect()} == {2}
    assert [tuple(r) for r in versions.load(spark, root, "2020-07-01", ["B", "x"]).collect()] == [("B", 1)]


def test_inactive_stations_keep_their_forecaster(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sj, "SERIES", ("2020-01-01", "2020-03-10"))
    monkeypatch.setattr(sj, "OLDEST", 30)
    rows = demands(spark, 4, dt.date(2020, 1, 1), 65, "AB").unionByName(demands(spark, 5, dt.date(2020, 1, 1), 40, "Q"))
    flows = se.daily_flows(rows, *sj.SERIES)
    samples, root = sj.samples_of(flows).cache(), str(tmp_path / "versions")
    sj.publish_version(spark, flows, samples, root, "2020-02-14")
    sj.publish_version(spark, flows, samples, root, "2020-02-28")
    old, new = ({r.station: r for r in versions.load(spark, root, v).collect()} for v in ("2020-02-14", "2020-02-28"))
    assert {s: r.fitted_on.day for s, r in new.items()} == {"A": 28, "B": 28, "Q": 14}
    assert new["Q"] == old["Q"] and new["A"].steps != old["A"].steps


def test_intervals_use_the_latest_known_errors(spark, monkeypatch):
    monkeypatch.setattr(sj, "ERRORS", 9)
    monkeypatch.setattr(sj, "RANK", 8)
    rng = np.random.default_rng(6)
    y = rng.integers(0, 50, (40, 5)).astype(float)
    first = dt.date(2020, 5, 1)
    rows = [(s, first + k * DAY, [float(k)] * fc.INPUTS, (y[k] * (1 + n)).tolist()) for n, s in enumerate("AB") for k in range(40)]
    samples = spark.createDataFrame(rows, "station string, run_date date, x array<double>, y array<double>")
    weights = np.zeros((1 + fc.INPUTS, 5))
    weights[0], weights[1] = 7, 0.5
    got = sj.with_intervals(samples, weights)
    for r in got.collect():
        k, n = (r.run_date - first).days, "AB".index(r.station)
        guess = lambda j: 7 + 0.5 * j
        known = sorted(abs(y[j, r.step] * (1 + n) - guess(j)) for j in range(k - r.step - 9, k - r.step) if j >= 0)
        assert r.forecast == guess(k) and r.actual == y[k, r.step] * (1 + n)
        assert r.half_width == (known[7] if len(known) >= 8 else None)
    assert {r.step for r in sj.coverage(got).collect() if r.inside > 0.6} == set(range(5))
