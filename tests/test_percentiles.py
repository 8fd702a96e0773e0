"""Approximate percentiles stay within one percent of the days in rank and return real totals."""

import math

from rakecast.plans import feature_jobs


def test_percentile_ranks(spark, small_dir):
    approx = {r.station: r for r in feature_jobs.total_demand_percentiles(spark, small_dir).collect()}
    totals = {}
    for r in feature_jobs.features(spark, small_dir).select("station", "total").collect():
        totals.setdefault(r.station, []).append(r.total)
    for station, values in totals.items():
        values.sort()
        n = len(values)
        got = approx[station]
        assert got.n_days == n == 275
        for q, v in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n
