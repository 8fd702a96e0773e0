"""Model-versus-baseline error comparison, checked against a plain Python computation."""

import datetime as dt
import math

from rakecast import schemas
from rakecast.operators import history as hi

D = [dt.date(2020, 12, d) for d in range(2, 6)]


def _rows(spark, rows):
    return spark.createDataFrame(rows, schemas.REPORT)


def _brute(rows):
    out = {}
    for r in set(rows):
        _, station, prev, ape = r[:4]
        good = ape is not None and math.isfinite(ape) and prev != 0.0
        n, s = out.get(station, (0, 0.0))
        out[station] = (n + good, s + (ape if good else 0.0))
    return {k: (n, s / n if n else None) for k, (n, s) in out.items()}


def test_compare_matches_brute_force(spark):
    nan = float("nan")
    model = [(D[0], "A", 10.0, 5.0, 1.0, 1.0, 1.0, 1.0, 1.0),
             (D[1], "A", 10.0, 15.0, 1.0, 1.0, 1.0, 1.0, 1.0),
             (D[1], "A", 10.0, 15.0, 1.0, 1.0, 1.0, 1.0, 1.0),  # exact repeat counts once
             (D[2], "A", 0.0, 100.0, 1.0, 1.0, 1.0, 1.0, 1.0),  # zero forecast is not scored
             (D[0], "B", 4.0, nan, 1.0, 1.0, 1.0, 1.0, 1.0),
             (D[1], "B", None, None, 1.0, 1.0, 1.0, 1.0, 1.0),
             (D[0], "M", 3.0, 2.0, 1.0, 1.0, 1.0, 1.0, 1.0)]
    naive = [(D[0], "A", 9.0, 8.0, 1.0, 1.0, 1.0, 1.0, 1.0),
             (D[1], "A", 9.0, 12.0, 1.0, 1.0, 1.0, 1.0, 1.0),
             (D[0], "B", 2.0, 30.0, 1.0, 1.0, 1.0, 1.0, 1.0),
             (D[0], "N", 2.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)]
    got = {r.station: r for r in hi.compare_accuracy(_rows(spark, model), _rows(spark, naive)).collect()}
    bm, bn = _brute(model), _brute(naive)
    assert set(got) == set(bm) | set(bn)
    for station, r in got.items():
        ms, mm = bm.get(station, (0, None))
        ns, nm = bn.get(station, (0, None))
        assert (r.model_scored, r.baseline_scored) == (ms, ns)
        assert (r.model_mape is None) == (mm is None) and (mm is None or math.isclose(r.model_mape, mm))
        assert (r.baseline_mape is None) == (nm is None) and (nm is None or math.isclose(r.baseline_mape, nm))
        assert r.model_better == (None if mm is None or nm is None else mm < nm)
    assert got["A"].model_better is False and got["B"].model_better is None
