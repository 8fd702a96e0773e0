"""Features of many daily runs built at once equal those of each run built alone;
scoring consecutive runs uses the day before's first step."""

import datetime as dt

from pyspark.sql import functions as F

from rakecast.functions.dates import run_window
from rakecast.operators import backlog as bl
from rakecast.operators import report as rp
from rakecast.operators import series as se
from rakecast.plans import report_jobs as rj
from rakecast.plans.extract_jobs import demand_table
from tests.helpers import rows_of

START, END = dt.date(2020, 12, 1), dt.date(2020, 12, 4)


def test_run_date_features_equal_each_run_alone(spark, small_dir):
    flows = rj.sparse_flows(spark, demand_table(spark, small_dir), run_window(START)[0], run_window(END)[1],
                            "test_flows")
    got = bl.run_date_features(flows, START, END)
    alone = None
    day = START
    while day <= END:
        lo, hi = run_window(day)
        one = bl.build_features_from_flows(se.densify(flows, lo, hi)).withColumn("run_date", F.lit(day))
        alone = one if alone is None else alone.unionByName(one)
        day += dt.timedelta(days=1)
    cols = ["run_date", "station", "day", *bl.FEATURE_COLUMNS]
    assert rows_of(got.select(*cols)) == rows_of(alone.select(*cols))


def test_score_consecutive(spark):
    d1, d2, d3 = START, START + dt.timedelta(days=1), START + dt.timedelta(days=2)
    forecasts = spark.createDataFrame(
        [(d1, "A", [10.0] * 5), (d2, "A", [20.0] * 5), (d3, "A", None), (d1, "B", None), (d2, "B", [4.0] * 5)],
        "run_date date, station string, yhat array<double>")
    actuals = spark.createDataFrame(
        [(d1, "A", 9), (d2, "A", 8), (d3, "A", 25), (d1, "B", 1), (d2, "B", 0), (d3, "B", 5), (d3, "C", 7)],
        "run_date date, station string, actual long")
    got = {(r.run_date, r.station): r for r in rp.score_consecutive(forecasts, actuals, d1).collect()}
    assert set(got) == {(d2, "A"), (d3, "A"), (d2, "B"), (d3, "B"), (d3, "C")}
    assert (got[(d2, "A")].prev_forecast, got[(d2, "A")].ape) == (10.0, 25.0)
    assert (got[(d3, "A")].prev_forecast, got[(d3, "A")].ape, got[(d3, "A")].t0) == (20.0, 20.0, None)
    assert (got[(d2, "B")].prev_forecast, got[(d2, "B")].ape) == (None, None)
    assert (got[(d3, "B")].prev_forecast, got[(d3, "B")].ape) == (4.0, 20.0)
    assert got[(d3, "C")].prev_forecast is None
