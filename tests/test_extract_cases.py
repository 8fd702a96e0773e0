"""Hand-worked cases of the extract and of a stopped backfill; all demands and stations are made up for the test."""

import datetime as dt
import os

from rakecast import schemas
from rakecast.operators import extract as ex
from rakecast.plans.report_jobs import backfill_naive_reports

D = dt.datetime
STATIONS = [("A", "Z", "D", "Alpha", None), ("B", "Z", None, "Beta", None)]


def header(demand_id, origin="A", expires=None, gauge=1, raised=D(2020, 5, 1), serving="A"):
    return (demand_id, "BOX", None, None, raised, None, None, "N", origin, serving, "CEMT", 7, gauge, expires)


def extracted(spark, live, legs, archived=()):
    headers = spark.createDataFrame(live, schemas.HEADER)
    if archived:
        headers = ex.union_archives(headers, spark.createDataFrame(list(archived), schemas.HEADER))
    out = ex.extract_demand(headers, spark.createDataFrame(legs, schemas.LEGS), spark.createDataFrame(STATIONS, schemas.STATIONS),
                            "2020-05-01", "2020-05-31", "2020-06-01")
    return sorted((r.demand_id, r.leg_no, r.station, r.destination, r.qty) for r in out.collect())


def test_legs_and_stations(spark):
    live = [header("no leg"), header("two legs"), header("unknown origin", origin="X"), header("unknown destination"), header("served", serving="S")]
    legs = [("two legs", 1, "A", 5), ("two legs", 2, "B", 5), ("unknown origin", 1, "B", 5), ("unknown destination", 1, "X", 5), ("served", 1, "B", None)]
    assert extracted(spark, live, legs) == [("served", 1, "Z/D/S/A", "Z//B", 7), ("two legs", 1, "Z/D/A", "Z/D/A", 7), ("two legs", 2, "Z/D/A", "Z//B", 7)]


def test_expiry_gauge_and_raise_window(spark):
    live = [header("day before", expires=D(2020, 5, 31, 23, 59, 59)), header("same day", expires=D(2020, 6, 1)), header("never"),
            header("other gauge", gauge=2), header("no gauge", gauge=None), header("last second", raised=D(2020, 5, 31, 23, 59, 59)),
            header("too late", raised=D(2020, 6, 1)), header("too early", raised=D(2020, 4, 30, 23, 59, 59))]
    got = extracted(spark, live, [(h[0], 1, "B", 5) for h in live])
    assert [r[0] for r in got] == ["last second", "never", "same day"]


def test_a_demand_in_both_tables_counts_twice(spark):
    assert len(extracted(spark, [header("both")], [("both", 1, "B", 5)], archived=[header("both")])) == 2


def test_stopped_backfill_goes_on_where_it_ended(spark, small_dir, tmp_path):
    stopped, whole = str(tmp_path / "stopped"), str(tmp_path / "whole")
    files = lambda day: sorted(os.listdir(f"{stopped}/history/run_date={day}"))
    backfill_naive_reports(spark, small_dir, "2020-12-01", "2020-12-02", stopped).count()
    before = files("2020-12-01"), files("2020-12-02")
    rows = lambda work: sorted(map(repr, backfill_naive_reports(spark, small_dir, "2020-12-01", "2020-12-04", work).collect()))
    assert rows(stopped) == rows(whole)
    assert (files("2020-12-01"), files("2020-12-02")) == before
