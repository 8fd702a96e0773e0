"""Flat-file validation, CSV and text round trips, and the rerun-safe history append."""

import datetime as dt
import math

from rakecast import schemas
from rakecast.sources import extract_file as xf
from rakecast.sources import files, history_store

COLS = schemas.DEMAND_COLUMNS


def _text_row(**kw):
    base = dict(demand_id="D1", rake_type="BOX", consignor="x", consignee="y", raised_at="2020-01-05 10:00:00",
                expected_load_at="2020-01-06 00:00:00", met_at="2020-01-07 08:00:00", status="M",
                station="Z/D/A", commodity="CEMT", qty="12", leg_no="1", destination="Z/D/B")
    base.update(kw)
    return tuple(base[c] for c in COLS)


def test_validation_rules(spark):
    # Made-up flat-file rows, one per rule; the expected reason is null for a valid row.
    cases = [
        (_text_row(), None),
        (_text_row(raised_at="2020-01-05"), None),
        (_text_row(qty=" 45"), None),
        (_text_row(qty="45.0"), None),
        (_text_row(qty="N/A"), None),
        (_text_row(qty=""), None),
        (_text_row(met_at="NaT"), None),
        (_text_row(met_at=None), None),
        (_text_row(expected_load_at="soon"), None),
        (_text_row(raised_at="05-01-2020 10:00"), "raised_at"),
        (_text_row(raised_at="NaT", qty="abc"), "raised_at"),
        (_text_row(raised_at="2020-02-30"), "raised_at"),
        (_text_row(qty="45.5"), "qty"),
        (_text_row(qty="abc", leg_no="x"), "qty"),
        (_text_row(leg_no="1.0"), "leg_no"),
        (_text_row(leg_no=None), "leg_no"),
        (_text_row(met_at="07-01-2020 08:00"), "met_at"),
    ]
    rows = [tuple([f"D{i}"] + list(r[1:])) for i, (r, _) in enumerate(cases)]
    text = spark.createDataFrame(rows, schemas.DEMAND_TEXT)
    checked = {r.demand_id: r.reason for r in xf.with_checks(text).collect()}
    assert checked == {f"D{i}": reason for i, (_, reason) in enumerate(cases)}
    valid, quarantine = xf.validate(text)
    typed = {r.demand_id: r for r in valid.collect()}
    assert typed["D2"].qty == 45 and typed["D3"].qty == 45 and typed["D4"].qty is None
    assert typed["D1"].raised_at == dt.datetime(2020, 1, 5)
    assert typed["D8"].expected_load_at is None and typed["D6"].met_at is None
    assert valid.count() + quarantine.count() == len(cases)
    assert valid.schema == schemas.DEMAND


def _report_rows():
    return [
        (dt.date(2020, 12, 1), "Z/D/A", 0.1 + 0.2, float("nan"), 1.0, -2.5, 1e-300, 3.0, 4.0),
        (dt.date(2020, 12, 1), "Z/D/A", 0.1 + 0.2, float("nan"), 1.0, -2.5, 1e-300, 3.0, 4.0),
        (dt.date(2020, 12, 2), "  Z/D//B ", None, float("inf"), 1.0, 2.0, 3.0, 4.0, -float("inf")),
    ]


def _same(a, b):
    return all((isinstance(x, float) and isinstance(y, float) and math.isnan(x) and math.isnan(y)) or x == y
               for x, y in zip(a, b))


def test_report_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame(_report_rows(), schemas.REPORT)
    path = str(tmp_path / "csv")
    files.write_report_csv(df, path)
    header = open(next((tmp_path / "csv").glob("part-*.csv"))).readline().strip()
    assert header == ",".join(schemas.REPORT_COLUMNS)
    back = sorted(files.read_report_csv(spark, path).collect(), key=repr)
    assert all(_same(a, b) for a, b in zip(back, sorted(df.collect(), key=repr)))
    assert len(back) == 3


def test_report_text(spark, tmp_path):
    p = tmp_path / "report.txt"
    p.write_text("run_date\tstation prev_forecast ape t0 t1 t2 t3 t4\n"
                 "2020-12-01   Z/D/A\t1.5  NaN 1 2 3 4 5\n"
                 "  2020-12-02 Z/D/B 0 0 -1.25 2 3 4 5  \n")
    rows = files.read_report_text(spark, str(p)).orderBy("run_date").collect()
    assert rows[0].station == "Z/D/A" and math.isnan(rows[0].ape) and rows[0].t4 == 5.0
    assert rows[1].run_date == dt.date(2020, 12, 2) and rows[1].t0 == -1.25


def test_append_replaces_the_run_date(spark, tmp_path):
    path = str(tmp_path / "history")
    base = spark.createDataFrame([r for r in _report_rows() if r[0] == dt.date(2020, 12, 2)], schemas.REPORT)
    history_store.create_history(base, path)
    run = spark.createDataFrame([(dt.date(2020, 12, 3), "A", 0.0, 0.0, 1.0, 1.0, 1.0, 1.0, 1.0)], schemas.REPORT)
    history_store.append_report(run, path)
    history_store.append_report(run, path)
    out = history_store.read_history(spark, path)
    assert out.count() == 2
    assert out.where("run_date = DATE'2020-12-02'").count() == 1
