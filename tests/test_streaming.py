"""Streaming jobs: restarts neither lose nor repeat rows; a file taken once stays taken."""

import datetime as dt
import os

from rakecast import schemas
from rakecast.streaming import flows, ingest

D = dt.datetime


def _rows(spark, rows):
    full = [(f"D{i}", None, None, None, r, None, m, "M", s, "CEMT", q, 1, "Z/D/B")
            for i, (s, r, m, q) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.DEMAND)


def test_daily_flows_survive_restart(spark, tmp_path):
    src, table, cp = str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "cp")
    _rows(spark, [("A", D(2020, 5, 1), D(2020, 5, 3), 4), ("A", D(2020, 5, 1), None, 6)]).write.parquet(src)
    flows.start_daily_flows(flows.read_demand_stream(spark, src), table, cp).awaitTermination()
    # a late row for a day already seen, delivered after a restart
    _rows(spark, [("A", D(2020, 5, 1, 9), D(2020, 5, 3), 5)]).write.mode("append").parquet(src)
    flows.start_daily_flows(flows.read_demand_stream(spark, src), table, cp).awaitTermination()
    flows.start_daily_flows(flows.read_demand_stream(spark, src), table, cp).awaitTermination()
    got = {(r.station, r.day): (r.demand, r.met) for r in flows.current_daily_flows(spark, table).collect()}
    assert got == {("A", dt.date(2020, 5, 1)): (15, 0), ("A", dt.date(2020, 5, 3)): (0, 9)}


def test_floored_backlog_recomputes_later_days(spark, tmp_path):
    src, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    _rows(spark, [("A", D(2020, 5, 1), D(2020, 5, 2), 10)]).write.parquet(src)
    flows.start_floored_backlog(flows.read_demand_stream(spark, src), out, cp, "2020-05-01", "2020-05-03") \
        .awaitTermination()
    _rows(spark, [("A", D(2020, 4, 20), D(2020, 5, 2), 3), ("B", D(2019, 1, 1), None, 1)]) \
        .write.mode("append").parquet(src)
    flows.start_floored_backlog(flows.read_demand_stream(spark, src), out, cp, "2020-05-01", "2020-05-03") \
        .awaitTermination()
    got = {(r.station, r.day.day): (r.close, r.signed_close) for r in flows.current_backlog(spark, out).collect()}
    assert got[("A", 1)] == (10, 10)
    assert got[("A", 2)] == (0, -3)
    assert got[("A", 3)] == (0, -3)
    assert got[("B", 3)] == (0, 0)


def test_ingest_takes_a_file_once(spark, tmp_path):
    src, out, cp = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "cp")
    src.mkdir()
    header = ",".join(schemas.DEMAND_COLUMNS)
    # made-up flat-file lines
    line_ok = "D1,BOX,a,b,2020-01-05 10:00:00,,NaT,M,Z/D/A,CEMT, 7,1,Z/D/B"
    line_bad = "D2,BOX,a,b,NaT,,,M,Z/D/A,CEMT,7,1,Z/D/B"
    (src / "one.csv").write_text(f"{header}\n{line_ok}\n{line_bad}\n")
    ingest.start_ingest(ingest.read_extract_stream(spark, str(src)), out, cp).awaitTermination()
    (src / "one.csv").write_text(f"{header}\n{line_ok}\n{line_bad}\n")
    (src / "two.csv").write_text(f"{header}\n{line_ok}\n")
    ingest.start_ingest(ingest.read_extract_stream(spark, str(src)), out, cp).awaitTermination()
    rows = ingest.ingested_rows(spark, out).collect()
    assert len(rows) == 2 and all(r.qty == 7 for r in rows)
    bad = ingest.quarantined(spark, out).collect()
    assert [(r.demand_id, r.reason) for r in bad] == [("D2", "raised_at")]


def test_a_file_dated_long_before_the_others_counts(spark, tmp_path):
    src, table, cp = tmp_path / "in", str(tmp_path / "table"), str(tmp_path / "cp")
    for k in range(2):
        _rows(spark, [("A", D(2020, 5, 1 + k), None, 4)]).coalesce(1).write.mode("append").parquet(str(src))
        if k:
            for f in src.glob("*.parquet"):
                old = f.stat().st_mtime - 10 * 86400
                if f.name not in seen:
                    os.utime(f, (old, old))
        seen = {f.name for f in src.glob("*.parquet")}
        flows.start_daily_flows(flows.read_demand_stream(spark, str(src)), table, cp).awaitTermination()
    assert {r.day.day for r in flows.current_daily_flows(spark, table).collect() if r.day} == {1, 2}


def test_merged_tables_stay_right_and_small(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(flows, "MERGE_EVERY", 2)
    src, table, out = str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "out")
    for k in range(5):
        _rows(spark, [("A", D(2020, 5, 1), D(2020, 5, 2), 1 + k), ("B" if k else "C", D(2020, 5, 2), None, 3)]).coalesce(1).write.mode("append").parquet(src)
        flows.start_daily_flows(flows.read_demand_stream(spark, src), table, f"{table}-cp").awaitTermination()
        flows.start_floored_backlog(flows.read_demand_stream(spark, src), out, f"{out}-cp", "2020-05-01", "2020-05-02").awaitTermination()
    got = {(r.station, r.day.day): (r.demand, r.met) for r in flows.current_daily_flows(spark, table).collect() if r.day}
    assert got == {("A", 1): (15, 0), ("A", 2): (0, 15), ("B", 2): (12, 0), ("C", 2): (3, 0)}
    backlog = {(r.station, r.day.day): (r.close, r.signed_close) for r in flows.current_backlog(spark, out).collect()}
    assert backlog == {("A", 1): (15, 15), ("A", 2): (0, 0), ("B", 1): (0, 0), ("B", 2): (12, 12), ("C", 1): (0, 0), ("C", 2): (3, 3)}
    for path, schema in ((table, flows.FLOWS_SCHEMA), (f"{out}/deltas", flows.FLOWS_SCHEMA), (f"{out}/backlog", flows.BACKLOG_SCHEMA)):
        read = flows.stored_since_merge(spark, path, schema).select("merged", "batch_id").distinct().collect()
        assert len([r for r in read if r.merged]) == 1 and len(read) <= 2


def test_merges_are_found_by_their_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(flows, "MERGE_EVERY", 2)
    path, day = str(tmp_path / "a table"), dt.date(2020, 5, 1)
    row = lambda k: spark.createDataFrame([("A", day, 1, k)] if k != 3 else [], flows.FLOWS_SCHEMA)  # batch 3 has no rows
    for k in range(5):
        flows.store_batch(row(k), path, k, flows.FLOWS_SCHEMA, flows.total)
    spark.sparkContext.setJobGroup("reading", "reading")
    try:
        read = {k: flows.stored_since_merge(spark, path, flows.FLOWS_SCHEMA, k) for k in (None, 4, 3, 1, 0)}
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("reading")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    parts = {k: sorted((r.batch_id, r.merged, r.met) for r in rows.collect()) for k, rows in read.items()}
    assert parts[None] == parts[4] == [(3, True, 3), (4, False, 4)]
    assert parts[3] == [(1, True, 1), (2, False, 2)] and parts[1] == [(0, False, 0), (1, False, 1)] and parts[0] == [(0, False, 0)]
    assert flows.stored_in(spark, path, flows.FLOWS_SCHEMA, 3).count() == 0
