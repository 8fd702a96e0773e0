"""Daily forecast runs that read only what is new since the run before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rakecast.functions.dates import as_date
from rakecast.operators import backlog as bl
from rakecast.operators import forecaster as fc
from rakecast.operators import known_flows as kf
from rakecast.operators import report as rp
from rakecast.operators import samples as sm
from rakecast.plans import feature_jobs as fj
from rakecast.plans import report_jobs as rj
from rakecast.plans.model_jobs import stored_forecaster
from rakecast.session import new_folder
from rakecast.sources import history_store, tables
from rakecast.sources.store import is_finished, write_and_read

#: The job is called on these days: a first run, the run of the next day, and one that catches up with the rest of the month.
CALLS = ("2020-12-01", "2020-12-02", "2020-12-31")


def run_until(spark: SparkSession, data_dir: str, last: str | dt.date, work: str, first: str | dt.date = rj.BACKFILL_START) -> str:
    """Make all daily runs from the first unfinished one to ``last`` and return the history's path.

    Each forecasts from the demands raised before its date and scores the run before. ``work`` keeps
    the history, the known daily sums and the forecaster; the runs start on ``first`` if it is new.
    Runs that a stopped call left unfinished are made again and replace their rows.
    """
    history, progress, last = f"{work}/history", f"{work}/progress", as_date(last)
    done = history_store.finished_dates(spark, progress)
    start = max(done) + dt.timedelta(days=1) if done else as_date(first)
    if start > last:
        return history
    if not is_finished(spark, history):
        history_store.create_history(tables.history(spark, data_dir).where(F.col("run_date") < F.lit(start)), history)
    weights = stored_forecaster(spark, data_dir, f"{work}/forecaster")
    kf.extend(spark, fj.cemt_rows(spark, data_dir), f"{work}/known", start, last)
    keys = ["run_date", "station"]
    flows = kf.known_flows(spark, f"{work}/known", start, last)
    features = write_and_read(spark, bl.run_date_features(flows, start, last), "run_features")
    report = rp.score_runs(fc.forecast(sm.latest_window(features, keys=keys), weights, keys), sm.actual_total(features, keys=keys),
                           history_store.read_history(spark, history), start)
    history_store.append_report(write_and_read(spark, report, "reports"), history)
    history_store.record_progress(spark, progress, last)
    return history


def daily_runs_from_changes(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """A month of daily runs in three calls, each reading only the demands raised or met since the call before."""
    work = work or new_folder(spark, "runs_from_changes")
    for day in CALLS:
        history = run_until(spark, data_dir, day, work)
    return history_store.read_history(spark, history).where(F.col("run_date") >= F.lit(as_date(CALLS[0])))
