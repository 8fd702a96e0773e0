"""Forecast jobs: fitting the shared forecaster, daily runs on a lasting history, and the CSV-to-CSV job.

A forecaster is a small stored table. Jobs take the folder that holds it as an argument, so each run
knows which data its forecaster was fitted on; a folder that a stopped job left unfinished is fitted anew.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rakecast.functions.dates import as_date, run_window
from rakecast.operators import backlog as bl
from rakecast.operators import forecaster as fc
from rakecast.operators import history as hi
from rakecast.operators import report as rp
from rakecast.operators import samples as sm
from rakecast.operators.series import dense_daily_flows
from rakecast.plans import feature_jobs as fj
from rakecast.plans import report_jobs as rj
from rakecast.plans.extract_jobs import demand_table
from rakecast.plans.ingest_jobs import ingest
from rakecast.plans.sample_jobs import RUN_DATE, recent_features
from rakecast.session import new_folder
from rakecast.sources import extract_file, files, history_store, tables
from rakecast.sources.store import is_finished, write_and_read

SERIES = ("2019-01-01", "2020-07-31")
TRAIN_RUNS = ("2019-01-11", "2019-12-27")
TEST_RUNS = ("2020-01-11", "2020-07-27")
DAILY_RUNS = ("2020-12-29", "2020-12-30", "2020-12-31", "2020-12-30")


def fit_forecaster(spark: SparkSession, rows: DataFrame, path: str) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Fit on the training runs of cement rows and store the result at ``path``; also returns the sums of both parts."""
    run = F.col("run_date")
    between = lambda days: run.between(*[F.lit(as_date(d)) for d in days])
    part = F.when(between(TRAIN_RUNS), "train").when(between(TEST_RUNS), "test")
    samples = fc.run_samples(dense_daily_flows(rows, *SERIES)).withColumn("part", part).where("part is not null")
    sums = fc.products(samples)
    size = 2 + fc.INPUTS + fc.HORIZON
    weights = fc.solve(sums.setdefault("train", np.zeros((size, size))))
    fc.save_forecaster(spark, weights, path)
    return weights, sums


def train_shared_forecaster(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Fit one forecaster for all stations and compare it with the last value on later, unseen runs."""
    weights, sums = fit_forecaster(spark, fj.cemt_rows(spark, data_dir, with_archives=True), path or new_folder(spark, "forecaster"))
    train, test = sums["train"], sums.get("test")
    rows = []
    for k, (fitted, _) in enumerate(fc.errors(train, weights) if train[0, 0] else []):
        unseen, last = fc.errors(test, weights)[k] if test is not None else (None, None)
        rows.append((k, int(train[0, 0]), int(test[0, 0]) if test is not None else 0, fitted, unseen, last))
    return spark.createDataFrame(rows, "step int, n_train long, n_test long, train_mse double, test_mse double, baseline_mse double")


def stored_forecaster(spark: SparkSession, data_dir: str, path: str) -> np.ndarray:
    """The forecaster at ``path``, fitted first if there is no finished one."""
    if not is_finished(spark, path):
        return fit_forecaster(spark, fj.cemt_rows(spark, data_dir, with_archives=True), path)[0]
    return fc.load_forecaster(spark, path)


def daily_run(spark: SparkSession, data_dir: str, run_date: str | dt.date, work: str) -> str:
    """The daily job: forecast, score yesterday's report in the history under ``work`` and add today's.

    The history starts as a copy of forecast_history if ``work`` has none. Only the rows of
    ``run_date`` are written, so running a date again replaces them. Returns the history's path.
    """
    history = f"{work}/history"
    if not is_finished(spark, history):
        history_store.create_history(tables.history(spark, data_dir), history)
    weights = stored_forecaster(spark, data_dir, f"{work}/forecaster")
    features = recent_features(spark, data_dir, as_date(run_date))
    report = rp.build_report(fc.forecast(sm.latest_window(features), weights), sm.actual_total(features),
                             history_store.read_history(spark, history), run_date)
    history_store.append_report(write_and_read(spark, report, "report"), history)
    return history


def continue_daily_forecasts(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Three daily runs, each scoring the one before, and a rerun of the second; returns the history."""
    work = work or new_folder(spark, "daily_forecasts")
    for run_date in DAILY_RUNS:
        history = daily_run(spark, data_dir, run_date, work)
    return history_store.read_history(spark, history)


def model_forecast_accuracy(spark: SparkSession, data_dir: str, start=rj.BACKFILL_START, end=rj.BACKFILL_END) -> DataFrame:
    """Per station, mean errors of the forecaster and of the last value over a month of daily runs.

    All run dates' ten-day features are built in one job; each run scores the first step of the run
    of the day before. The first day is left out, as its forecast was made before the month.
    """
    keys = ["run_date", "station"]
    flows = rj.sparse_flows(spark, demand_table(spark, data_dir), run_window(start)[0], run_window(end)[1], "accuracy_flows")
    feats = write_and_read(spark, bl.run_date_features(flows, start, end, floor=True), "accuracy_features")
    actuals = sm.actual_total(feats, keys=keys)
    weights = stored_forecaster(spark, data_dir, new_folder(spark, "forecaster"))
    model = rp.score_consecutive(fc.forecast(sm.latest_window(feats, keys=keys), weights, keys), actuals, start)
    naive = actuals.select(*keys, F.array_repeat(F.col("actual").cast("double"), fc.HORIZON).alias("yhat"))
    return hi.compare_accuracy(model, rp.score_consecutive(naive, actuals, start))


def forecast_csv(spark: SparkSession, demand_csv: str, history: DataFrame, out: str, run_date: str | dt.date = RUN_DATE) -> DataFrame:
    """From a flat demand file in CSV to a forecast report in CSV, which is read back.

    ``out`` gets the folders valid and quarantine (rows by validity), forecaster and report.
    """
    valid, _ = ingest(spark, extract_file.read_demand_csv(spark, demand_csv), out)
    weights, _ = fit_forecaster(spark, valid.where(F.col("commodity").isin(*fj.COMMODITY)), f"{out}/forecaster")
    features = bl.build_features(valid, *run_window(run_date), floor=True)
    report = rp.build_report(fc.forecast(sm.latest_window(features), weights), sm.actual_total(features), history, run_date)
    return files.read_report_csv(spark, files.write_report_csv(report, f"{out}/report"))
