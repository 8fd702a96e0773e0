"""Daily report jobs: scoring yesterday's forecast, analysing the report history,
appending runs safely and backfilling a month of runs in order."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rakecast.functions.dates import as_date, run_window
from rakecast.operators import backlog as bl
from rakecast.operators import history as hi
from rakecast.operators import report as rp
from rakecast.operators import samples as sm
from rakecast.operators import series as se
from rakecast.plans import feature_jobs as fj
from rakecast.plans import sql
from rakecast.plans.extract_jobs import EXTRACT_DEMAND_SQL, demand_table
from rakecast.plans.sample_jobs import RUN_DATE, recent_features
from rakecast.session import new_folder
from rakecast.sources import files, history_store, tables
from rakecast.sources.store import write_and_read

BACKFILL_START, BACKFILL_END = "2020-12-01", "2020-12-31"
ReportFn = Callable[[DataFrame, DataFrame, dt.date], DataFrame]


def previous_forecasts(spark: SparkSession, data_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Report rows issued the day before ``run_date``."""
    return rp.previous_forecasts(tables.history(spark, data_dir), run_date)


def score_previous_forecast(spark: SparkSession, data_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Yesterday's first-step forecast of each station against today's actual total."""
    actuals = sm.actual_total(recent_features(spark, data_dir, run_date))
    return rp.score_previous(actuals, tables.history(spark, data_dir), run_date).select(
        "station", "actual", "prev_forecast", "ape")


def abs_pct_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct recorded first step scored against the actual total of its run date."""
    return hi.score_history(tables.history(spark, data_dir), fj.features(spark, data_dir))


def forecast_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded forecast errors summarised per station."""
    return hi.error_summary(tables.history(spark, data_dir))


def worst_forecast_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three run dates with the largest finite error per station."""
    return hi.worst_days(tables.history(spark, data_dir), 3)


def history_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """History keys with more than one row."""
    return hi.duplicate_keys(tables.history(spark, data_dir))


def stations_missing_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations reporting on a date but missing from the previous day's report."""
    return hi.missing_from_previous_day(tables.history(spark, data_dir))


def naive_report(features: DataFrame, history: DataFrame, run_date: dt.date) -> DataFrame:
    """Report rows with the last-value baseline forecast."""
    actuals = sm.actual_total(features)
    return rp.build_report(rp.naive_forecasts(actuals), actuals, history, run_date)


def naive_forecast_report(spark: SparkSession, data_dir: str, run_date=RUN_DATE) -> DataFrame:
    """The daily report for ``run_date`` with the last-value baseline forecast."""
    features = recent_features(spark, data_dir, run_date)
    return naive_report(features, tables.history(spark, data_dir), as_date(run_date))


def append_report_rerun_safe(spark: SparkSession, data_dir: str, run_date=RUN_DATE,
                             target: str | None = None) -> DataFrame:
    """Append the baseline report of ``run_date`` to a copy of the history; a rerun replaces the date."""
    target = target or new_folder(spark, "history")
    history = tables.history(spark, data_dir)
    history_store.create_history(history, target)
    report = naive_report(recent_features(spark, data_dir, run_date), history, as_date(run_date))
    history_store.append_report(report, target)
    return history_store.read_history(spark, target)


def sparse_flows(spark: SparkSession, demand: DataFrame, start, end, name: str) -> DataFrame:
    """CEMT daily sums over ``[start, end]`` plus one marker row per station, stored once.

    Each daily run densifies its own ten days from this small table instead of
    rescanning the source tables.
    """
    rows = se.filter_commodity(demand, fj.COMMODITY).where(F.col("station").isNotNull())
    return write_and_read(spark, se.daily_flows(rows, start, end), name)


def run_days(spark: SparkSession, flows: DataFrame, history_path: str, progress_path: str, start, end,
             report_fn: ReportFn, floor: bool = True) -> list[dt.date]:
    """Run the daily report for every day of ``[start, end]`` in order.

    Each day's features are built over its own ten-day window, scored against
    the history as it then stands, and appended before the next day runs. A day
    recorded in the progress table is skipped, so a restart resumes at the first
    unfinished day and never writes a finished day twice.
    """
    done = history_store.finished_dates(spark, progress_path)
    ran = []
    day = as_date(start)
    while day <= as_date(end):
        if day not in done:
            lo, hi_ = run_window(day)
            features = bl.build_features_from_flows(se.densify(flows, lo, hi_), floor)
            history = history_store.read_history(spark, history_path)
            report = report_fn(features, history, day)
            history_store.append_report(report, history_path)
            history_store.record_progress(spark, progress_path, day)
            ran.append(day)
        day += dt.timedelta(days=1)
    return ran


def backfill_naive_reports(spark: SparkSession, data_dir: str, start=BACKFILL_START, end=BACKFILL_END,
                           work: str | None = None) -> DataFrame:
    """Baseline reports for every day of a month, each scoring the day before's rows."""
    work = work or new_folder(spark, "backfill_naive")
    history_path, progress_path = f"{work}/history", f"{work}/progress"
    if not history_store.finished_dates(spark, progress_path):
        seed = tables.history(spark, data_dir).where(F.col("run_date") < F.lit(as_date(start)))
        history_store.create_history(seed, history_path)
    flows = sparse_flows(spark, demand_table(spark, data_dir), run_window(start)[0], run_window(end)[1],
                         "backfill_flows")
    run_days(spark, flows, history_path, progress_path, start, end, naive_report)
    out = history_store.read_history(spark, history_path)
    return out.where(F.col("run_date").between(F.lit(as_date(start)), F.lit(as_date(end))))


def export_report_csv(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Export the report history as CSV with a header and return the rows read back."""
    out = out or new_folder(spark, "report_csv")
    files.write_report_csv(tables.history(spark, data_dir), out)
    return files.read_report_csv(spark, out)


def forecast_accuracy_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and forecast step, how far recorded forecasts were from what happened."""
    actual = fj.features(spark, data_dir).select("station", "day", F.col("total").alias("actual"))
    return hi.accuracy_by_horizon(tables.history(spark, data_dir), actual)


def zone_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run date's forecasts added up by division, zone and whole network."""
    return hi.zone_outlook(tables.history(spark, data_dir))


_CEMT = sql.cemt_rows_sql(EXTRACT_DEMAND_SQL)
_RECENT = sql.features_sql(_CEMT, "2020-11-21", "2020-11-30", floor=True)

PREVIOUS_FORECASTS_SQL = "SELECT * FROM forecast_history WHERE run_date = DATE '2020-11-30'"

_SCORED = f"""
WITH a AS (SELECT station, total AS actual FROM ({_RECENT}) f WHERE day = DATE '2020-11-30'),
p AS (SELECT station, MIN(t0) AS prev FROM forecast_history WHERE run_date = DATE '2020-11-30' GROUP BY station),
h AS (SELECT COUNT(*) > 0 AS has_rows FROM forecast_history WHERE run_date = DATE '2020-11-30')
SELECT a.station, a.actual,
       CASE WHEN h.has_rows THEN p.prev ELSE 0.0 END AS prev_forecast,
       CASE WHEN NOT h.has_rows THEN 0.0 WHEN a.actual = 0 THEN NULL
            ELSE abs(a.actual - p.prev) / a.actual * 100 END AS ape
FROM a LEFT JOIN p ON a.station = p.station, h"""

SCORE_PREVIOUS_FORECAST_SQL = _SCORED

NAIVE_FORECAST_REPORT_SQL = f"""
SELECT DATE '2020-12-01' AS run_date, station, prev_forecast, ape,
       CAST(actual AS DOUBLE) AS t0, CAST(actual AS DOUBLE) AS t1, CAST(actual AS DOUBLE) AS t2,
       CAST(actual AS DOUBLE) AS t3, CAST(actual AS DOUBLE) AS t4
FROM ({_SCORED}) s"""

APPEND_REPORT_RERUN_SAFE_SQL = f"""
SELECT * FROM forecast_history WHERE run_date <> DATE '2020-12-01'
UNION ALL {NAIVE_FORECAST_REPORT_SQL}"""

ABS_PCT_ERROR_SQL = f"""
WITH h AS (SELECT DISTINCT * FROM forecast_history)
SELECT h.run_date, h.station, f.total AS actual, h.t0 AS predicted,
       CASE WHEN f.total = 0 THEN NULL ELSE abs(f.total - h.t0) / f.total * 100 END AS ape
FROM h JOIN ({fj.FEATURES_FLOORED_SQL}) f ON h.station = f.station AND h.run_date = f.day"""

_FINITE = "(ape IS NOT NULL AND NOT isnan(ape) AND NOT isinf(ape))"

FORECAST_ERROR_SUMMARY_SQL = f"""
WITH h AS (SELECT DISTINCT * FROM forecast_history)
SELECT station, COUNT(DISTINCT run_date) AS n_runs,
       COUNT(*) FILTER (WHERE {_FINITE} AND prev_forecast IS DISTINCT FROM 0) AS n_scored,
       AVG(ape) FILTER (WHERE {_FINITE} AND prev_forecast IS DISTINCT FROM 0) AS mean_ape,
       COUNT(*) FILTER (WHERE NOT {_FINITE}) AS n_bad
FROM h GROUP BY station"""

WORST_FORECAST_DAYS_SQL = f"""
WITH h AS (SELECT DISTINCT * FROM forecast_history WHERE {_FINITE}),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY station ORDER BY ape DESC, run_date DESC, t0 DESC) AS rank FROM h)
SELECT station, CAST(rank AS INTEGER) AS rank, run_date, ape, prev_forecast FROM r WHERE rank <= 3"""

HISTORY_DUPLICATE_KEYS_SQL = """
WITH v AS (SELECT run_date, station, prev_forecast, ape, t0, t1, t2, t3, t4, COUNT(*) AS n
           FROM forecast_history GROUP BY ALL)
SELECT run_date, station, CAST(SUM(n) AS BIGINT) AS n_rows, COUNT(*) = 1 AS identical
FROM v GROUP BY run_date, station HAVING SUM(n) > 1"""

STATIONS_MISSING_FROM_HISTORY_SQL = """
WITH k AS (SELECT DISTINCT run_date, station FROM forecast_history)
SELECT k.run_date, k.station FROM k
WHERE EXISTS (SELECT 1 FROM k p WHERE p.run_date = k.run_date - 1)
  AND NOT EXISTS (SELECT 1 FROM k p WHERE p.run_date = k.run_date - 1 AND p.station = k.station)"""

EXPORT_REPORT_CSV_SQL = "SELECT * FROM forecast_history"

FORECAST_ACCURACY_BY_HORIZON_SQL = f"""
WITH h AS (SELECT DISTINCT run_date, station, prev_forecast, ape, t0, t1, t2, t3, t4 FROM forecast_history),
s AS (SELECT station, run_date, unnest([0, 1, 2, 3, 4]) AS step, unnest([t0, t1, t2, t3, t4]) AS t FROM h),
j AS (SELECT s.station, CAST(s.step AS INTEGER) AS step, s.t, f.total AS actual
      FROM s JOIN ({fj.FEATURES_FLOORED_SQL}) f ON f.station = s.station AND f.day = s.run_date + s.step
      WHERE isfinite(s.t))
SELECT station, step, COUNT(*) AS n_scored, AVG(t - actual) AS bias, AVG(abs(actual - t)) AS mean_abs_error,
       AVG(CASE WHEN actual <> 0 THEN abs(actual - t) / actual * 100 END) AS mean_ape
FROM j GROUP BY ALL"""

ZONE_OUTLOOK_SQL = """
WITH one AS (SELECT * FROM forecast_history QUALIFY row_number() OVER (PARTITION BY run_date, station
      ORDER BY t0 NULLS FIRST, t1 NULLS FIRST, t2 NULLS FIRST, t3 NULLS FIRST, t4 NULLS FIRST) = 1),
p AS (SELECT run_date, split_part(COALESCE(station, ''), '/', 1) AS zone, split_part(COALESCE(station, ''), '/', 2) AS division,
      CASE WHEN isfinite(t0) THEN t0 ELSE 0 END AS t0, CASE WHEN isfinite(t1) THEN t1 ELSE 0 END AS t1,
      CASE WHEN isfinite(t2) THEN t2 ELSE 0 END AS t2, CASE WHEN isfinite(t3) THEN t3 ELSE 0 END AS t3,
      CASE WHEN isfinite(t4) THEN t4 ELSE 0 END AS t4 FROM one)
SELECT run_date, CASE WHEN GROUPING(division) = 0 THEN 'division' WHEN GROUPING(zone) = 0 THEN 'zone' ELSE 'network' END AS level,
       zone, division, COUNT(*) AS n_stations, SUM(t0) AS t0, SUM(t1) AS t1, SUM(t2) AS t2, SUM(t3) AS t3, SUM(t4) AS t4
FROM p GROUP BY GROUPING SETS ((run_date, zone, division), (run_date, zone), (run_date))"""
