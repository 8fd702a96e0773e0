"""The daily report: run date, station, yesterday's first-step forecast, its error
and the five forecast steps.

Scoring matches stations by a join on ``station`` (never by list position). When
the history holds no row at all for the day before the run, the previous
forecast and its error are 0; when it has rows for that day but none for a
station, both are null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rakecast.functions.dates import as_date
from rakecast.functions.metrics import abs_pct_error
from rakecast.schemas import FORECAST_STEPS, REPORT

DateLike = str | dt.date


def previous_forecasts(history: DataFrame, run_date: DateLike) -> DataFrame:
    """Report rows issued the day before ``run_date``, unchanged."""
    prev = as_date(run_date) - dt.timedelta(days=1)
    return history.where(F.col("run_date") == F.lit(prev))


def score_previous(actuals: DataFrame, history: DataFrame, run_date: DateLike) -> DataFrame:
    """Add ``prev_forecast`` and ``ape`` to ``(station, actual)`` rows.

    Several history rows for one station take the smallest ``t0``.
    """
    prev_rows = previous_forecasts(history, run_date)
    prev = prev_rows.groupBy("station").agg(F.min("t0").alias("_prev"))
    any_rows = prev_rows.exists()
    joined = actuals.join(prev, "station", "left")
    return joined.select(
        *actuals.columns,
        F.when(any_rows, F.col("_prev")).otherwise(F.lit(0.0)).alias("prev_forecast"),
        F.when(any_rows, abs_pct_error(F.col("actual"), F.col("_prev"))).otherwise(F.lit(0.0)).alias("ape"),
    )


def widen_forecast(forecasts: DataFrame, column: str = "yhat") -> DataFrame:
    """Spread the five-step forecast array over ``t0`` .. ``t4``."""
    return forecasts.select("station", *[F.col(column)[k].cast("double").alias(t)
                                         for k, t in enumerate(FORECAST_STEPS)])


def naive_forecasts(actuals: DataFrame, horizon: int = 5) -> DataFrame:
    """Last-value baseline: every step equals the station's latest total."""
    return actuals.select("station", F.array_repeat(F.col("actual").cast("double"), horizon).alias("yhat"))


def build_report(forecasts: DataFrame, actuals: DataFrame, history: DataFrame, run_date: DateLike) -> DataFrame:
    """Assemble the report: one row per station of ``actuals``.

    A station without a forecast row gets null steps.
    """
    scored = score_previous(actuals.select("station", "actual"), history, run_date)
    wide = widen_forecast(forecasts)
    out = scored.join(wide, "station", "left").withColumn("run_date", F.lit(as_date(run_date)))
    return out.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in REPORT.fields])


def score_consecutive(forecasts: DataFrame, actuals: DataFrame, first: DateLike) -> DataFrame:
    """Report rows for many runs at once, each scoring the run of the day before.

    ``forecasts`` (run_date, station, yhat) and ``actuals`` (run_date,
    station, actual) hold consecutive daily runs starting on ``first``. For
    every run after ``first`` the previous forecast is the station's ``t0`` of
    the day before, null if it had no row or no forecast then; ``first`` has
    no earlier run among these rows and is left out.
    """
    keys = ["run_date", "station"]
    wide = forecasts.select(*keys, *[F.col("yhat")[k].cast("double").alias(t)
                                     for k, t in enumerate(FORECAST_STEPS)])
    prev = wide.select(F.date_add("run_date", 1).alias("run_date"), "station", F.col("t0").alias("_prev"))
    later = actuals.where(F.col("run_date") > F.lit(as_date(first)))
    out = (later.join(prev, keys, "left").join(wide, keys, "left")
           .withColumn("prev_forecast", F.col("_prev"))
           .withColumn("ape", abs_pct_error(F.col("actual"), F.col("_prev"))))
    return out.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in REPORT.fields])


def score_runs(forecasts: DataFrame, actuals: DataFrame, history: DataFrame, first: DateLike) -> DataFrame:
    """Report rows for consecutive daily runs from ``first`` on, which continue ``history``.

    The first run scores the history's rows of the day before, as ``score_previous`` does; each
    later one scores the forecasts of the run before it.
    """
    keys, start = ["run_date", "station"], F.lit(as_date(first))
    wide = forecasts.select(*keys, *[F.col("yhat")[k].cast("double").alias(t) for k, t in enumerate(FORECAST_STEPS)])
    before = previous_forecasts(history, first)
    oldest = before.groupBy("station").agg(F.min("t0").alias("_prev")).select(start.alias("run_date"), "station", "_prev")
    prev = wide.select(F.date_add("run_date", 1).alias("run_date"), "station", F.col("t0").alias("_prev")).unionByName(oldest)
    scored = (F.col("run_date") > start) | before.exists()
    out = (actuals.join(prev, keys, "left").join(wide, keys, "left")
           .withColumn("prev_forecast", F.when(scored, F.col("_prev")).otherwise(F.lit(0.0)))
           .withColumn("ape", F.when(scored, abs_pct_error(F.col("actual"), F.col("_prev"))).otherwise(F.lit(0.0))))
    return out.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in REPORT.fields])
