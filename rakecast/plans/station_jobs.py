"""Jobs around forecasters that are kept up to date: one for each station, refits day by day,
published versions and forecasts with intervals.

All of them use the samples of the shared forecaster: a run date's ten days as input and the latest
totals of the next five runs as labels.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rakecast.functions.dates import as_date, day_literal
from rakecast.operators import day_sums as ds
from rakecast.operators import forecaster as fc
from rakecast.operators import series as se
from rakecast.operators import station_forecasters as sf
from rakecast.plans import feature_jobs as fj
from rakecast.plans.model_jobs import SERIES, TEST_RUNS, TRAIN_RUNS
from rakecast.session import new_folder
from rakecast.sources import versions
from rakecast.sources.store import write_and_read, write_table

#: A refit on day F learns from the run dates F - OLDEST to F - NEWEST, whose labels are all known on F.
OLDEST, NEWEST = 355, 5
REFITS = ("2020-01-01", "2020-07-27")
PUBLISHED = ("2020-07-01", "2020-07-08", "2020-07-15", "2020-07-22")
REPORTED = ("2020-07-01", "2020-07-27")
#: An interval is as wide as the RANK-th smallest of the last ERRORS errors.
ERRORS, RANK = 99, 90


def between(days: tuple[str | dt.date, str | dt.date]):
    return F.col("run_date").between(*map(day_literal, days))


def stored_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily demand and met of cement over the training and test span, stored once."""
    return write_and_read(spark, se.daily_flows(fj.cemt_rows(spark, data_dir, with_archives=True), *SERIES), "station_flows")


def samples_of(flows: DataFrame) -> DataFrame:
    return fc.run_samples(se.fill_gaps(flows, *SERIES))


def shared_fit(samples: DataFrame, days: tuple[str | dt.date, str | dt.date]) -> tuple[np.ndarray, np.ndarray]:
    """Sums of products over the run dates ``days`` of all stations, and the shared forecaster's weights."""
    sums = fc.products(samples.where(between(days)).withColumn("part", F.lit("train")))
    table = sums.get("train", np.zeros((ds.SIZE, ds.SIZE)))
    return table, fc.solve(table)


def train_station_forecasters(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Fit one forecaster for each station, store them at ``path`` and compare their errors on unseen runs."""
    samples = samples_of(stored_flows(spark, data_dir))
    table, shared = shared_fit(samples, TRAIN_RUNS)
    parts = samples.withColumn("part", F.when(between(TRAIN_RUNS), "train").when(between(TEST_RUNS), "test")).where("part is not null")
    fitted = write_and_read(spark, sf.fit_stations(parts, table, shared), "station_forecasters", path)
    return fitted.drop("constant", "weights")


def refit_errors(sums: ds.DaySums, first: dt.date, last: dt.date) -> list[tuple]:
    """(refit_date, step, n_train, refit_mse, fixed_mse) for a refit on every day; the fixed forecaster is the first."""
    days, rows, fixed = lambda n: dt.timedelta(days=n), [], None
    for day in (first + days(k) for k in range((last - first).days + 1)):
        table = sums.span(day - days(OLDEST), day - days(NEWEST))
        if not table[0, 0]:
            continue
        weights = fc.solve(table)
        fixed = weights if fixed is None else fixed
        today = sums.span(day, day)
        for k, ((refit, _), (old, _)) in enumerate(zip(fc.errors(today, weights), fc.errors(today, fixed), strict=True)):
            rows.append((day, k, int(table[0, 0]), refit, old))
    return rows


def refit_forecaster_daily(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Refit the shared forecaster on every day of seven months and compare it with one that is never refitted.

    ``store`` keeps each run date's sums between calls, so the past year is read once and a later
    call reads only the days that are new.
    """
    store = store or new_folder(spark, "day_sums")
    rows = fj.cemt_rows(spark, data_dir, with_archives=True)
    for last in (TRAIN_RUNS[1], REFITS[1]):
        ds.extend(spark, rows, store, as_date(TRAIN_RUNS[0]), as_date(last))
    found = refit_errors(ds.load_sums(spark, store), *map(as_date, REFITS))
    return spark.createDataFrame(found, "refit_date date, step int, n_train bigint, refit_mse double, fixed_mse double")


def publish_version(spark: SparkSession, flows: DataFrame, samples: DataFrame, root: str, day: str) -> None:
    """Publish the forecasters of ``day`` under ``root``: refitted for stations active in the week before, else as they were.

    The first version fits all stations. Each row says on which day its forecaster was fitted.
    """
    v = as_date(day)
    earlier = [x for x in versions.versions(spark, root) if x < day]
    span = v - dt.timedelta(days=OLDEST), v - dt.timedelta(days=NEWEST)
    table, shared = shared_fit(samples, span)
    known = samples.where(between(span)).withColumn("part", F.lit("train"))
    if earlier:
        active = sf.active_between(flows, v - dt.timedelta(days=7), v - dt.timedelta(days=1))
        known = known.join(active, "station", "left_semi")
    new = sf.by_station(sf.fit_stations(known, table, shared)).withColumn("fitted_on", F.lit(v))
    if earlier:
        new = write_and_read(spark, new, "refitted")
        new = new.unionByName(versions.load(spark, root, earlier[-1]).join(new.select("station"), "station", "left_anti"))
    versions.publish(new, root, day)


def publish_station_forecasters(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Four weekly versions, and every station's forecasts of each day by the version then in force."""
    root = root or new_folder(spark, "station_versions")
    flows = stored_flows(spark, data_dir)
    samples = write_and_read(spark, samples_of(flows), "station_samples")
    for day in PUBLISHED:
        if day not in versions.versions(spark, root):
            publish_version(spark, flows, samples, root, day)
    reports = []
    for day, following in zip(PUBLISHED, [*PUBLISHED[1:], None], strict=True):
        last = as_date(following) - dt.timedelta(days=1) if following else as_date(REPORTED[1])
        inputs = samples.where(between((day, last))).select("run_date", "station", "x")
        reports.append(inputs.join(versions.load(spark, root, day), "station").withColumn("version", day_literal(day)))
    steps = lambda k: sf.linear("x", F.col("steps")[k]["constant"], F.col("steps")[k]["weights"]).alias(f"t{k}")
    every = reports[0]
    for more in reports[1:]:
        every = every.unionByName(more)
    return every.select("run_date", "station", "version", "fitted_on", *map(steps, range(fc.HORIZON)))


def with_intervals(samples: DataFrame, weights: np.ndarray) -> DataFrame:
    """(run_date, station, step, forecast, half_width, actual) for samples of consecutive run dates.

    An interval reaches as far as 90 of the station's last 99 forecasts of that step were wrong at
    most, counting those whose actual is known on the run date; it is null where there are fewer.
    Where errors keep their distribution, the chance that the next one lies inside is 90 % or more.
    """
    days = Window.partitionBy("station").orderBy("run_date")
    guess = [sf.linear("x", F.lit(float(weights[0, k])), F.array(*[F.lit(float(v)) for v in weights[1:, k]])) for k in range(fc.HORIZON)]
    rows = samples.select("run_date", "station", "y", F.array(*guess).alias("guess"))
    rows = rows.withColumn("error", F.zip_with("y", "guess", lambda a, b: F.abs(a - b)))
    known = rows.select("*", *[F.lag(F.col("error")[k], k).over(days).alias(f"_known{k}") for k in range(fc.HORIZON)])
    latest = days.rowsBetween(-ERRORS, -1)
    width = lambda k: F.get(F.sort_array(F.collect_list(f"_known{k}").over(latest)), F.lit(RANK - 1)).alias(f"_width{k}")
    wide = known.select("run_date", "station", "y", "guess", *map(width, range(fc.HORIZON)))
    steps = [F.struct(F.lit(k).alias("step"), F.col("guess")[k].alias("forecast"), F.col(f"_width{k}").alias("half_width"),
                      F.col("y")[k].cast("bigint").alias("actual")) for k in range(fc.HORIZON)]
    return wide.select("run_date", "station", F.inline(F.array(*steps)))


def coverage(intervals: DataFrame) -> DataFrame:
    """Per step, the share of actuals inside their interval and its mean width."""
    inside = F.abs(F.col("actual") - F.col("forecast")) <= F.col("half_width")
    return intervals.groupBy("step").agg(F.avg(inside.cast("double")).alias("inside"), F.avg("half_width").alias("mean_half_width"))


def forecast_intervals(spark: SparkSession, data_dir: str, report: str | None = None) -> DataFrame:
    """A month of forecasts with intervals; the share of actuals inside them is stored at ``report``."""
    samples = samples_of(stored_flows(spark, data_dir))
    _, weights = shared_fit(samples, TRAIN_RUNS)
    first = as_date(REPORTED[0]) - dt.timedelta(days=ERRORS + fc.HORIZON)
    found = with_intervals(samples.where(between((first, REPORTED[1]))), weights).where(between(REPORTED))
    found = write_and_read(spark, found, "intervals")
    write_table(coverage(found).coalesce(1), report or new_folder(spark, "interval_coverage"))
    return found
