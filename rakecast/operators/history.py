"""Analyses of the report history (one row per run date and station intended)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rakecast.functions.metrics import abs_pct_error, is_finite
from rakecast.schemas import FORECAST_STEPS

KEY = ["run_date", "station"]


def distinct_rows(history: DataFrame) -> DataFrame:
    """Exact repeats counted once (NaN equals NaN, null equals null)."""
    return history.distinct()


def error_summary(history: DataFrame) -> DataFrame:
    """Per station: run dates, scored rows, their mean error and rows with an unusable error."""
    h = distinct_rows(history)
    scored = is_finite(F.col("ape")) & ~F.col("prev_forecast").eqNullSafe(F.lit(0.0))
    return h.groupBy("station").agg(
        F.count_distinct("run_date").alias("n_runs"),
        F.count(F.when(scored, True)).alias("n_scored"),
        F.avg(F.when(scored, F.col("ape"))).alias("mean_ape"),
        F.count(F.when(~is_finite(F.col("ape")), True)).alias("n_bad"),
    )


def worst_days(history: DataFrame, k: int = 3) -> DataFrame:
    """Per station, the ``k`` rows with the largest finite error; later dates, then larger t0, win ties."""
    h = distinct_rows(history.where(is_finite(F.col("ape"))))
    w = Window.partitionBy("station").orderBy(F.col("ape").desc(), F.col("run_date").desc(), F.col("t0").desc())
    return (h.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("station", "rank", "run_date", "ape", "prev_forecast"))


def duplicate_keys(history: DataFrame) -> DataFrame:
    """Keys with more than one row, and whether all of those rows are equal."""
    variants = history.groupBy(*history.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = variants.groupBy(*KEY).agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("_variants"))
    return per_key.where(F.col("n_rows") > 1).select(
        *KEY, F.col("n_rows").cast("long"), (F.col("_variants") == 1).alias("identical"))


def missing_from_previous_day(history: DataFrame) -> DataFrame:
    """Stations reporting on a date but absent the day before, for dates whose previous day has rows."""
    keys = history.select(*KEY).distinct()
    days = keys.select(F.date_add("run_date", 1).alias("run_date")).distinct()
    before = keys.select(F.date_add("run_date", 1).alias("run_date"), "station")
    return keys.join(days, "run_date", "left_semi").join(before, KEY, "left_anti")


def score_history(history: DataFrame, features: DataFrame) -> DataFrame:
    """Each distinct history row scored against the total of its station on its run date."""
    h = distinct_rows(history)
    f = features.select("station", F.col("day").alias("run_date"), F.col("total").alias("actual"))
    return h.join(f, KEY, "inner").select(
        "run_date", "station", "actual", F.col("t0").alias("predicted"),
        abs_pct_error(F.col("actual"), F.col("t0")).alias("ape"))


def compare_accuracy(model: DataFrame, baseline: DataFrame) -> DataFrame:
    """Per station, the mean error of model forecasts next to that of a baseline.

    Both inputs are report rows; each is summarised with ``error_summary`` and
    the summaries are joined on station, keeping stations that either side
    has. ``model_better`` is true where both means exist and the model's is
    lower, false where both exist and it is not, and null otherwise.
    """
    m = error_summary(model).select("station", F.col("n_scored").alias("model_scored"),
                                    F.col("mean_ape").alias("model_mape"))
    b = error_summary(baseline).select("station", F.col("n_scored").alias("baseline_scored"),
                                       F.col("mean_ape").alias("baseline_mape"))
    out = m.join(b, "station", "full")
    return out.select("station",
                      F.coalesce("model_scored", F.lit(0)).alias("model_scored"), "model_mape",
                      F.coalesce("baseline_scored", F.lit(0)).alias("baseline_scored"), "baseline_mape",
                      (F.col("model_mape") < F.col("baseline_mape")).alias("model_better"))


def finite(c: str) -> F.Column:
    """The value of a column, null if it is NaN or infinite."""
    return F.when(is_finite(F.col(c)), F.col(c))


def accuracy_by_horizon(history: DataFrame, actual: DataFrame) -> DataFrame:
    """Errors of every recorded step against ``actual`` (station, day, actual); repeated rows count once."""
    steps = history.distinct().select("station", "run_date", F.posexplode(F.array(*FORECAST_STEPS)).alias("step", "t"))
    scored = steps.select("station", "step", F.expr("date_add(run_date, step)").alias("day"), finite("t").alias("t")).where("t is not null").join(actual, ["station", "day"])
    error = F.abs(F.col("actual") - F.col("t"))
    return scored.groupBy("station", "step").agg(
        F.count("*").alias("n_scored"), F.avg(F.col("t") - F.col("actual")).alias("bias"), F.avg(error).alias("mean_abs_error"),
        F.avg(F.when(F.col("actual") != 0, error / F.col("actual") * 100)).alias("mean_ape"))


def zone_outlook(history: DataFrame) -> DataFrame:
    """Forecast sums per run date at three levels; of several rows of a station the smallest forecast counts."""
    one = history.groupBy("run_date", "station").agg(F.min(F.struct(*FORECAST_STEPS)).alias("t")).select("run_date", "station", "t.*")
    part = lambda k: F.split_part(F.coalesce("station", F.lit("")), F.lit("/"), F.lit(k))
    none = F.lit(None).cast("string")
    levels = [("division", part(1), part(2)), ("zone", part(1), none), ("network", none, none)]
    groups = F.inline(F.array(*[F.struct(F.lit(n).alias("level"), z.alias("zone"), d.alias("division")) for n, z, d in levels]))
    sums = [F.sum(F.coalesce(finite(t), F.lit(0.0))).alias(t) for t in FORECAST_STEPS]
    return one.select("run_date", *FORECAST_STEPS, groups).groupBy("run_date", "level", "zone", "division").agg(F.count("*").alias("n_stations"), *sums)
