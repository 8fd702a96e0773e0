"""Jobs that turn daily features into model inputs, labels and samples."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rakecast.functions.dates import as_date, run_window
from rakecast.operators import backlog as bl
from rakecast.operators import samples as sm
from rakecast.plans import feature_jobs as fj
from rakecast.plans import sql
from rakecast.plans.extract_jobs import EXTRACT_DEMAND_SQL, demand_table
from rakecast.sources.store import write_and_read

RUN_DATE = "2020-12-01"
LITERAL_START, LITERAL_END = "2020-08-01", "2020-12-10"


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input vector per station and day from the floored features."""
    return sm.feature_vector(fj.features(spark, data_dir)).select("station", "day", "vec")


def lookback_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five previous days' vectors for every day of the floored features."""
    return sm.lookback_windows(fj.features(spark, data_dir))


def horizon_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The totals of each day and the next four, from the floored features."""
    return sm.horizon_labels(fj.features(spark, data_dir))


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed 2019 features from live and archived headers, as a lazy plan."""
    return fj.features(spark, data_dir, fj.TRAIN_START, fj.TRAIN_END, floor=False, with_archives=True)


def training_samples_strict(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Strict training samples of the 2019 year, written as the sample table."""
    return write_and_read(spark, sm.training_samples(training_features(spark, data_dir), "strict"),
                          "samples_strict", out)


def training_samples_padded(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Training samples with the original padded labels."""
    return write_and_read(spark, sm.training_samples(training_features(spark, data_dir), "padded"),
                          "samples_padded", out)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train part (all but the last day) and test part (last five days) of each training series."""
    return sm.split_series(training_features(spark, data_dir)).select(
        "station", "day", "part", "total", "close", "max_total", "min_total")


def recent_features(spark: SparkSession, data_dir: str, run_date=RUN_DATE, floor: bool = True,
                    demand: DataFrame | None = None) -> DataFrame:
    """Features over the ten days before ``run_date``; the backlog starts at 0 on the first."""
    start, end = run_window(run_date)
    demand = demand if demand is not None else demand_table(spark, data_dir)
    return bl.build_features(demand, start, end, floor)


def latest_model_input(spark: SparkSession, data_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Each station's last five days of floored features before ``run_date`` as one input."""
    return sm.latest_window(recent_features(spark, data_dir, run_date))


def last_days_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last five days of each station's floored features."""
    return sm.last_days(fj.features(spark, data_dir), 5)


def first_days_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four days of each station's training series."""
    return sm.first_days(training_features(spark, data_dir), 4).select(
        "station", "day", "total", "close", "max_total", "min_total")


def first_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five CEMT stations in extract order."""
    return sm.first_stations(fj.cemt_rows(spark, data_dir), 5)


def training_sample_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: days, active days, strict and padded sample counts, zero-total days."""
    f = training_features(spark, data_dir)
    n = F.count(F.lit(1))
    return f.groupBy("station").agg(
        n.alias("n_days"),
        F.count(F.when((F.col("demand") > 0) | (F.col("met") > 0), True)).alias("active_days"),
        F.greatest(F.lit(0).cast("long"), n - 9).alias("n_strict"),
        F.greatest(F.lit(0).cast("long"), n - 6).alias("n_padded"),
        F.count(F.when(F.col("total") == 0, True)).alias("zero_total_days"),
    )


def actual_total(spark: SparkSession, data_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Total of the day before ``run_date`` in the ten-day floored build, per station."""
    return sm.actual_total(recent_features(spark, data_dir, run_date))


def actual_total_literal_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row 9 of the fixed 2020-08-01 .. 2020-12-10 window, and the last total for comparison."""
    f = bl.build_features(demand_table(spark, data_dir), LITERAL_START, LITERAL_END, floor=True)
    row9 = as_date(LITERAL_START) + dt.timedelta(days=9)
    return f.groupBy("station").agg(
        F.max(F.when(F.col("day") == F.lit(row9), F.col("total"))).alias("actual"),
        F.max(F.when(F.col("day") == F.lit(as_date(LITERAL_END)), F.col("total"))).alias("last_total"))


def stations_without_model(spark: SparkSession, data_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Stations needing a forecast on ``run_date`` with no training samples, and their recent rows."""
    need = latest_model_input(spark, data_dir, run_date).select("station")
    trained = sm.training_samples(training_features(spark, data_dir), "strict").select("station").distinct()
    start, end = run_window(run_date)
    rows = fj.cemt_rows(spark, data_dir)
    lo, hi = F.lit(start.isoformat()).cast("timestamp_ntz"), F.lit(as_date(run_date).isoformat()).cast("timestamp_ntz")
    recent = (rows.where((F.col("raised_at") >= lo) & (F.col("raised_at") < hi))
              .groupBy("station").agg(F.count(F.lit(1)).alias("n_recent_rows")))
    missing = need.join(trained, "station", "left_anti")
    return (missing.join(recent, "station", "left")
            .select("station", F.coalesce("n_recent_rows", F.lit(0)).cast("long").alias("n_recent_rows")))


_CEMT = sql.cemt_rows_sql(EXTRACT_DEMAND_SQL)
_TRAIN = fj.FEATURES_TRAINING_WINDOW_SQL
RECENT_FEATURES_SQL = sql.features_sql(_CEMT, "2020-11-21", "2020-11-30", floor=True)

FEATURE_VECTORS_SQL = f"""
SELECT station, day, [CAST(total AS DOUBLE), CAST(close AS DOUBLE), CAST(max_total AS DOUBLE),
       CAST(min_total AS DOUBLE)] AS vec
FROM ({fj.FEATURES_FLOORED_SQL}) f"""


def _vec_sql(features_sql: str) -> str:
    return f"""
SELECT *, [CAST(total AS DOUBLE), CAST(close AS DOUBLE), CAST(max_total AS DOUBLE), CAST(min_total AS DOUBLE)] AS vec,
       ROW_NUMBER() OVER (PARTITION BY station ORDER BY day) - 1 AS i,
       COUNT(*) OVER (PARTITION BY station) AS n
FROM ({features_sql}) f"""


def _x_sql(vectors: str) -> str:
    return f"""
SELECT a.station, a.day, a.i, a.n, list(b.vec ORDER BY b.day) AS x
FROM ({vectors}) a JOIN ({vectors}) b ON a.station = b.station AND b.i BETWEEN a.i - 5 AND a.i - 1
WHERE a.i >= 5 GROUP BY a.station, a.day, a.i, a.n"""


def _y_sql(vectors: str) -> str:
    return f"""
SELECT a.station, a.day, list(CAST(b.total AS DOUBLE) ORDER BY b.day) AS y
FROM ({vectors}) a JOIN ({vectors}) b ON a.station = b.station AND b.i BETWEEN a.i AND a.i + 4
WHERE a.i <= a.n - 5 GROUP BY a.station, a.day"""


_FLOORED_VEC = _vec_sql(fj.FEATURES_FLOORED_SQL)
LOOKBACK_WINDOWS_SQL = f"SELECT station, day, x FROM ({_x_sql(_FLOORED_VEC)}) s"
HORIZON_LABELS_SQL = _y_sql(_FLOORED_VEC)

_TRAIN_VEC = _vec_sql(_TRAIN)
TRAINING_SAMPLES_STRICT_SQL = f"""
SELECT x.station, x.day, x.x, y.y FROM ({_x_sql(_TRAIN_VEC)}) x JOIN ({_y_sql(_TRAIN_VEC)}) y
ON x.station = y.station AND x.day = y.day"""

TRAINING_SAMPLES_PADDED_SQL = f"""
WITH v AS ({_TRAIN_VEC}),
padded AS (
  SELECT station, i AS pos, CAST(total AS DOUBLE) AS total FROM v WHERE i <= n - 2
  UNION ALL
  SELECT station, (n - 1) + (i - (n - 5)) AS pos, CAST(total AS DOUBLE) FROM v WHERE i BETWEEN n - 5 AND n - 2),
xs AS ({_x_sql("SELECT * FROM v")})
SELECT xs.station, xs.day, xs.x, list(p.total ORDER BY p.pos) AS y
FROM xs JOIN padded p ON p.station = xs.station AND p.pos BETWEEN xs.i AND xs.i + 4
WHERE xs.i <= xs.n - 2 GROUP BY xs.station, xs.day, xs.x"""

TRAIN_TEST_SPLIT_SQL = f"""
WITH f AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY station ORDER BY day DESC) AS r FROM ({_TRAIN}) t)
SELECT station, day, 'train' AS part, total, close, max_total, min_total FROM f WHERE r > 1
UNION ALL
SELECT station, day, 'test', total, close, max_total, min_total FROM f WHERE r <= 5"""

LATEST_MODEL_INPUT_SQL = f"""
WITH v AS ({_vec_sql(RECENT_FEATURES_SQL)})
SELECT station, list(vec ORDER BY day) AS x FROM v WHERE i >= n - 5 GROUP BY station"""

LAST_DAYS_PER_STATION_SQL = f"""
SELECT station, day, demand, met, close, total, max_total, min_total FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY station ORDER BY day DESC) AS r FROM ({fj.FEATURES_FLOORED_SQL}) f)
WHERE r <= 5"""

FIRST_DAYS_PER_STATION_SQL = f"""
SELECT station, day, total, close, max_total, min_total FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY station ORDER BY day) AS r FROM ({_TRAIN}) f)
WHERE r <= 4"""

FIRST_STATIONS_SQL = f"""
WITH f AS (SELECT station, ARG_MIN(demand_id, (demand_id, leg_no)) AS first_demand_id,
                  ARG_MIN(leg_no, (demand_id, leg_no)) AS first_leg_no
           FROM ({_CEMT}) r GROUP BY station)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY first_demand_id, first_leg_no, station) AS INTEGER) AS rank,
       station, first_demand_id, first_leg_no
FROM f ORDER BY first_demand_id, first_leg_no, station LIMIT 5"""

TRAINING_SAMPLE_COVERAGE_SQL = f"""
SELECT station, COUNT(*) AS n_days, COUNT(*) FILTER (WHERE demand > 0 OR met > 0) AS active_days,
       GREATEST(0, COUNT(*) - 9) AS n_strict, GREATEST(0, COUNT(*) - 6) AS n_padded,
       COUNT(*) FILTER (WHERE total = 0) AS zero_total_days
FROM ({_TRAIN}) f GROUP BY station"""

ACTUAL_TOTAL_SQL = f"SELECT station, total AS actual FROM ({RECENT_FEATURES_SQL}) f WHERE day = DATE '2020-11-30'"

ACTUAL_TOTAL_LITERAL_WINDOW_SQL = f"""
SELECT station, MAX(CASE WHEN day = DATE '2020-08-10' THEN total END) AS actual,
       MAX(CASE WHEN day = DATE '{LITERAL_END}' THEN total END) AS last_total
FROM ({sql.features_sql(_CEMT, LITERAL_START, LITERAL_END, floor=True)}) f GROUP BY station"""

STATIONS_WITHOUT_MODEL_SQL = f"""
WITH need AS (SELECT DISTINCT station FROM ({RECENT_FEATURES_SQL}) f),
trained AS (SELECT station FROM ({_TRAIN}) t GROUP BY station HAVING COUNT(*) >= 10),
recent AS (SELECT station, COUNT(*) AS n FROM ({_CEMT}) r
           WHERE raised_at >= TIMESTAMP '2020-11-21' AND raised_at < TIMESTAMP '2020-12-01' GROUP BY station)
SELECT need.station, CAST(COALESCE(recent.n, 0) AS BIGINT) AS n_recent_rows
FROM need LEFT JOIN recent ON need.station = recent.station
WHERE need.station NOT IN (SELECT station FROM trained)"""
