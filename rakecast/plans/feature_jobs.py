"""Jobs that build daily series and backlog features per station.

The forecasting window is 2020-04-01 to 2020-12-31 and the training year is
2019. Stations are those with rows of the commodity in the extract, whatever
their dates, so a station idle in the window still gets an all-zero series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rakecast.operators import backlog as bl
from rakecast.operators import extract as ex
from rakecast.operators import open_demand as od
from rakecast.operators import series as se
from rakecast.plans import sql
from rakecast.plans.extract_jobs import (ARCHIVE_END, ARCHIVE_START, EXTRACT_DEMAND_SQL,
                                         EXTRACT_DEMAND_WITH_ARCHIVES_SQL, GAUGE, demand_table)
from rakecast.sources import tables
from rakecast.sources.store import write_and_read

WINDOW_START, WINDOW_END = "2020-04-01", "2020-12-31"
TRAIN_START, TRAIN_END = "2019-01-01", "2019-12-31"
COMMODITY = ("CEMT",)


def cemt_rows(spark: SparkSession, data_dir: str, with_archives: bool = False) -> DataFrame:
    """Extract rows of the modelled commodity with a known station."""
    df = (demand_table(spark, data_dir, ARCHIVE_START, ARCHIVE_END, with_archives=True) if with_archives
          else demand_table(spark, data_dir))
    return se.filter_commodity(df, COMMODITY).where(F.col("station").isNotNull())


def features(spark: SparkSession, data_dir: str, start=WINDOW_START, end=WINDOW_END, floor: bool = True,
             with_archives: bool = False) -> DataFrame:
    """Daily features as a lazy plan."""
    return bl.build_features(demand_table(spark, data_dir, ARCHIVE_START, ARCHIVE_END, with_archives=True)
                             if with_archives else demand_table(spark, data_dir), start, end, floor)


def features_floored(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Floored daily features over the forecasting window, written as a table."""
    return write_and_read(spark, features(spark, data_dir), "features_floored", out)


_CEMT = sql.cemt_rows_sql(EXTRACT_DEMAND_SQL)
FEATURES_FLOORED_SQL = sql.features_sql(_CEMT, WINDOW_START, WINDOW_END, floor=True)


def features_signed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed daily features over the forecasting window."""
    return features(spark, data_dir, floor=False)


FEATURES_SIGNED_SQL = sql.features_sql(_CEMT, WINDOW_START, WINDOW_END, floor=False)


def features_training_window(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Signed features of the 2019 training year from live and archived headers, written as a table."""
    df = features(spark, data_dir, TRAIN_START, TRAIN_END, floor=False, with_archives=True)
    return write_and_read(spark, df, "features_training", out)


_CEMT_ARCH = sql.cemt_rows_sql(EXTRACT_DEMAND_WITH_ARCHIVES_SQL)
FEATURES_TRAINING_WINDOW_SQL = sql.features_sql(_CEMT_ARCH, TRAIN_START, TRAIN_END, floor=False)


def commodity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floored features for every commodity as written, one series per commodity and station."""
    out = bl.build_features(demand_table(spark, data_dir), WINDOW_START, WINDOW_END, True, commodities=None)
    return out.select("commodity", "station", "day", *bl.FEATURE_COLUMNS)


COMMODITY_FEATURES_SQL = sql.features_sql(
    f"SELECT * FROM ({EXTRACT_DEMAND_SQL}) e WHERE commodity IS NOT NULL AND station IS NOT NULL",
    WINDOW_START, WINDOW_END, floor=True, keys="commodity, station")


def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity demanded per station and day raised, CEMT only."""
    return se.daily_demand(cemt_rows(spark, data_dir))


DAILY_DEMAND_SQL = f"""
SELECT station, CAST(raised_at AS DATE) AS day, CAST(SUM(COALESCE(qty, 0)) AS BIGINT) AS demand
FROM ({_CEMT}) r GROUP BY ALL"""


def daily_met(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity met per station and day met, CEMT only."""
    return se.daily_met(cemt_rows(spark, data_dir))


DAILY_MET_SQL = f"""
SELECT station, CAST(met_at AS DATE) AS day, CAST(SUM(COALESCE(qty, 0)) AS BIGINT) AS met
FROM ({_CEMT}) r WHERE met_at IS NOT NULL GROUP BY ALL"""


def active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations with CEMT demand, their row count and first raise."""
    return se.active_stations(cemt_rows(spark, data_dir))


ACTIVE_STATIONS_SQL = f"""
SELECT station, COUNT(*) AS n_rows, MIN(raised_at) AS first_raised FROM ({_CEMT}) r GROUP BY station"""


def dense_daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free daily demand and met per station over the forecasting window."""
    return se.dense_daily_flows(cemt_rows(spark, data_dir), WINDOW_START, WINDOW_END)


DENSE_DAILY_FLOWS_SQL = f"""
WITH {sql.dense_sql(_CEMT, WINDOW_START, WINDOW_END)}
SELECT station, day, demand, met FROM dense"""


def floored_backlog(spark: SparkSession, data_dir: str, slice_days: int | None = None) -> DataFrame:
    """Floored and signed closing backlog per station and day; ``slice_days`` cuts very long series for more tasks."""
    dense = se.dense_daily_flows(cemt_rows(spark, data_dir), WINDOW_START, WINDOW_END)
    both = bl.sliced_backlog(dense, slice_days) if slice_days else bl.floored_and_signed(dense)
    return both.select("station", "day", "close", "signed_close")


FLOORED_BACKLOG_SQL = f"""
SELECT f.station, f.day, f.close, s.close AS signed_close
FROM ({FEATURES_FLOORED_SQL}) f JOIN ({FEATURES_SIGNED_SQL}) s ON f.station = s.station AND f.day = s.day"""


def total_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total outstanding demand per station and day (floored backlog)."""
    return features(spark, data_dir).select("station", "day", "total")


TOTAL_DEMAND_SQL = f"SELECT station, day, total FROM ({FEATURES_FLOORED_SQL}) f"


def rolling_total_extrema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-day extrema of total outstanding demand with the changing frame."""
    return features(spark, data_dir).select("station", "day", "max_total", "min_total")


ROLLING_TOTAL_EXTREMA_SQL = f"SELECT station, day, max_total, min_total FROM ({FEATURES_FLOORED_SQL}) f"


def features_with_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floored features plus the pre-floor balance ``close[i-1] + demand - met``."""
    f = features(spark, data_dir)
    w = Window.partitionBy("station").orderBy("day")
    return f.withColumn("balance", F.lag("close", 1, 0).over(w) + F.col("demand") - F.col("met"))


def station_backlog_snapshot(spark: SparkSession, data_dir: str, end=WINDOW_END) -> DataFrame:
    """End-of-window backlog per station, its peak and how often it was floored."""
    f = features_with_resets(spark, data_dir)
    last = F.col("day") == F.lit(end).cast("date")
    return f.groupBy("station").agg(
        F.max(F.when(last, F.col("close"))).alias("last_close"),
        F.max(F.when(last, F.col("total"))).alias("last_total"),
        F.max("total").alias("peak_total"),
        F.min_by("day", F.struct(-F.col("total"), F.col("day"))).alias("peak_day"),
        F.count(F.when(F.col("balance") < 0, True)).alias("floored_days"),
    )


STATION_BACKLOG_SNAPSHOT_SQL = f"""
WITH f AS ({FEATURES_FLOORED_SQL}),
b AS (SELECT *, COALESCE(LAG(close) OVER (PARTITION BY station ORDER BY day), 0) + demand - met AS balance FROM f)
SELECT station,
       MAX(CASE WHEN day = DATE '{WINDOW_END}' THEN close END) AS last_close,
       MAX(CASE WHEN day = DATE '{WINDOW_END}' THEN total END) AS last_total,
       MAX(total) AS peak_total,
       ARG_MIN(day, (-total, day)) AS peak_day,
       COUNT(*) FILTER (WHERE balance < 0) AS floored_days
FROM b GROUP BY station"""


def floor_reset_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a station's backlog would have gone negative, with the deficit."""
    f = features_with_resets(spark, data_dir)
    return f.where(F.col("balance") < 0).select("station", "day", (-F.col("balance")).cast("long").alias("deficit"))


FLOOR_RESET_DAYS_SQL = f"""
WITH f AS ({FEATURES_FLOORED_SQL}),
b AS (SELECT *, COALESCE(LAG(close) OVER (PARTITION BY station ORDER BY day), 0) + demand - met AS balance FROM f)
SELECT station, day, CAST(-balance AS BIGINT) AS deficit FROM b WHERE balance < 0"""


def backlog_divergence(spark: SparkSession, data_dir: str, end=WINDOW_END) -> DataFrame:
    """Per station, how far the signed backlog drifts from the floored one.

    Both backlogs come from one dense series in one window pass.
    """
    dense = se.dense_daily_flows(cemt_rows(spark, data_dir), WINDOW_START, end)
    both = bl.floored_and_signed(dense)
    last = F.col("day") == F.lit(end).cast("date")
    return both.groupBy("station").agg(
        F.count(F.when(F.col("close") != F.col("signed_close"), True)).alias("diff_days"),
        F.max(F.col("close") - F.col("signed_close")).alias("max_gap"),
        F.max(F.when(last, F.col("signed_close"))).alias("last_signed"),
        F.max(F.when(last, F.col("close"))).alias("last_floored"),
    )


BACKLOG_DIVERGENCE_SQL = f"""
WITH b AS ({FLOORED_BACKLOG_SQL})
SELECT station,
       COUNT(*) FILTER (WHERE close <> signed_close) AS diff_days,
       MAX(close - signed_close) AS max_gap,
       MAX(CASE WHEN day = DATE '{WINDOW_END}' THEN signed_close END) AS last_signed,
       MAX(CASE WHEN day = DATE '{WINDOW_END}' THEN close END) AS last_floored
FROM b GROUP BY station"""


def total_demand_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of each station's daily total.

    ``percentile_approx`` keeps a bounded sketch per station, so the cost does
    not grow with the number of days; the accuracy bounds the rank error by
    ``1 / accuracy`` of the days, and every value returned is an actual total.
    """
    f = features(spark, data_dir)
    p = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return (f.groupBy("station").agg(F.count(F.lit(1)).alias("n_days"), p.alias("p"))
            .select("station", "n_days", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"),
                    F.col("p")[2].alias("p99")))


def leg_fanout_double_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, quantity over all leg rows against quantity over distinct demands.

    Demands are first reduced to one row each (a partial aggregation per
    ``(station, demand_id)``), then summed per station.
    """
    rows = se.filter_commodity(demand_table(spark, data_dir), COMMODITY)
    per_demand = rows.groupBy("station", "demand_id").agg(
        F.sum(F.coalesce("qty", F.lit(0))).alias("qty_rows"),
        F.first(F.coalesce("qty", F.lit(0))).alias("qty_once"),
        F.count(F.lit(1)).alias("n"),
    )
    return per_demand.groupBy("station").agg(
        F.sum("qty_rows").cast("long").alias("qty_rows"),
        F.sum("qty_once").cast("long").alias("qty_demands"),
        F.count(F.when(F.col("n") > 1, True)).alias("multi_leg_demands"),
    )


LEG_FANOUT_DOUBLE_COUNT_SQL = f"""
WITH r AS (SELECT * FROM ({EXTRACT_DEMAND_SQL}) e WHERE commodity = 'CEMT'),
d AS (SELECT station, demand_id, SUM(COALESCE(qty, 0)) AS qty_rows, ANY_VALUE(COALESCE(qty, 0)) AS qty_once,
             COUNT(*) AS n FROM r GROUP BY station, demand_id)
SELECT station, CAST(SUM(qty_rows) AS BIGINT) AS qty_rows, CAST(SUM(qty_once) AS BIGINT) AS qty_demands,
       COUNT(*) FILTER (WHERE n > 1) AS multi_leg_demands
FROM d GROUP BY station"""


def open_demand_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is truly outstanding per station and day, next to the backlog that the features carry.

    Live and archived demands count once each, a demand in both tables by its live row, whether or
    not they have legs. The backlog is null for stations that the features leave out.
    """
    live, archived = tables.live_header(spark, data_dir), tables.archive_header(spark, data_dir)
    headers = ex.union_archives(live, archived.join(live.select("demand_id"), "demand_id", "left_anti"))
    wanted = se.filter_commodity(ex.filter_gauge(headers, GAUGE), COMMODITY)
    demands = ex.join_origin(wanted, tables.stations(spark, data_dir))
    backlog = features(spark, data_dir).select("station", "day", F.col("close").alias("backlog"))
    return od.open_by_day(demands, WINDOW_START, WINDOW_END).join(backlog, ["station", "day"], "left")


OPEN_DEMAND_BY_DAY_SQL = f"""
WITH h AS (SELECT * FROM dmnd_header UNION ALL
           SELECT * FROM dmnd_header_arch a WHERE a.demand_id NOT IN (SELECT demand_id FROM dmnd_header)),
m AS (SELECT COALESCE(o.zone, '') || '/' || COALESCE(o.division, '') || '/' ||
             CASE WHEN h.serving_code IS NOT DISTINCT FROM h.origin_code THEN '' ELSE COALESCE(h.serving_code, '') || '/' END
             || o.code AS station, CAST(h.raised_at AS DATE) AS raised, CAST(h.met_at AS DATE) AS met,
             CAST(h.expires_at AS DATE) AS expires, COALESCE(h.qty, 0) AS qty
      FROM h JOIN stn_master o ON h.origin_code = o.code WHERE h.gauge = 1 AND h.commodity = 'CEMT'),
g AS (SELECT s.station, CAST(d.day AS DATE) AS day FROM (SELECT DISTINCT station FROM m) s,
      (SELECT unnest(generate_series(DATE '{WINDOW_START}', DATE '{WINDOW_END}', INTERVAL 1 DAY)) AS day) d),
c AS (SELECT g.station, g.day, COUNT(m.raised) AS open_demands, CAST(COALESCE(SUM(m.qty), 0) AS BIGINT) AS open_qty,
             CAST(g.day - MIN(m.raised) AS INTEGER) AS oldest_days
      FROM g LEFT JOIN m ON m.station = g.station AND m.raised <= g.day AND (m.met IS NULL OR m.met > g.day)
                        AND (m.expires IS NULL OR m.expires >= g.day)
      GROUP BY g.station, g.day)
SELECT c.*, f.close AS backlog FROM c LEFT JOIN ({FEATURES_FLOORED_SQL}) f ON f.station = c.station AND f.day = c.day"""
