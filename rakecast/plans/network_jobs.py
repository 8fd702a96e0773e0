"""Jobs about the network as a whole: how long demands wait, and where wagons gather or run short.

Live and archived headers count together; a demand in both tables counts once, by its live row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rakecast.functions.dates import day_literal, midnight
from rakecast.operators import extract as ex
from rakecast.operators import series as se
from rakecast.plans.extract_jobs import GAUGE
from rakecast.plans.feature_jobs import COMMODITY
from rakecast.sources import tables

LAST_DAY = "2020-12-31"
BALANCE_YEAR = ("2020-01-01", "2021-01-01")


def all_demands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every demand once, with the header row that counts."""
    live, archived = tables.live_header(spark, data_dir), tables.archive_header(spark, data_dir)
    return ex.union_archives(live, archived.join(live.select("demand_id"), "demand_id", "left_anti"))


def waits(demands: DataFrame, last_day: str) -> DataFrame:
    """(station, wait_days, is_met) for each demand: days until wagons came, or until it expired or ``last_day``."""
    end = F.least(day_literal(last_day), F.to_date("expires_at"))
    met = F.coalesce(F.to_date("met_at") <= end, F.lit(False))
    wait = F.datediff(F.when(met, F.to_date("met_at")).otherwise(end), F.to_date("raised_at"))
    return demands.select("station", F.greatest(wait, F.lit(0)).alias("wait_days"), met.alias("is_met"))


def waiting_curve(rows: DataFrame) -> DataFrame:
    """The share of demands still waiting after each wait, from ``waits``.

    Demands never met count among those waiting for as long as they were seen to wait (the
    product-limit estimate). Rows are first counted by station and wait, so the windows run over
    days and not over demands.
    """
    counts = rows.groupBy("station", "wait_days").agg(F.count("*").alias("n"), F.count_if("is_met").alias("met"))
    later = Window.partitionBy("station").orderBy(F.col("wait_days").desc())
    seen = counts.withColumn("waiting", F.sum("n").over(later)).where("met > 0")
    so_far = Window.partitionBy("station").orderBy("wait_days").rowsBetween(Window.unboundedPreceding, 0)
    return seen.select("station", "wait_days", "waiting", "met",
                       F.product(1 - F.col("met") / F.col("waiting")).over(so_far).alias("share_waiting"))


def waiting_time_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long cement demands wait for wagons at each loading station."""
    wanted = se.filter_commodity(ex.filter_gauge(all_demands(spark, data_dir), GAUGE), COMMODITY)
    known = wanted.where(F.col("raised_at") < midnight("2021-01-01"))
    return waiting_curve(waits(ex.join_origin(known, tables.stations(spark, data_dir)), LAST_DAY))


_ALL = """(SELECT * FROM dmnd_header UNION ALL
      SELECT * FROM dmnd_header_arch a WHERE NOT EXISTS (SELECT 1 FROM dmnd_header l WHERE l.demand_id = a.demand_id))"""

WAITING_TIME_CURVE_SQL = f"""
WITH d AS (
  SELECT COALESCE(o.zone, '') || '/' || COALESCE(o.division, '') || '/' ||
         CASE WHEN h.serving_code IS NOT DISTINCT FROM h.origin_code THEN '' ELSE COALESCE(h.serving_code, '') || '/' END || o.code AS station,
         CAST(h.raised_at AS DATE) AS raised, CAST(h.met_at AS DATE) AS met_on,
         LEAST(DATE '{LAST_DAY}', COALESCE(CAST(h.expires_at AS DATE), DATE '{LAST_DAY}')) AS last_on
  FROM {_ALL} h JOIN stn_master o ON h.origin_code = o.code
  WHERE h.gauge = {GAUGE} AND h.commodity = 'CEMT' AND h.raised_at < TIMESTAMP '2021-01-01 00:00:00'),
w AS (SELECT station, COALESCE(met_on <= last_on, false) AS is_met,
             GREATEST(0, CASE WHEN met_on <= last_on THEN met_on - raised ELSE last_on - raised END) AS wait_days FROM d),
k AS (SELECT DISTINCT station, wait_days FROM w WHERE is_met),
c AS (SELECT k.station, k.wait_days, COUNT(*) AS waiting, COUNT(*) FILTER (WHERE w.is_met AND w.wait_days = k.wait_days) AS met
      FROM k JOIN w ON w.station = k.station AND w.wait_days >= k.wait_days GROUP BY ALL)
SELECT station, CAST(wait_days AS INTEGER) AS wait_days, waiting, met,
       PRODUCT(1 - met / waiting) OVER (PARTITION BY station ORDER BY wait_days) AS share_waiting
FROM c"""


def wagon_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wagons loaded and unloaded in each division by month and wagon type.

    A demand's wagons are loaded at its origin and unloaded where its last leg ends.
    """
    lo, hi = map(midnight, BALANCE_YEAR)
    met = ex.filter_gauge(all_demands(spark, data_dir), GAUGE).where((F.col("met_at") >= lo) & (F.col("met_at") < hi))
    last_leg = tables.legs(spark, data_dir).groupBy("demand_id").agg(F.min(F.struct(-F.col("leg_no"), F.col("dest_code"))).alias("leg"))
    place = lambda kind: tables.stations(spark, data_dir).select(
        F.col("code").alias(f"{kind}_code"), F.struct(*[F.coalesce(c, F.lit("")).alias(c) for c in ("zone", "division")]).alias(kind))
    moved = (met.select("demand_id", F.trunc("met_at", "month").alias("month"), "rake_type", "origin_code", F.coalesce("qty", F.lit(0)).alias("qty"))
             .join(last_leg.select("demand_id", F.col("leg.dest_code").alias("dest_code")), "demand_id")
             .join(place("origin").withColumnRenamed("origin_code", "_origin"), F.col("origin_code") == F.col("_origin"))
             .join(place("dest").withColumnRenamed("dest_code", "_dest"), F.col("dest_code") == F.col("_dest")))
    zero = F.lit(0).cast("bigint")
    sides = F.array(F.struct(F.col("origin.*"), F.col("qty").alias("loaded"), zero.alias("unloaded")),
                    F.struct(F.col("dest.*"), zero.alias("loaded"), F.col("qty").alias("unloaded")))
    sums = moved.select("month", "rake_type", F.inline(sides)).groupBy("month", "rake_type", "zone", "division").agg(
        F.sum("loaded").alias("loaded"), F.sum("unloaded").alias("unloaded"))
    return sums.withColumn("balance", F.col("unloaded") - F.col("loaded"))


WAGON_BALANCE_SQL = f"""
WITH l AS (SELECT demand_id, dest_code FROM dmnd_legs
           QUALIFY ROW_NUMBER() OVER (PARTITION BY demand_id ORDER BY leg_no DESC, dest_code) = 1),
d AS (SELECT CAST(date_trunc('month', h.met_at) AS DATE) AS month, h.rake_type, COALESCE(h.qty, 0) AS qty,
             o.zone AS oz, o.division AS od, t.zone AS tz, t.division AS td
      FROM {_ALL} h JOIN l ON h.demand_id = l.demand_id JOIN stn_master o ON h.origin_code = o.code JOIN stn_master t ON l.dest_code = t.code
      WHERE h.gauge = {GAUGE} AND h.met_at >= TIMESTAMP '{BALANCE_YEAR[0]} 00:00:00' AND h.met_at < TIMESTAMP '{BALANCE_YEAR[1]} 00:00:00'),
s AS (SELECT month, rake_type, oz AS zone, od AS division, qty AS loaded, 0 AS unloaded FROM d
      UNION ALL SELECT month, rake_type, tz, td, 0, qty FROM d)
SELECT month, rake_type, COALESCE(zone, '') AS zone, COALESCE(division, '') AS division, CAST(SUM(loaded) AS BIGINT) AS loaded,
       CAST(SUM(unloaded) AS BIGINT) AS unloaded, CAST(SUM(unloaded) - SUM(loaded) AS BIGINT) AS balance
FROM s GROUP BY ALL"""
