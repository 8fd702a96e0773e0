"""Jobs that build the flat demand table and its parts from the source tables.

Each job takes the folder holding the source tables. The default parameters are
those of the standard daily extract: headers raised 2019-01-01 to 2020-12-31,
on gauge 1, live on 2020-01-01.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rakecast.operators import extract as ex
from rakecast.plans import sql
from rakecast.sources import tables
from rakecast.sources.store import write_and_read

EXTRACT_START, EXTRACT_END, EXTRACT_AS_OF, GAUGE = "2019-01-01", "2020-12-31", "2020-01-01", 1
ARCHIVE_START, ARCHIVE_END = "2019-01-01", "2020-07-31"


def demand_table(spark: SparkSession, data_dir: str, start=EXTRACT_START, end=EXTRACT_END, as_of=EXTRACT_AS_OF,
                 gauge: int = GAUGE, with_archives: bool = False) -> DataFrame:
    """The flat demand table as a lazy plan, for jobs that build on it."""
    header = tables.live_header(spark, data_dir)
    if with_archives:
        header = ex.union_archives(header, tables.archive_header(spark, data_dir))
    return ex.extract_demand(header, tables.legs(spark, data_dir), tables.stations(spark, data_dir),
                             start, end, as_of, gauge)


def extract_demand(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the flat demand table over live headers and return the stored rows."""
    return write_and_read(spark, demand_table(spark, data_dir), "demand_extract", out)


EXTRACT_DEMAND_SQL = sql.extract_sql(EXTRACT_START, EXTRACT_END, EXTRACT_AS_OF, GAUGE)


def extract_demand_with_archives(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Training extract over live and archived headers stacked with repeats kept."""
    df = demand_table(spark, data_dir, ARCHIVE_START, ARCHIVE_END, with_archives=True)
    return write_and_read(spark, df, "demand_extract_archives", out)


EXTRACT_DEMAND_WITH_ARCHIVES_SQL = sql.extract_sql(ARCHIVE_START, ARCHIVE_END, EXTRACT_AS_OF, GAUGE,
                                                   header=sql.header_union_sql())


def live_headers(spark: SparkSession, data_dir: str, start="2020-06-01", end="2020-06-30",
                 as_of="2020-07-01", gauge: int = GAUGE) -> DataFrame:
    """Live headers on the gauge, raised in the window and not expired on ``as_of``."""
    return ex.live_headers(tables.live_header(spark, data_dir), start, end, as_of, gauge)


LIVE_HEADERS_SQL = """
SELECT * FROM dmnd_header
WHERE gauge = 1
  AND raised_at >= TIMESTAMP '2020-06-01 00:00:00' AND raised_at < TIMESTAMP '2020-07-01 00:00:00'
  AND (expires_at IS NULL OR CAST(expires_at AS DATE) >= DATE '2020-07-01')"""


def union_header_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live and archived headers stacked, tagged by ``source``."""
    return ex.union_archives(tables.live_header(spark, data_dir), tables.archive_header(spark, data_dir),
                             tag="source")


UNION_HEADER_ARCHIVES_SQL = """
SELECT *, 'live' AS source FROM dmnd_header
UNION ALL
SELECT *, 'archive' AS source FROM dmnd_header_arch"""


def header_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live headers joined to their legs."""
    return ex.header_legs(tables.live_header(spark, data_dir), tables.legs(spark, data_dir))


HEADER_LEGS_SQL = """
SELECT h.demand_id, l.leg_no, l.dest_code, h.origin_code, h.commodity, h.qty, h.raised_at
FROM dmnd_header h JOIN dmnd_legs l ON h.demand_id = l.demand_id"""


def origin_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin label of every live header whose origin is a known station."""
    return ex.origin_labels(tables.live_header(spark, data_dir), tables.stations(spark, data_dir))


ORIGIN_LABELS_SQL = """
SELECT h.demand_id,
       COALESCE(o.zone, '') || '/' || COALESCE(o.division, '') || '/' ||
       CASE WHEN h.serving_code IS NOT DISTINCT FROM h.origin_code THEN '' ELSE COALESCE(h.serving_code, '') || '/' END
       || o.code AS station
FROM dmnd_header h JOIN stn_master o ON h.origin_code = o.code"""


def destination_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination label of every leg whose destination is a known station."""
    return ex.destination_labels(tables.legs(spark, data_dir), tables.stations(spark, data_dir))


DESTINATION_LABELS_SQL = """
SELECT l.demand_id, l.leg_no, l.dest_code,
       COALESCE(d.zone, '') || '/' || COALESCE(d.division, '') || '/' || d.code AS destination
FROM dmnd_legs l JOIN stn_master d ON l.dest_code = d.code"""


def station_lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header and leg rows whose station codes are not in the station list.

    Each role is counted with a partial aggregation before the anti join, so only
    distinct codes travel to the lookup.
    """
    header = tables.live_header(spark, data_dir)
    legs = tables.legs(spark, data_dir)
    stations = tables.stations(spark, data_dir).select(F.col("code"))
    roles = (
        header.select(F.lit("origin").alias("role"), F.col("origin_code").alias("code"))
        .unionByName(header.where(F.col("serving_code").isNotNull())
                     .select(F.lit("serving").alias("role"), F.col("serving_code").alias("code")))
        .unionByName(legs.select(F.lit("destination").alias("role"), F.col("dest_code").alias("code")))
    )
    counted = roles.groupBy("role", "code").agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.join(stations, "code", "left_anti").select("role", "code", "n_rows")


STATION_LOOKUP_MISSES_SQL = """
WITH roles AS (
  SELECT 'origin' AS role, origin_code AS code FROM dmnd_header
  UNION ALL SELECT 'serving', serving_code FROM dmnd_header WHERE serving_code IS NOT NULL
  UNION ALL SELECT 'destination', dest_code FROM dmnd_legs)
SELECT role, code, COUNT(*) AS n_rows FROM roles
WHERE code NOT IN (SELECT code FROM stn_master)
GROUP BY role, code"""
