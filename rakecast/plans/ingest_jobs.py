"""Jobs over the flat demand file: ingest with quarantine, day parsing, quality
checks, training features built from the file, and the CSV export of the extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rakecast import schemas
from rakecast.operators import backlog as bl
from rakecast.operators import quality as qa
from rakecast.operators.extract import union_archives
from rakecast.plans import sql
from rakecast.plans.extract_jobs import demand_table
from rakecast.plans.feature_jobs import TRAIN_END, TRAIN_START
from rakecast.session import new_folder
from rakecast.sources import extract_file as xf
from rakecast.sources import files, tables
from rakecast.sources.store import write_table


def ingest(spark: SparkSession, text: DataFrame, out: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Validate the text table; write typed valid rows and the quarantine; return both as stored."""
    out = out or new_folder(spark, "ingest")
    valid, quarantine = xf.validate(text)
    # Each output is a filtered scan of the input; a row lands in exactly one of them.
    write_table(valid, f"{out}/valid")
    write_table(quarantine, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/valid"), spark.read.parquet(f"{out}/quarantine")


def ingest_demand_extract(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Typed valid rows of the flat demand file (the quarantine is written beside them)."""
    valid, _ = ingest(spark, tables.extract_file(spark, data_dir), out)
    return valid


_PARSED = r"""
SELECT *,
  CASE WHEN regexp_full_match(raised_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
       THEN try_strptime(raised_at, '%Y-%m-%d %H:%M:%S')
       WHEN regexp_full_match(raised_at, '\d{4}-\d{2}-\d{2}') THEN try_strptime(raised_at, '%Y-%m-%d') END AS r_ts,
  CASE WHEN regexp_full_match(met_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
       THEN try_strptime(met_at, '%Y-%m-%d %H:%M:%S')
       WHEN regexp_full_match(met_at, '\d{4}-\d{2}-\d{2}') THEN try_strptime(met_at, '%Y-%m-%d') END AS m_ts,
  CASE WHEN regexp_full_match(expected_load_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
       THEN try_strptime(expected_load_at, '%Y-%m-%d %H:%M:%S')
       WHEN regexp_full_match(expected_load_at, '\d{4}-\d{2}-\d{2}')
       THEN try_strptime(expected_load_at, '%Y-%m-%d') END AS e_ts,
  (qty IS NULL OR qty IN ('', 'N/A')) AS qty_null,
  regexp_full_match(qty, ' *[+-]?[0-9]+(\.0+)? *') AS qty_form,
  TRY_CAST(regexp_extract(qty, '^ *([+-]?[0-9]+)', 1) AS BIGINT) AS qty_val,
  regexp_full_match(leg_no, ' *[+-]?[0-9]+ *') AS leg_form,
  TRY_CAST(regexp_extract(leg_no, '^ *([+-]?[0-9]+)', 1) AS INTEGER) AS leg_val
FROM demand_extract"""

_CHECKED = f"""
SELECT *,
  CASE WHEN r_ts IS NULL THEN 'raised_at'
       WHEN NOT (qty_null OR (COALESCE(qty_form, false) AND qty_val IS NOT NULL)) THEN 'qty'
       WHEN NOT (COALESCE(leg_form, false) AND leg_val IS NOT NULL) THEN 'leg_no'
       WHEN NOT (met_at IS NULL OR met_at IN ('', 'NaT') OR m_ts IS NOT NULL) THEN 'met_at' END AS reason
FROM ({_PARSED}) p"""

INGEST_DEMAND_EXTRACT_SQL = f"""
SELECT demand_id, rake_type, consignor, consignee, r_ts AS raised_at, e_ts AS expected_load_at,
       m_ts AS met_at, status, station, commodity, CASE WHEN qty_null THEN NULL ELSE qty_val END AS qty,
       leg_val AS leg_no, destination
FROM ({_CHECKED}) c WHERE reason IS NULL"""


def extract_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected flat-file rows per reason."""
    _, quarantine = xf.validate(tables.extract_file(spark, data_dir))
    return xf.quarantine_summary(quarantine)


EXTRACT_QUARANTINE_SUMMARY_SQL = f"""
SELECT reason, COUNT(*) AS n_rows, MIN(demand_id) AS example
FROM ({_CHECKED}) c WHERE reason IS NOT NULL GROUP BY reason"""


def features_from_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed 2019 features from the valid rows of the flat demand file."""
    valid, _ = xf.validate(tables.extract_file(spark, data_dir))
    return bl.build_features(valid, TRAIN_START, TRAIN_END, floor=False)


FEATURES_FROM_EXTRACT_SQL = sql.features_sql(
    f"SELECT * FROM ({INGEST_DEMAND_EXTRACT_SQL}) v WHERE commodity = 'CEMT' AND station IS NOT NULL",
    TRAIN_START, TRAIN_END, floor=False)


def parse_demand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days of the raised and met texts of the flat file."""
    return qa.parse_days(tables.extract_file(spark, data_dir))


PARSE_DEMAND_DAYS_SQL = r"""
SELECT demand_id, leg_no,
  CASE WHEN regexp_full_match(split_part(raised_at, ' ', 1), '\d{4}-\d{2}-\d{2}')
       THEN CAST(try_strptime(split_part(raised_at, ' ', 1), '%Y-%m-%d') AS DATE) END AS raised_day,
  CASE WHEN regexp_full_match(split_part(met_at, ' ', 1), '\d{4}-\d{2}-\d{2}')
       THEN CAST(try_strptime(split_part(met_at, ' ', 1), '%Y-%m-%d') AS DATE) END AS met_day
FROM demand_extract"""


def duplicate_extract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat-file rows occurring more than once, per demand and leg text."""
    return qa.duplicate_rows(xf.as_text_table(tables.extract_file(spark, data_dir)), ["demand_id", "leg_no"])


_ALL = ", ".join(schemas.DEMAND_COLUMNS)
DUPLICATE_EXTRACT_ROWS_SQL = f"""
WITH c AS (SELECT {_ALL}, COUNT(*) AS copies FROM demand_extract GROUP BY ALL HAVING COUNT(*) > 1)
SELECT demand_id, leg_no, MAX(copies) AS copies FROM c GROUP BY demand_id, leg_no"""


def null_station_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat-file rows with no origin station, per commodity."""
    return qa.null_station_rows(tables.extract_file(spark, data_dir))


NULL_STATION_ROWS_SQL = """
SELECT commodity, COUNT(*) AS n_rows FROM demand_extract
WHERE station IS NULL OR station = '' GROUP BY commodity"""


def commodity_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commodity values that match a known code only after trimming or case folding."""
    parts = [qa.spelling_variants(tables.read_table(spark, data_dir, t), t)
             for t in (tables.HEADER_LIVE, tables.HEADER_ARCHIVE, tables.EXTRACT_FILE)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _variants_sql(t: str) -> str:
    return f"""
SELECT '{t}' AS tbl, commodity, upper(trim(commodity)) AS canonical, COUNT(*) AS n_rows FROM {t}
WHERE commodity IS NOT NULL AND commodity <> upper(trim(commodity))
  AND upper(trim(commodity)) IN (SELECT commodity FROM {t} WHERE commodity IS NOT NULL)
GROUP BY commodity"""


COMMODITY_SPELLING_VARIANTS_SQL = " UNION ALL ".join(
    _variants_sql(t) for t in ("dmnd_header", "dmnd_header_arch", "demand_extract"))


def met_before_raised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headers of either table met before they were raised."""
    tagged = union_archives(tables.live_header(spark, data_dir), tables.archive_header(spark, data_dir),
                            tag="source")
    return qa.met_before_raised(tagged)


MET_BEFORE_RAISED_SQL = """
WITH h AS (SELECT *, 'live' AS source FROM dmnd_header UNION ALL SELECT *, 'archive' FROM dmnd_header_arch)
SELECT source, demand_id, raised_at, met_at, CAST(date_diff('second', met_at, raised_at) AS BIGINT) AS gap_seconds
FROM h WHERE met_at IS NOT NULL AND met_at < raised_at"""


def headers_without_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live or archived demands with no leg."""
    tagged = union_archives(tables.live_header(spark, data_dir).select("demand_id"),
                            tables.archive_header(spark, data_dir).select("demand_id"), tag="source")
    return qa.headers_without_legs(tagged, tables.legs(spark, data_dir))


HEADERS_WITHOUT_LEGS_SQL = """
WITH h AS (SELECT demand_id, 'live' AS source FROM dmnd_header
           UNION ALL SELECT demand_id, 'archive' FROM dmnd_header_arch)
SELECT demand_id, bool_or(source = 'live') AS in_live, bool_or(source = 'archive') AS in_archive
FROM h WHERE demand_id NOT IN (SELECT demand_id FROM dmnd_legs) GROUP BY demand_id"""


def orphan_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs whose demand is in neither header table."""
    ids = tables.live_header(spark, data_dir).select("demand_id").unionByName(
        tables.archive_header(spark, data_dir).select("demand_id"))
    return qa.orphan_legs(tables.legs(spark, data_dir), ids)


ORPHAN_LEGS_SQL = """
SELECT demand_id, leg_no, COUNT(*) AS n_rows FROM dmnd_legs
WHERE demand_id NOT IN (SELECT demand_id FROM dmnd_header UNION ALL SELECT demand_id FROM dmnd_header_arch)
GROUP BY demand_id, leg_no"""


def archive_live_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demands held by both header tables and the columns in which the copies differ."""
    return qa.copy_conflicts(tables.live_header(spark, data_dir), tables.archive_header(spark, data_dir))


_HEADER_COLS = [f.name for f in schemas.HEADER.fields]
ARCHIVE_LIVE_CONFLICTS_SQL = f"""
WITH j AS (
  SELECT l.demand_id,
         list_filter([{", ".join(f"CASE WHEN l.{c} IS DISTINCT FROM a.{c} THEN '{c}' END" for c in _HEADER_COLS)}],
                     lambda x: x IS NOT NULL) AS diff_columns
  FROM dmnd_header l JOIN dmnd_header_arch a ON l.demand_id = a.demand_id)
SELECT demand_id, len(diff_columns) = 0 AS identical, diff_columns FROM j"""


def export_demand_extract(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the flat demand table as sorted CSV with a header and return the rows read back."""
    out = out or new_folder(spark, "demand_extract_csv")
    files.write_sorted_csv(demand_table(spark, data_dir), out, ["demand_id", "leg_no"])
    return files.read_csv(spark, out, schemas.DEMAND)


EXPORT_DEMAND_EXTRACT_SQL = sql.extract_sql("2019-01-01", "2020-12-31", "2020-01-01", 1)
