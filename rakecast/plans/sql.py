"""Standard SQL that states what the extract and feature jobs return.

The statements run on any engine with recursive common table expressions and
window functions over tables named like the source tables. They are the
independent statement of each job's result that the tests compare against: the
floored backlog is computed by recursion here, not by the closed form the jobs
use.
"""

from __future__ import annotations

import datetime as dt


def _d(value: str | dt.date) -> str:
    return str(value)


def _next_day(value: str | dt.date) -> str:
    return str(dt.date.fromisoformat(str(value)) + dt.timedelta(days=1))


def header_union_sql() -> str:
    return "(SELECT * FROM dmnd_header UNION ALL SELECT * FROM dmnd_header_arch)"


def extract_sql(start, end, as_of, gauge: int = 1, header: str = "dmnd_header") -> str:
    """The flat demand table: headers x legs x origin x destination stations."""
    return f"""
SELECT h.demand_id, h.rake_type, h.consignor, h.consignee, h.raised_at, h.expected_load_at, h.met_at, h.status,
       COALESCE(o.zone, '') || '/' || COALESCE(o.division, '') || '/' ||
       CASE WHEN h.serving_code IS NOT DISTINCT FROM h.origin_code THEN '' ELSE COALESCE(h.serving_code, '') || '/' END
       || o.code AS station,
       h.commodity, h.qty, l.leg_no,
       COALESCE(d.zone, '') || '/' || COALESCE(d.division, '') || '/' || d.code AS destination
FROM {header} h
JOIN dmnd_legs l ON h.demand_id = l.demand_id
JOIN stn_master o ON h.origin_code = o.code
JOIN stn_master d ON l.dest_code = d.code
WHERE h.gauge = {gauge}
  AND h.raised_at >= TIMESTAMP '{_d(start)} 00:00:00'
  AND h.raised_at < TIMESTAMP '{_next_day(end)} 00:00:00'
  AND (h.expires_at IS NULL OR CAST(h.expires_at AS DATE) >= DATE '{_d(as_of)}')"""


def dense_sql(rows_sql: str, start, end, keys: str = "station") -> str:
    """CTE bodies ``rows``, ``keyset``, ``days``, ``dense`` for a gap-free daily series."""
    return f"""
rows AS ({rows_sql}),
keyset AS (SELECT DISTINCT {keys} FROM rows),
days AS (SELECT CAST(g AS DATE) AS day
         FROM generate_series(DATE '{_d(start)}', DATE '{_d(end)}', INTERVAL 1 DAY) t(g)),
dem AS (SELECT {keys}, CAST(raised_at AS DATE) AS day, SUM(COALESCE(qty, 0)) AS demand
        FROM rows GROUP BY ALL),
mt AS (SELECT {keys}, CAST(met_at AS DATE) AS day, SUM(COALESCE(qty, 0)) AS met
       FROM rows WHERE met_at IS NOT NULL GROUP BY ALL),
dense AS (
  SELECT k.*, days.day,
         CAST(COALESCE(dem.demand, 0) AS BIGINT) AS demand,
         CAST(COALESCE(mt.met, 0) AS BIGINT) AS met,
         ROW_NUMBER() OVER (PARTITION BY {_qualify('k', keys)} ORDER BY days.day) - 1 AS i
  FROM keyset k CROSS JOIN days
  LEFT JOIN dem ON {_match('dem', 'k', keys)} AND dem.day = days.day
  LEFT JOIN mt ON {_match('mt', 'k', keys)} AND mt.day = days.day)"""


def _qualify(alias: str, keys: str) -> str:
    return ", ".join(f"{alias}.{k.strip()}" for k in keys.split(","))


def _match(a: str, b: str, keys: str) -> str:
    return " AND ".join(f"{a}.{k.strip()} = {b}.{k.strip()}" for k in keys.split(","))


def features_sql(rows_sql: str, start, end, floor: bool, keys: str = "station") -> str:
    """Daily features by explicit recursion over each key's days."""
    step = "GREATEST(0, r.close + d.demand - d.met)" if floor else "r.close + d.demand - d.met"
    first = "GREATEST(0, demand - met)" if floor else "demand - met"
    part = keys
    return f"""
WITH RECURSIVE {dense_sql(rows_sql, start, end, keys)},
ledger AS (
  SELECT {keys}, i, CAST({first} AS BIGINT) AS close FROM dense WHERE i = 0
  UNION ALL
  SELECT {_qualify('d', keys)}, d.i, CAST({step} AS BIGINT)
  FROM ledger r JOIN dense d ON {_match('d', 'r', keys)} AND d.i = r.i + 1),
tot AS (
  SELECT d.*, l.close,
         CAST(d.demand + COALESCE(LAG(l.close) OVER (PARTITION BY {_qualify('d', keys)} ORDER BY d.i), 0) AS BIGINT)
           AS total
  FROM dense d JOIN ledger l ON {_match('d', 'l', keys)} AND d.i = l.i)
SELECT {keys}, day, demand, met, close, total,
       CAST(CASE WHEN i < 5
            THEN MAX(total) OVER (PARTITION BY {part} ORDER BY i ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
            ELSE MAX(total) OVER (PARTITION BY {part} ORDER BY i ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
            END AS BIGINT) AS max_total,
       CAST(CASE WHEN i < 5
            THEN MIN(total) OVER (PARTITION BY {part} ORDER BY i ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
            ELSE MIN(total) OVER (PARTITION BY {part} ORDER BY i ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
            END AS BIGINT) AS min_total
FROM tot"""


def cemt_rows_sql(extract: str) -> str:
    return f"SELECT * FROM ({extract}) e WHERE commodity = 'CEMT' AND station IS NOT NULL"
