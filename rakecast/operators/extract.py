"""Building the flat demand table from demand headers, legs and the station list.

The extract is one lazy plan: filtered header scan (gauge, raise window and
expiry are pushed into the Parquet reader), a shuffle join of headers to legs on
``demand_id`` and two lookups of the station list, broadcast when its size is
proven small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rakecast import schemas
from rakecast.functions.dates import day_bounds, midnight
from rakecast.functions.labels import destination_label, origin_label

DateLike = str | dt.date


def on_gauge(gauge: int = 1) -> Column:
    return F.col("gauge") == F.lit(gauge)


def raised_between(start: DateLike, end: DateLike) -> Column:
    """``start <= raised_at < end + 1 day`` (the last second of ``end`` is kept)."""
    lo, hi = day_bounds(start, end)
    return (F.col("raised_at") >= lo) & (F.col("raised_at") < hi)


def unexpired(as_of: DateLike) -> Column:
    return F.col("expires_at").isNull() | (F.col("expires_at") >= midnight(as_of))


def filter_gauge(header: DataFrame, gauge: int = 1) -> DataFrame:
    """Keep headers on the given gauge; a null gauge drops."""
    return header.where(on_gauge(gauge))


def filter_raised(header: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Keep headers raised from ``start`` to ``end``."""
    return header.where(raised_between(start, end))


def filter_unexpired(header: DataFrame, as_of: DateLike) -> DataFrame:
    """Keep headers that never expire or whose expiry day is on or after ``as_of``."""
    return header.where(unexpired(as_of))


def live_headers(header: DataFrame, start: DateLike, end: DateLike, as_of: DateLike, gauge: int = 1) -> DataFrame:
    """Headers that count for an extract: gauge, raise window and expiry filters."""
    return filter_unexpired(filter_raised(filter_gauge(header, gauge), start, end), as_of)


def union_archives(live: DataFrame, *archives: DataFrame, tag: str | None = None) -> DataFrame:
    """Stack a live table and its archives by column name, keeping every row.

    With ``tag`` set, a column of that name says where each row came from
    (``live`` or ``archive``).
    """
    parts = [live] + list(archives)
    if tag:
        parts = [p.withColumn(tag, F.lit("live" if i == 0 else "archive")) for i, p in enumerate(parts)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def join_legs(header: DataFrame, legs: DataFrame) -> DataFrame:
    """Inner one-to-many join of headers to their legs; the header quantity repeats on every leg."""
    return header.join(legs.select("demand_id", "leg_no", "dest_code"), "demand_id", "inner")


def _station_lookup(stations: DataFrame, prefix: str) -> DataFrame:
    return stations.select(
        F.col("code").alias(f"{prefix}_code_key"),
        F.col("zone").alias(f"{prefix}_zone"),
        F.col("division").alias(f"{prefix}_division"),
    )


def join_origin(df: DataFrame, stations: DataFrame, how: str = "inner") -> DataFrame:
    """Lookup of the origin station; adds ``station``, the origin label (null where a left lookup finds none)."""
    o = _station_lookup(stations, "o")
    return (
        df.join(o, df["origin_code"] == o["o_code_key"], how)
        .withColumn("station", F.when(F.col("o_code_key").isNotNull(), origin_label(
            F.col("o_zone"), F.col("o_division"), F.col("o_code_key"), F.col("serving_code"))))
        .drop("o_code_key", "o_zone", "o_division")
    )


def join_destination(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Inner lookup of the destination station; adds ``destination``, its label."""
    d = _station_lookup(stations, "d")
    return (
        df.join(d, df["dest_code"] == d["d_code_key"], "inner")
        .withColumn("destination", destination_label(F.col("d_zone"), F.col("d_division"), F.col("d_code_key")))
        .drop("d_code_key", "d_zone", "d_division")
    )


def project_demand(df: DataFrame) -> DataFrame:
    """Select and type the thirteen columns of the flat demand table."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.DEMAND.fields])


def extract_demand(header: DataFrame, legs: DataFrame, stations: DataFrame, start: DateLike, end: DateLike,
                   as_of: DateLike, gauge: int = 1) -> DataFrame:
    """Source tables to the flat demand table (one row per header and leg)."""
    h = live_headers(header, start, end, as_of, gauge)
    joined = join_destination(join_origin(join_legs(h, legs), stations), stations)
    return project_demand(joined)


def origin_labels(header: DataFrame, stations: DataFrame) -> DataFrame:
    """Every header whose origin is a known station, with its origin label."""
    return join_origin(header.select("demand_id", "origin_code", "serving_code"), stations).select(
        "demand_id", "station")


def destination_labels(legs: DataFrame, stations: DataFrame) -> DataFrame:
    """Every leg whose destination is a known station, with its destination label."""
    return join_destination(legs.select("demand_id", "leg_no", "dest_code"), stations).select(
        "demand_id", "leg_no", "dest_code", "destination")


def header_legs(header: DataFrame, legs: DataFrame) -> DataFrame:
    """Headers joined to their legs, keeping the columns the series need."""
    h = header.select("demand_id", "origin_code", "commodity", "qty", "raised_at")
    return h.join(legs.select("demand_id", "leg_no", "dest_code"), "demand_id", "inner").select(
        "demand_id", "leg_no", "dest_code", "origin_code", "commodity", "qty", "raised_at")
