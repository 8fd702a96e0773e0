"""Daily demand and met series per station.

Every flat-table row is one demand movement on the day it was raised and one met
movement on the day it was met. Both are summed in a single aggregation with a
map-side partial step, so a station holding a large share of the rows costs one
partial row per task and day, not a hot shuffle partition.

Every row also yields a zero movement with no day, so after that aggregation
each station has exactly one day-less row, whatever its dates. The dense series
(one row per station and day of a window, zeros on idle days) is then filled in
with a ``lead`` window per station: each active day expands into itself and the
idle days up to the next one. The input is scanned once, and the gap filling is
partitioned by station, which the backlog and extrema windows reuse.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rakecast.functions.dates import as_date, day_literal

DateLike = str | dt.date
KEY = ["station"]


def filter_commodity(df: DataFrame, values: tuple[str, ...] = ("CEMT",), column: str = "commodity") -> DataFrame:
    """Exact, case-sensitive membership filter."""
    return df.where(F.col(column).isin(*values))


def _qty() -> F.Column:
    return F.coalesce(F.col("qty"), F.lit(0)).cast("long")


def daily_demand(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Quantity demanded per station and day raised (days without rows are absent)."""
    keys = keys or KEY
    return (df.where(F.col("station").isNotNull())
            .groupBy(*keys, F.to_date("raised_at").alias("day"))
            .agg(F.sum(_qty()).alias("demand")))


def daily_met(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Quantity met per station and day met; unmet rows are ignored."""
    keys = keys or KEY
    return (df.where(F.col("station").isNotNull() & F.col("met_at").isNotNull())
            .groupBy(*keys, F.to_date("met_at").alias("day"))
            .agg(F.sum(_qty()).alias("met")))


def active_stations(df: DataFrame) -> DataFrame:
    """Stations with rows (non-null station), their row count and earliest raise."""
    return (df.where(F.col("station").isNotNull())
            .groupBy("station")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("raised_at").alias("first_raised")))


def movements(df: DataFrame, keys: list[str] | None = None, marker: bool = False) -> DataFrame:
    """One demand and one met movement per row, keyed by station and day.

    A null met day stays as a movement with a null day. With ``marker`` set,
    every row also gives a zero movement with a null day, so after aggregation
    each key has exactly one null-day row whatever its dates.
    """
    keys = keys or KEY
    q = _qty()
    zero = F.lit(0).cast("long")
    moves = [
        F.struct(F.to_date("raised_at").alias("day"), q.alias("demand"), zero.alias("met")),
        F.struct(F.to_date("met_at").alias("day"), zero.alias("demand"), q.alias("met")),
    ]
    if marker:
        moves.append(F.struct(F.lit(None).cast("date").alias("day"), zero.alias("demand"), zero.alias("met")))
    return df.where(F.col("station").isNotNull()).select(*keys, F.inline(F.array(*moves)))


def _fold(df: DataFrame, start: DateLike, end: DateLike, keys: list[str]) -> DataFrame:
    """Move days outside ``[start, end]`` (and their quantities) onto the key's null-day row."""
    lo, hi = day_literal(start), day_literal(end)
    inside = F.col("day").between(lo, hi)
    return (df.select(*keys, F.when(inside, F.col("day")).alias("day"),
                      F.when(inside, F.col("demand")).otherwise(F.lit(0)).alias("demand"),
                      F.when(inside, F.col("met")).otherwise(F.lit(0)).alias("met"))
            .groupBy(*keys, "day")
            .agg(F.sum("demand").cast("long").alias("demand"), F.sum("met").cast("long").alias("met")))


def daily_flows(df: DataFrame, start: DateLike, end: DateLike, keys: list[str] | None = None) -> DataFrame:
    """Sparse daily sums inside the window plus exactly one null-day row per key.

    One aggregation with map-side partial sums; activity outside
    ``[start, end]`` only keeps its key present through the null-day row.
    """
    keys = keys or KEY
    return _fold(movements(df, keys, marker=True), start, end, keys)


def fill_gaps(flows: DataFrame, start: DateLike, end: DateLike, keys: list[str] | None = None) -> DataFrame:
    """Dense rows from ``daily_flows`` output: every key and day of ``[start, end]``, gaps as 0.

    Each sparse row is expanded into itself and the idle days up to the key's
    next active day (the null-day row stands for the day before ``start``), so
    no separate key list or join is needed. The expansion is partitioned by key,
    which the window functions that follow reuse.
    """
    keys = keys or KEY
    lo, hi = day_literal(start), day_literal(end)
    w = Window.partitionBy(*keys).orderBy(F.col("day").asc_nulls_first())
    first = F.coalesce(F.col("day"), F.date_sub(lo, 1))
    upto = F.date_sub(F.coalesce(F.lead("day").over(w), F.date_add(hi, 1)), 1)
    spans = flows.select(*keys, "day", "demand", "met", first.alias("_from"), upto.alias("_to"))
    days = spans.select(*keys, "day", "demand", "met", F.explode(F.sequence("_from", "_to")).alias("_d"))
    active = F.col("_d") == F.col("day")
    return days.where(F.col("_d") >= lo).select(
        *keys, F.col("_d").alias("day"),
        F.when(active, F.col("demand")).otherwise(F.lit(0)).cast("long").alias("demand"),
        F.when(active, F.col("met")).otherwise(F.lit(0)).cast("long").alias("met"))


def densify(flows: DataFrame, start: DateLike, end: DateLike, keys: list[str] | None = None) -> DataFrame:
    """One row per key and day of ``[start, end]`` from any sparse ``(keys, day, demand, met)`` table.

    Rows with a null day or a day outside the window only contribute their key.
    Meant for small stored daily tables (it reads ``flows`` twice).
    """
    keys = keys or KEY
    marks = flows.select(*keys).distinct().select(
        *keys, F.lit(None).cast("date").alias("day"), F.lit(0).cast("long").alias("demand"),
        F.lit(0).cast("long").alias("met"))
    both = flows.select(*keys, "day", "demand", "met").unionByName(marks)
    return fill_gaps(_fold(both, start, end, keys), start, end, keys)


def dense_daily_flows(df: DataFrame, start: DateLike, end: DateLike, keys: list[str] | None = None) -> DataFrame:
    """Gap-free daily demand and met per station over ``[start, end]``.

    Stations are those with rows in ``df`` whatever their dates; a row raised
    before the window and met inside it counts in ``met`` only. The input is
    scanned once.
    """
    return fill_gaps(daily_flows(df, start, end, keys), start, end, keys)
