"""Carried-over backlog, total outstanding demand and rolling extrema per station.

All quantities are window functions over ``Window.partitionBy(station).orderBy(day)``
on a dense daily series (one row per day, no gaps), so row frames equal day
frames. They share one exchange and one sort.

* signed close: ``close[i] = close[i-1] + demand[i] - met[i]``, ``close[-1] = 0``
* floored close: ``close[i] = max(0, close[i-1] + demand[i] - met[i])``. This is
  Lindley's recursion; its closed form is the running sum ``s`` minus the lowest
  non-positive value ``s`` has reached so far, so it needs two window passes and
  no per-row Python.
* total: ``demand[i] + close[i-1]``, the forecast target
* extrema: max and min of total over rows ``0..i`` while ``i < n``, then over
  the previous ``n`` rows ``i-n..i-1`` (the current row excluded).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rakecast.functions.dates import as_date
from rakecast.operators.series import KEY, dense_daily_flows, densify

DateLike = str | dt.date
FEATURE_COLUMNS = ["demand", "met", "close", "total", "max_total", "min_total"]


def _w(keys: list[str]):
    return Window.partitionBy(*keys).orderBy("day")


def closing_backlog(daily: DataFrame, floor: bool = True, keys: list[str] | None = None,
                    out: str = "close") -> DataFrame:
    """Add the closing backlog ``out``: floored at zero, or signed when ``floor`` is false."""
    keys = keys or KEY
    run = _w(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s = F.sum(F.col("demand") - F.col("met")).over(run)
    if not floor:
        return daily.withColumn(out, s.cast("long"))
    tmp = f"_{out}_running"
    return (daily.withColumn(tmp, s.cast("long"))
            .withColumn(out, (F.col(tmp) - F.least(F.lit(0).cast("long"), F.min(tmp).over(run))).cast("long"))
            .drop(tmp))


def sliced_backlog(daily: DataFrame, slice_days: int = 366, keys: list[str] | None = None) -> DataFrame:
    """Add the floored and the signed closing backlog (``close``, ``signed_close``), slice by slice.

    A series is cut into slices of ``slice_days``, which run in tasks of their own. Each leaves its
    sum and the lowest point of its running sum; from those of the slices before it, a slice knows
    where it starts and how low the series has been. So one very long series needs no long task.
    """
    keys = keys or KEY
    rows = daily.withColumn("_slice", F.floor(F.unix_date("day") / F.lit(slice_days)))
    part = [*keys, "_slice"]
    run = _w(part).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_sum", F.sum(F.col("demand") - F.col("met")).over(run))
    ends = rows.groupBy(*part).agg(F.max_by("_sum", "day").alias("_total"), F.min("_sum").alias("_low"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.withColumn("_start", F.coalesce(F.sum("_total").over(before), F.lit(0)))
    starts = starts.withColumn("_lowest", F.least(F.lit(0), F.min(F.col("_start") + F.col("_low")).over(before)))
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"s.{c}")) for c in part]
    joined = rows.alias("d").join(starts.alias("s"), same).select("d.*", "s._start", "s._lowest")
    signed = F.col("_start") + F.col("_sum")
    lowest = F.least(F.col("_lowest"), F.min(signed).over(run))
    return joined.select(*daily.columns, (signed - lowest).cast("long").alias("close"), signed.cast("long").alias("signed_close"))


def total_demand(ledger: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Add ``total``: today's demand plus yesterday's close (0 on the first day)."""
    keys = keys or KEY
    return ledger.withColumn("total", (F.col("demand") + F.lag("close", 1, 0).over(_w(keys))).cast("long"))


def rolling_extrema(ledger: DataFrame, n: int = 5, keys: list[str] | None = None) -> DataFrame:
    """Add ``max_total`` and ``min_total`` with the frame that changes shape after ``n`` rows."""
    keys = keys or KEY
    w = _w(keys)
    early, late = w.rowsBetween(1 - n, 0), w.rowsBetween(-n, -1)
    first_rows = F.row_number().over(w) <= F.lit(n)
    return (ledger
            .withColumn("max_total", F.when(first_rows, F.max("total").over(early))
                        .otherwise(F.max("total").over(late)).cast("long"))
            .withColumn("min_total", F.when(first_rows, F.min("total").over(early))
                        .otherwise(F.min("total").over(late)).cast("long")))


def build_features_from_flows(dense: DataFrame, floor: bool = True, keys: list[str] | None = None) -> DataFrame:
    """Dense daily flows to the feature table."""
    keys = keys or KEY
    f = rolling_extrema(total_demand(closing_backlog(dense, floor, keys), keys), keys=keys)
    return f.select(*keys, "day", *FEATURE_COLUMNS)


def build_features(demand: DataFrame, start: DateLike, end: DateLike, floor: bool = True,
                   commodities: tuple[str, ...] | None = ("CEMT",)) -> DataFrame:
    """Flat demand table to daily features for one commodity filter.

    With ``commodities`` set to None, every non-null commodity gets its own
    series per station and the output carries a ``commodity`` column.
    """
    if commodities is None:
        keys = ["commodity", "station"]
        rows = demand.where(F.col("commodity").isNotNull())
    else:
        keys = KEY
        rows = demand.where(F.col("commodity").isin(*commodities))
    dense = dense_daily_flows(rows, start, end, keys)
    return build_features_from_flows(dense, floor, keys)


def floored_and_signed(dense: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Both backlogs side by side: ``close`` (floored) and ``signed_close``."""
    keys = keys or KEY
    return closing_backlog(closing_backlog(dense, True, keys, "close"), False, keys, "signed_close")


RELATIVE_START = dt.date(2000, 1, 1)


def run_date_features(flows: DataFrame, start: DateLike, end: DateLike, floor: bool = True,
                      days: int = 10) -> DataFrame:
    """The features of every daily run of ``[start, end]`` at once, keyed by ``run_date`` and station.

    A run on day ``R`` builds its features over ``R - days .. R - 1`` with the
    backlog starting at 0, from sparse ``(station, day, demand, met)`` flows.
    Each flow row is copied to the (at most ``days``) runs whose window holds
    its day, with the day moved to the same position of one common relative
    window, so a single densify and one set of window functions over
    ``(run_date, station)`` serve all runs. Every station of ``flows`` appears
    in every run, as when each run is densified on its own. ``day`` in the
    output is the real day.

    If ``flows`` has a column ``known_on``, a row counts only in runs from that
    date on, and a station appears from its first such date on.
    """
    lo, hi = as_date(start), as_date(end)
    keys = ["run_date", "station"]
    d = F.col("day")
    dated = "known_on" in flows.columns
    first_run = F.greatest(F.date_add(d, 1), F.lit(lo), *([F.col("known_on")] if dated else []))
    last_run = F.least(F.date_add(d, days), F.lit(hi))
    copies = (flows.where(d.isNotNull() & (first_run <= last_run))
              .select("station", "day", "demand", "met",
                      F.explode(F.sequence(first_run, last_run)).alias("run_date")))
    shifted = copies.select(
        "run_date", "station",
        F.date_add(F.lit(RELATIVE_START), F.datediff(d, F.date_sub("run_date", days))).alias("day"),
        "demand", "met")
    since = F.greatest(F.lit(lo), F.min("known_on") if dated else F.lit(lo))
    every_run = (flows.groupBy("station").agg(since.alias("_since")).where(F.col("_since") <= F.lit(hi))
                 .select(F.explode(F.sequence("_since", F.lit(hi))).alias("run_date"), "station",
                         F.lit(None).cast("date").alias("day"), F.lit(0).cast("long").alias("demand"),
                         F.lit(0).cast("long").alias("met")))
    rel_end = RELATIVE_START + dt.timedelta(days=days - 1)
    dense = densify(shifted.unionByName(every_run), RELATIVE_START, rel_end, keys)
    feats = build_features_from_flows(dense, floor, keys)
    real_day = F.date_add(F.date_sub("run_date", days), F.datediff("day", F.lit(RELATIVE_START)))
    return feats.withColumn("day", real_day)
