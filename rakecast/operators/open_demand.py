"""What is truly outstanding per station and day, demand by demand.

A demand is open from the day it is raised until the day before it is met, or until the day it
expires. Openings and closings are added up over the days, so that the work grows with the number
of demands and of days, not with how long demands stay open.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rakecast.functions.dates import day_literal
from rakecast.operators.series import fill_gaps

DateLike = str | dt.date


def open_spans(demands: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """station, raised, first and after for each demand: the days of the window on which it is open.

    ``after`` is the day after the last one. A demand never open in the window has null days.
    """
    lo, past = day_literal(start), F.date_add(day_literal(end), 1)
    raised = F.to_date("raised_at")
    after = F.least(F.to_date("met_at"), F.date_add(F.to_date("expires_at"), 1), past)
    first = F.greatest(raised, lo)
    is_open = raised.isNotNull() & (first < after)
    return demands.select("station", F.when(is_open, raised).alias("raised"), F.when(is_open, first).alias("first"),
                          F.when(is_open, after).alias("after"), F.coalesce("qty", F.lit(0)).cast("long").alias("qty"))


def oldest_open(spans: DataFrame) -> DataFrame:
    """(station, day, raised): the earliest raise day among the demands open on each day.

    Of all demands raised before, the one that closes last hides what is raised later until it closes.
    """
    last = spans.where(F.col("raised").isNotNull()).groupBy("station", "raised").agg(
        F.min("first").alias("first"), F.max("after").alias("after"))
    earlier = Window.partitionBy("station").orderBy("raised").rowsBetween(Window.unboundedPreceding, -1)
    seen = last.withColumn("first", F.greatest("first", F.max("after").over(earlier))).where(F.col("first") < F.col("after"))
    return seen.select("station", F.explode(F.sequence("first", F.date_sub("after", 1))).alias("day"), "raised")


def open_by_day(demands: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Open demands, their quantity and the age of the oldest, per station and day of ``[start, end]``.

    ``demands`` has station, raised_at, met_at, expires_at and qty, one row per demand. Every
    station with a row has every day; ``oldest_days`` is null where nothing is open.
    """
    spans = open_spans(demands, start, end)
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    moves = [F.struct(F.lit(None).cast("date").alias("day"), none.alias("demand"), none.alias("met")),
             F.struct(F.col("first").alias("day"), one.alias("demand"), F.col("qty").alias("met")),
             F.struct(F.col("after").alias("day"), (-one).alias("demand"), (-F.col("qty")).alias("met"))]
    within = F.filter(F.array(*moves), lambda m: m["day"].isNull() | (m["day"] <= day_literal(end)))
    changes = spans.withColumn("moves", F.when(F.col("first").isNull(), F.array(moves[0])).otherwise(within)).select("station", F.inline("moves"))
    changes = changes.groupBy("station", "day").agg(F.sum("demand").alias("demand"), F.sum("met").alias("met"))
    so_far = Window.partitionBy("station").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = fill_gaps(changes, start, end).select(
        "station", "day", F.sum("demand").over(so_far).alias("open_demands"), F.sum("met").over(so_far).alias("open_qty"))
    return counts.join(oldest_open(spans), ["station", "day"], "left").select(
        "station", "day", "open_demands", "open_qty", F.date_diff("day", "raised").alias("oldest_days"))
