"""Daily sums by the date from which they are known, kept between daily runs.

A run on day R knows the demands raised before R. What a day's demands add to the daily sums is
stored with the first run date that knows it, so a late demand corrects past days from the next run
on. A run looks at ten days, and nothing about a day is known before it ends: the last ten known
dates are all that a run needs, and of the source tables only what is new since the run before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rakecast.functions.dates import day_bounds
from rakecast.operators import series as se
from rakecast.operators.forecaster import DAYS
from rakecast.sources.versions import publish, version_path, versions

STORED = "known_on date, station string, day date, demand bigint, met bigint"


def new_flows(rows: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """What becomes known on the dates from ``first`` to ``last``; a row without a day names a station.

    Only rows raised or met from the day before ``first`` to the day before ``last`` are read.
    """
    day = dt.timedelta(days=1)
    lo, hi = day_bounds(first - day, last - day)
    inside = lambda c: (F.col(c) >= lo) & (F.col(c) < hi)
    new = rows.where("station is not null").where((inside("raised_at") | inside("met_at")) & (F.col("raised_at") < hi))
    known = F.date_add(F.greatest(F.to_date("raised_at"), F.col("day")), 1)
    moves = se.movements(new, ["station", "raised_at"], marker=True).withColumn("known_on", known)
    kept = moves.where(F.col("known_on").between(F.lit(first), F.lit(last)))
    return kept.groupBy("known_on", "station", "day").agg(F.sum("demand").alias("demand"), F.sum("met").alias("met"))


def extend(spark: SparkSession, rows: DataFrame, store: str, first: dt.date, last: dt.date) -> None:
    """Add what became known up to ``last`` since ``store`` was extended before.

    An empty store starts with what the run on ``first`` needs: the names of all stations known by
    then, and the flows of the ten dates before. New rows are published in one step.
    """
    stored = _stored(spark, store)
    if stored is None:
        start = first - dt.timedelta(days=DAYS - 1)
        older = rows.where("station is not null").where(F.col("raised_at") < day_bounds(start, start)[0])
        names = older.select(F.lit(start).alias("known_on"), "station").distinct()
        zero = F.lit(0).cast("bigint")
        new = names.select("*", F.lit(None).cast("date").alias("day"), zero.alias("demand"), zero.alias("met"))
        new = new.unionByName(new_flows(rows, start, last))
    else:
        start = stored.agg(F.max("known_on")).first()[0] + dt.timedelta(days=1)
        if start > last:
            return
        new = new_flows(rows, start, last)
    # a row that tells how far the store reaches, whether or not the last days had demands
    end = spark.range(1).select(F.lit(last).alias("known_on")).selectExpr("known_on", "cast(null as string) station", "cast(null as date) day", "0L demand", "0L met")
    publish(new.unionByName(end), store, start.isoformat())


def _stored(spark: SparkSession, store: str) -> DataFrame | None:
    found = versions(spark, store)
    return spark.read.schema(STORED).parquet(*[version_path(store, v) for v in found]) if found else None


def known_flows(spark: SparkSession, store: str, first: dt.date, last: dt.date) -> DataFrame:
    """What the runs from ``first`` to ``last`` look at: recent flows, and the name of every station they know."""
    rows = _stored(spark, store).where(F.col("station").isNotNull() & (F.col("known_on") <= F.lit(last)))
    return rows.where(F.col("day").isNull() | (F.col("day") >= F.lit(first - dt.timedelta(days=DAYS))))
