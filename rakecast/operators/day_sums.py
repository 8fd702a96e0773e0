"""Sums of products by run date, from which a forecaster can be fitted on any span of days.

A least-squares fit needs nothing of its samples but sums of products, and those of several days add
up. Once a day is stored it is never read again: a refit adds up the stored days that it wants, and
days that fall out of its span simply stay away. Stations that are idle around a run date add
nothing but their number, so they are counted at the fit and not stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rakecast.functions.dates import day_bounds
from rakecast.operators import series as se
from rakecast.operators.forecaster import DAYS, HORIZON, INPUTS, run_samples
from rakecast.sources.store import write_and_read
from rakecast.sources.versions import publish, version_path, versions

SIZE = 2 + INPUTS + HORIZON
STORED = "run_date date, station string, sums binary"


class DaySums(NamedTuple):
    """tables: sums of products of [1, x, y, latest] by run date, from ``first`` on; stations: how many there are."""

    first: dt.date
    tables: np.ndarray
    stations: int

    def span(self, first: dt.date, last: dt.date) -> np.ndarray:
        """The sums of all stations' samples from ``first`` to ``last``."""
        a, b = (first - self.first).days, (last - self.first).days + 1
        if a < 0 or b > len(self.tables):
            raise ValueError(f"no sums for all days from {first} to {last}")
        total = self.tables[a:b].sum(0)
        total[0, 0] = self.stations * (b - a)
        return total


def sums_by_day(samples: DataFrame) -> DataFrame:
    """(run_date, sums) of samples (run_date, x, y, latest): each task adds up its rows of a day, then the tasks' sums are added."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[dt.date, np.ndarray] = {}
        for batch in batches:
            lists = [batch[c].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1) for c in ("x", "y")]
            rows = np.hstack([np.ones((batch.num_rows, 1)), *lists, batch["latest"].to_numpy(zero_copy_only=False)[:, None]])
            days, back = np.unique(batch["run_date"].to_numpy(zero_copy_only=False), return_inverse=True)
            for k, day in enumerate(days.astype("datetime64[D]").tolist()):
                own = rows[back == k]
                found[day] = found.get(day, 0) + own.T @ own
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.date32()), pa.array([t.tobytes() for t in found.values()], pa.binary())],
                                         names=["run_date", "sums"])

    def total(table: pa.Table) -> pa.Table:
        # in a fixed order, so that every run gives the same last digit
        parts = np.stack([np.frombuffer(t, np.float64) for t in sorted(table["sums"].to_pylist())])
        return pa.table({"run_date": table["run_date"].slice(0, 1), "sums": pa.array([parts.sum(0).tobytes()], pa.binary())})

    parts = samples.select("run_date", "x", "y", "latest").mapInArrow(add, "run_date date, sums binary")
    return parts.groupBy("run_date").applyInArrow(total, "run_date date, sums binary")


def extend(spark: SparkSession, rows: DataFrame, store: str, first: dt.date, last: dt.date) -> None:
    """Add the run dates up to ``last`` that ``store`` lacks, from demand ``rows`` of one commodity.

    An empty store begins at ``first``. Only rows raised or met in the days that the new run dates
    look at are read. The new dates are published in one step, so a stopped call leaves no trace.
    """
    known = stored_days(spark, store)
    start = known + dt.timedelta(days=1) if known else first
    if start > last:
        return
    days = start - dt.timedelta(days=DAYS), last + dt.timedelta(days=HORIZON - 1)
    lo, hi = day_bounds(*days)
    inside = lambda c: (F.col(c) >= lo) & (F.col(c) < hi)
    flows = write_and_read(spark, se.daily_flows(rows.where(inside("raised_at") | inside("met_at")), *days), "new_flows")
    sums = sums_by_day(run_samples(se.fill_gaps(flows, *days)))
    every = spark.range((last - start).days + 1).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("run_date"))
    dated = every.join(sums, "run_date", "left").select("run_date", F.lit(None).cast("string").alias("station"), "sums")
    named = flows.select("station").distinct().selectExpr("cast(null as date) run_date", "station", "cast(null as binary) sums")
    publish(dated.unionByName(named), store, start.isoformat(), "run_date")


def _stored(spark: SparkSession, store: str) -> DataFrame | None:
    found = versions(spark, store)
    return spark.read.schema(STORED).parquet(*[version_path(store, v) for v in found]) if found else None


def stored_days(spark: SparkSession, store: str) -> dt.date | None:
    """The last run date in ``store``."""
    rows = _stored(spark, store)
    return rows.agg(F.max("run_date")).first()[0] if rows is not None else None


def load_sums(spark: SparkSession, store: str) -> DaySums:
    """All stored days; the driver gets one table of fixed size for each."""
    rows = _stored(spark, store)
    days = rows.where("run_date is not null").select("run_date", "sums").orderBy("run_date").collect()
    empty = np.zeros(SIZE * SIZE)
    tables = np.stack([np.frombuffer(r.sums, np.float64) if r.sums else empty for r in days]).reshape(-1, SIZE, SIZE)
    return DaySums(days[0].run_date, tables, rows.where("station is not null").select("station").distinct().count())
