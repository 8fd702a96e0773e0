"""Keeping daily flows and the floored backlog current while demand rows stream in.

Both jobs read flat demand rows (the extract's schema) from a folder of Parquet
files with Structured Streaming and write through ``foreachBatch``. Every
micro-batch writes only into a partition named by its batch id, overwriting it,
so a batch replayed after a failure replaces its own output: together with the
checkpoint this gives each input row exactly one effect, and a restart resumes
where the last committed batch ended. Every ``MERGE_EVERY`` batches, what is
stored is merged into one row per key, and later reads start from there; older
partitions are no longer read and may be deleted.

* ``start_daily_flows``: a stateful streaming aggregation per ``(station, day)``
  in update mode; each batch stores the new totals of the keys it changed, and
  the current table is the latest version of every key. No watermark is set,
  because rows for past days must still count; the state holds one entry per
  station and day.
* ``start_floored_backlog``: each batch stores its partial sums per
  ``(station, day)`` in a log, then recomputes the backlog of the
  stations it touched over the whole window (a late row changes every later day
  of its station) and stores that version of those stations.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rakecast import schemas
from rakecast.operators import backlog as bl
from rakecast.operators import series as se
from rakecast.streaming.ingest import MAX_FILE_AGE

DateLike = str | dt.date
MERGE_EVERY = 20
KEY = ["station", "day"]


def read_stream(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Rows arriving as Parquet files in ``folder``; a file is read once."""
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _write(df: DataFrame, path: str, batch_id: int, merged: bool) -> None:
    (df.withColumns({"merged": F.lit(merged), "batch_id": F.lit(batch_id).cast("long")}).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("merged", "batch_id").parquet(path))


def _stored_parts(spark: SparkSession, path: str, schema: str, choose: Callable[[set[tuple[int, bool]]], set[tuple[int, bool]]]) -> DataFrame:
    """The rows of some parts of a stored table; a part is what a batch stored or, if true, what it merged.

    Only the chosen folders are opened, so Spark plans joins by what is read and not by the size of the whole table.
    """
    reader = spark.read.schema(f"{schema}, merged boolean, batch_id long").option("basePath", path)
    table = reader.parquet(path)
    folders = [re.search(r"merged=(true|false)/batch_id=(\d+)/[^/]+$", file) for file in table.inputFiles()]
    parts = choose({(int(f[2]), f[1] == "true") for f in folders})
    return reader.parquet(*[f"{path}/merged={str(merged).lower()}/batch_id={k}" for k, merged in sorted(parts)]) if parts else table.where("false")


def stored_since_merge(spark: SparkSession, path: str, schema: str, batch_id: int | None = None) -> DataFrame:
    """The rows of the last merge and of the batches after it, as they stood in ``batch_id`` (default: now)."""

    def since_merge(parts: set[tuple[int, bool]]) -> set[tuple[int, bool]]:
        known = {part for part in parts if batch_id is None or part <= (batch_id, False)}
        last = max((k for k, merged in known if merged), default=-1)
        return {(k, merged) for k, merged in known if k > last or (k == last and merged)}

    return _stored_parts(spark, path, schema, since_merge)


def stored_in(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """The rows that a batch stored itself."""
    return _stored_parts(spark, path, schema, lambda parts: parts & {(batch_id, False)})


def latest(stored: DataFrame) -> DataFrame:
    """The newest stored version of every station and day."""
    w = Window.partitionBy(*KEY).orderBy(F.col("batch_id").desc())
    return stored.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "merged", "batch_id")


def total(stored: DataFrame) -> DataFrame:
    """Stored partial sums of every station and day, added up."""
    return stored.groupBy(*KEY).agg(F.sum("demand").alias("demand"), F.sum("met").alias("met"))


def read_demand_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Flat demand rows arriving as Parquet files in ``folder``."""
    return read_stream(spark, folder, schemas.DEMAND, files_per_batch)


def store_batch(rows: DataFrame, path: str, batch_id: int, schema: str, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Store a batch's rows and, every MERGE_EVERY batches, all that is stored as one row per key."""
    _write(rows, path, batch_id, merged=False)
    if (batch_id + 1) % MERGE_EVERY == 0:
        _write(merge(stored_since_merge(rows.sparkSession, path, schema, batch_id)), path, batch_id, merged=True)


def start_query(stream: DataFrame, checkpoint: str, once: bool, name: str, batch_fn, mode: str = "append") -> StreamingQuery:
    w = (stream.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint)
         .foreachBatch(batch_fn))
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="30 seconds")
    return w.start()


FLOWS_SCHEMA = "station string, day date, demand bigint, met bigint"


def start_daily_flows(rows: DataFrame, table: str, checkpoint: str, once: bool = True,
                      commodities: tuple[str, ...] = ("CEMT",)) -> StreamingQuery:
    """Daily demand and met per station and day, kept current as ``rows`` stream in."""
    m = se.movements(se.filter_commodity(rows, commodities)).where(F.col("day").isNotNull())
    agg = m.groupBy("station", "day").agg(F.sum("demand").alias("demand"), F.sum("met").alias("met"))

    def store(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch.select(*KEY, "demand", "met"), table, batch_id, FLOWS_SCHEMA, latest)

    return start_query(agg, checkpoint, once, "daily_flows", store, mode="update")


def current_daily_flows(spark: SparkSession, table: str) -> DataFrame:
    return latest(stored_since_merge(spark, table, FLOWS_SCHEMA))


BACKLOG_SCHEMA = "station string, day date, close bigint, signed_close bigint"


def start_floored_backlog(rows: DataFrame, folder: str, checkpoint: str, start: DateLike, end: DateLike,
                          once: bool = True, commodities: tuple[str, ...] = ("CEMT",)) -> StreamingQuery:
    """Floored and signed backlog per station and window day, kept current as ``rows`` stream in."""
    deltas_path, backlog_path = f"{folder}/deltas", f"{folder}/backlog"

    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        picked = se.filter_commodity(batch, commodities)
        deltas = se.daily_flows(picked, start, end)
        store_batch(deltas, deltas_path, batch_id, FLOWS_SCHEMA, total)
        log = stored_since_merge(spark, deltas_path, FLOWS_SCHEMA, batch_id)
        touched = log.where(F.col("batch_id") == batch_id).select("station").distinct()
        flows = total(log.join(touched, "station", "left_semi"))
        dense = se.densify(flows, start, end)
        both = bl.floored_and_signed(dense).select("station", "day", "close", "signed_close")
        store_batch(both, backlog_path, batch_id, BACKLOG_SCHEMA, latest)

    return start_query(rows.select(*schemas.DEMAND_COLUMNS), checkpoint, once, "floored_backlog", store)


def current_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """The latest recomputed backlog of every station (all of its days come from one version)."""
    return latest(stored_since_merge(spark, f"{folder}/backlog", BACKLOG_SCHEMA))
