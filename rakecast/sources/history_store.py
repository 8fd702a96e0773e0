"""The report history table: Parquet partitioned by ``run_date``.

Appending a run overwrites only the partitions of the run dates it carries
(dynamic partition overwrite), so rerunning a date replaces its rows instead of
duplicating them, and a run stopped part way is repaired by running it again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rakecast import schemas


def _typed(df: DataFrame) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.REPORT.fields])


def create_history(rows: DataFrame, path: str) -> str:
    """Write ``rows`` as a new history table at ``path``."""
    _typed(rows).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("run_date").parquet(path)
    return path


def append_report(report: DataFrame, path: str) -> str:
    """Add a run's rows, replacing any rows already stored for the same run dates."""
    (_typed(report).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_date").parquet(path))
    return path


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.REPORT).parquet(path).select(*schemas.REPORT_COLUMNS)


def record_progress(spark: SparkSession, path: str, run_date: dt.date) -> None:
    """Mark ``run_date`` as fully written (its own partition, so a rerun overwrites it)."""
    df = spark.createDataFrame([(run_date, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
                               "run_date date, finished_at timestamp_ntz")
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(path)


def finished_dates(spark: SparkSession, path: str) -> set[dt.date]:
    """Run dates recorded as finished; an absent progress table means none.

    The progress table holds one small row per run date, so it is read whole.
    """
    try:
        rows = spark.read.schema("finished_at timestamp_ntz, run_date date").parquet(path).select("run_date").collect()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return set()
        raise
    return {r.run_date for r in rows}
