"""Reading the source tables from a folder of Parquet files.

Each table lives in ``<folder>/<name>.parquet``. Readers return the raw table;
column pruning and filters are left to Catalyst, which pushes them into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

HEADER_LIVE = "dmnd_header"
HEADER_ARCHIVE = "dmnd_header_arch"
LEGS = "dmnd_legs"
STATIONS = "stn_master"
EXTRACT_FILE = "demand_extract"
HISTORY = "forecast_history"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def live_header(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, HEADER_LIVE)


def archive_header(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, HEADER_ARCHIVE)


def legs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LEGS)


def stations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STATIONS)


def extract_file(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, EXTRACT_FILE)


def history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, HISTORY)
