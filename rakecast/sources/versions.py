"""Tables published as whole versions.

Each version has a folder of its own. It counts from the moment when Spark marks that folder as
complete, which is one atomic step, so a reader finds either the version before or the whole new
one. A reader picks a version once and reads that folder only; earlier versions stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rakecast.sources.store import is_finished


def version_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/{version}"


def publish(table: DataFrame, root: str, version: str, key: str = "station") -> str:
    """Write ``table`` as ``version``; a version that is complete stays as it is. Sorted by ``key``, so that few rows are read for few keys."""
    path = version_path(root, version)
    if not is_finished(table.sparkSession, path):
        table.repartitionByRange(key).sortWithinPartitions(key).write.mode("overwrite").parquet(path)
    return path


def versions(spark: SparkSession, root: str) -> list[str]:
    """Names of the complete versions, in alphabetical order."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(n for n in names if is_finished(spark, version_path(root, n)))


def load(spark: SparkSession, root: str, version: str | None = None, keys: list[str] | None = None, key: str = "station") -> DataFrame:
    """A version (default: the latest complete one), or only its rows for ``keys``."""
    found = versions(spark, root)
    version = version or (found[-1] if found else None)
    if version not in found:
        raise ValueError(f"no complete version {version or ''} in {root}")
    table = spark.read.parquet(version_path(root, version))
    return table if keys is None else table.where(F.col(key).isin(*keys))
