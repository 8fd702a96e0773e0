"""Writing job outputs as Parquet tables and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rakecast.session import new_folder


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> str:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def is_finished(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a table whose writing ended well."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


def write_and_read(spark: SparkSession, df: DataFrame, name: str, path: str | None = None,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` (a fresh workspace folder by default) and return the stored table.

    Reading back cuts the lineage, so later steps start from the stored files.
    """
    path = path or new_folder(spark, name)
    write_table(df, path, partition_by)
    out = spark.read.parquet(path)
    return out.select(*df.columns)
