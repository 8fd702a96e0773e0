"""CSV and whitespace-delimited text exports and imports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rakecast import schemas

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"
DATE_TEXT = "yyyy-MM-dd"
#: Keeps outer spaces, and quotes within quoted text by doubling them.
PLAIN = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def write_sorted_csv(df: DataFrame, path: str, order: list[str]) -> str:
    """Write ``df`` as a CSV folder with a header line, sorted by ``order``.

    The global sort range-partitions the rows, so the part files, taken in
    file-name order, hold the rows in order. Nulls are empty fields; timestamps
    and dates use ISO text.
    """
    (df.orderBy(*order).write.mode("overwrite")
     .option("header", True)
     .options(**PLAIN)
     .option("timestampNTZFormat", TIMESTAMP_TEXT)
     .option("timestampFormat", TIMESTAMP_TEXT)
     .option("dateFormat", DATE_TEXT)
     .csv(path))
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as a CSV folder with a header line and no index column."""
    (df.write.mode("overwrite").option("header", True)
     .options(**PLAIN)
     .option("timestampNTZFormat", TIMESTAMP_TEXT).option("dateFormat", DATE_TEXT)
     .csv(path))
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder with a header line into ``schema``.

    Doubles accept ``NaN``, ``Infinity`` and ``-Infinity``; an empty field is null.
    """
    return (spark.read.schema(schema).option("header", True)
            .options(**PLAIN)
            .option("timestampNTZFormat", TIMESTAMP_TEXT).option("dateFormat", DATE_TEXT)
            .option("enforceSchema", False).option("multiLine", True)
            .csv(path))


def write_report_csv(report: DataFrame, path: str) -> str:
    """Export report rows with a header of the nine column names, in table order.

    Doubles are written by Spark's shortest round-trip text, so they read back
    equal; NaN and infinities are written as ``NaN``, ``Infinity`` and ``-Infinity``.
    """
    return write_csv(report.select(*schemas.REPORT_COLUMNS), path)


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, schemas.REPORT)


def read_report_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a whitespace-delimited report text file with a header line.

    Each line is trimmed and split on runs of spaces or tabs; the header line
    (first field ``run_date``) is skipped and fields are typed by position.
    A null written as ``NaN`` reads back as NaN.
    """
    fields = F.split(F.trim(F.regexp_replace(F.col("value"), "\t", " ")), r"[ \t]+")
    lines = spark.read.text(path).where(F.trim("value") != "").select(fields.alias("f"))
    body = lines.where(F.col("f")[0] != "run_date")
    cols = []
    for i, f in enumerate(schemas.REPORT.fields):
        v = F.col("f")[i]
        if isinstance(f.dataType, T.DateType):
            cols.append(F.to_date(v, DATE_TEXT).alias(f.name))
        elif isinstance(f.dataType, T.DoubleType):
            cols.append(v.cast("double").alias(f.name))
        else:
            cols.append(v.alias(f.name))
    return body.select(*cols)
