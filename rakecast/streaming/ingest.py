"""Validating flat demand CSV files as they arrive in a folder.

The file source records every file it has taken in the checkpoint, so each file
is read once: a restart neither loses nor repeats rows, and a file arriving
again under the same name adds nothing. Each micro-batch writes its valid rows
and its quarantine into partitions named by the batch id, overwritten if the
batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rakecast import schemas
from rakecast.sources import extract_file as xf

#: Files older than the newest by more than this are skipped; beyond any real delay, so that late ones count.
MAX_FILE_AGE = "36500d"


def read_extract_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Flat demand CSV files with a header line, every column as text."""
    reader = (spark.readStream.schema(schemas.DEMAND_TEXT).option("header", True)
              .options(**xf.TEXT_CSV).option("maxFileAge", MAX_FILE_AGE))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.csv(folder)


def start_ingest(text: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Validate streamed text rows; typed rows go to ``out/valid``, rejected ones to ``out/quarantine``."""

    def store(batch: DataFrame, batch_id: int) -> None:
        checked = xf.with_checks(xf.as_text_table(batch)).persist()
        try:
            for part, rows in (("valid", xf.typed_rows(checked)), ("quarantine", xf.quarantined_rows(checked))):
                (rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
                 .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
                 .parquet(f"{out}/{part}"))
        finally:
            checked.unpersist()

    w = text.writeStream.queryName("ingest_extract").option("checkpointLocation", checkpoint).foreachBatch(store)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="30 seconds")
    return w.start()


def ingested_rows(spark: SparkSession, out: str) -> DataFrame:
    """All valid rows loaded so far, typed."""
    return spark.read.schema(schemas.DEMAND).parquet(f"{out}/valid").select(*schemas.DEMAND_COLUMNS)


def quarantined(spark: SparkSession, out: str) -> DataFrame:
    schema = ", ".join(f"{c} string" for c in schemas.DEMAND_COLUMNS) + ", reason string"
    return spark.read.schema(schema).parquet(f"{out}/quarantine")
