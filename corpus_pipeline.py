"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before it kept, stored as Parquet: documents that the quality rules
reject go, one document of each group of near duplicates stays, documents that hold benchmark
passages go, secrets are masked, and what is left is packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rakecast.llm.contamination import clean_documents
from rakecast.llm.credentials import without_secrets
from rakecast.llm.packing import pack_documents
from rakecast.llm.quality import good_documents
from rakecast.llm.similarity import one_of_each
from rakecast.sources.store import write_and_read
from rakecast.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return good_documents(docs, read_table(spark, folder, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return one_of_each(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return clean_documents(docs, read_table(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_uncontaminated),
    ("secret scans", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences from the documents in ``folder``; each stage's result is stored before the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = write_and_read(spark, stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
