"""Reading the source tables from, and writing reports to, a relational database over JDBC.

Reads are split across tasks on a numeric or date column when bounds are given,
so a large table is fetched in parallel; filters and column selections applied
to the result are pushed into the database's query by Spark's JDBC source.
Writes use Spark's batched inserts from the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rakecast.operators import extract as ex


def read_jdbc(spark: SparkSession, url: str, table: str, options: dict[str, str] | None = None,
              partition_column: str | None = None, lower: str | int | None = None, upper: str | int | None = None,
              num_partitions: int = 8) -> DataFrame:
    """A database table or a parenthesised query (``table`` may be ``(SELECT ...) q``)."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", num_partitions))
    return reader.load()


def extract_from_database(spark: SparkSession, url: str, options: dict[str, str], start, end, as_of,
                          gauge: int = 1, header_table: str = "dmnd_header", legs_table: str = "dmnd_legs",
                          stations_table: str = "stn_master") -> DataFrame:
    """The flat demand table built from the three source tables of a database.

    The raise window, expiry and gauge filters are pushed into the header query;
    the joins run in Spark, with the station list broadcast when small.
    """
    header = ex.live_headers(read_jdbc(spark, url, header_table, options), start, end, as_of, gauge)
    legs = read_jdbc(spark, url, legs_table, options)
    stations = read_jdbc(spark, url, stations_table, options)
    return ex.extract_demand(header, legs, stations, start, end, as_of, gauge)


def write_jdbc(df: DataFrame, url: str, table: str, options: dict[str, str] | None = None,
               mode: str = "append", batch_size: int = 1000) -> None:
    """Insert ``df`` into ``table`` in batches."""
    w = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w.mode(mode).save()
