"""Streams that correct themselves: demands that change after they were counted, and two streams joined.

* ``start_demand_changes`` keeps daily demand and met right while demands are corrected, met later,
  moved or withdrawn. Every batch first stores its changes, then compares them with those of earlier
  batches: where a demand has a newer one, the sums lose what the old one had added and gain its own.
  An older or repeated change adds nothing, so order and repetition of changes don't matter.
* ``start_extract`` joins a stream of headers to a stream of legs. Either side waits in the state for
  the other, however long that takes, so the state holds all rows that pass the filters.

Both write through the batch tables of ``flows``: a replayed batch replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rakecast import schemas
from rakecast.operators import extract as ex
from rakecast.streaming.flows import start_query, store_batch, stored_in, stored_since_merge

#: A header row with the number of its change; a withdrawn demand no longer counts.
CHANGES = StructType([*schemas.HEADER.fields]).add("change", "integer").add("withdrawn", "boolean")
COUNTED_SCHEMA = "demand_id string, change int, station string, raised date, met date, qty bigint"
SUMS_SCHEMA = "station string, day date, demand bigint, met bigint, n bigint"


def legs_per_demand(legs: DataFrame, stations: DataFrame) -> DataFrame:
    """(demand_id, legs): how many legs with a known destination each demand has; its quantity counts once for each."""
    return ex.join_destination(legs.select("demand_id", "dest_code"), stations).groupBy("demand_id").agg(F.count("*").alias("legs"))


def version() -> Column:
    """A stored change, so that the greatest is a demand's highest change; of equal ones that of the earliest batch."""
    return F.struct("change", (-F.col("batch_id")).alias("age"), "station", "raised", "met", "qty")


def newest_changes(stored: DataFrame) -> DataFrame:
    return stored.groupBy("demand_id").agg(F.max(version()).alias("new")).select("demand_id", "new.*").drop("age")


def moves(stored: DataFrame, changed: DataFrame, batch_id: int, leg_counts: DataFrame) -> DataFrame:
    """What the changes of a batch, ``changed``, take from the daily sums and add to them; ``stored`` has these and all earlier ones."""
    touched = changed.select("demand_id")
    before = F.when(F.col("batch_id") < batch_id, version())
    versions = stored.join(touched, "demand_id", "left_semi").groupBy("demand_id").agg(F.max(before).alias("old"), F.max(version()).alias("new"))
    replaced = versions.where((F.col("new.age") == -batch_id) & F.coalesce("old.station", "new.station").isNotNull())

    def move(which: str, day: str, sign: int) -> Column:
        qty, none = sign * F.col(f"{which}.qty"), F.lit(0).cast("bigint")
        demand, met = (qty, none) if day == "raised" else (none, qty)
        return F.struct(F.col(f"{which}.station").alias("station"), F.col(f"{which}.{day}").alias("day"),
                        demand.alias("demand"), met.alias("met"), F.lit(sign).alias("n"))

    each = F.inline(F.array(*[move(which, day, sign) for which, sign in (("old", -1), ("new", 1)) for day in ("raised", "met")]))
    moved = replaced.join(leg_counts, "demand_id").select("legs", each).where("station is not null and day is not null")
    return moved.select("station", "day", *[(F.col(c) * F.col("legs")).alias(c) for c in ("demand", "met", "n")])


def summed(stored: DataFrame) -> DataFrame:
    return stored.groupBy("station", "day").agg(*[F.sum(c).alias(c) for c in ("demand", "met", "n")])


def start_demand_changes(changes: DataFrame, leg_counts: DataFrame, stations: DataFrame, folder: str, checkpoint: str, start, end, as_of,
                         once: bool = True, commodities: tuple[str, ...] = ("CEMT",)) -> StreamingQuery:
    """Daily demand and met per station, kept right as ``changes`` (CHANGES) stream in; of a demand only the highest change counts.

    ``leg_counts`` is a stored table of ``legs_per_demand``. A change that the extract leaves out, or
    that withdraws its demand, takes the place of an older one all the same.
    """
    counts = ~F.col("withdrawn") & ex.on_gauge() & ex.raised_between(start, end) & ex.unexpired(as_of) & F.col("commodity").isin(*commodities)
    known = ex.join_origin(changes, stations, "left").select(
        "demand_id", "change", F.when(counts, F.col("station")).alias("station"), F.to_date("raised_at").alias("raised"),
        F.to_date("met_at").alias("met"), F.coalesce("qty", F.lit(0)).cast("bigint").alias("qty"))

    def store(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch, f"{folder}/changes", batch_id, COUNTED_SCHEMA, newest_changes)
        stored, changed = (read(batch.sparkSession, f"{folder}/changes", COUNTED_SCHEMA, batch_id) for read in (stored_since_merge, stored_in))
        store_batch(summed(moves(stored, changed, batch_id, leg_counts)), f"{folder}/sums", batch_id, SUMS_SCHEMA, summed)

    return start_query(known, checkpoint, once, "demand_changes", store)


def current_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Daily demand and met as all changes so far leave them; days that no demand counts for any more have no row."""
    return summed(stored_since_merge(spark, f"{folder}/sums", SUMS_SCHEMA)).where("n > 0").drop("n")


def start_extract(headers: DataFrame, legs: DataFrame, stations: DataFrame, out: str, checkpoint: str, start, end, as_of,
                  once: bool = True) -> StreamingQuery:
    """The flat demand table, written to ``out`` as headers and legs stream in, in any order."""
    joined = ex.extract_demand(headers, legs, stations, start, end, as_of)

    def store(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out))

    return start_query(joined, checkpoint, once, "extract_demand", store)


def extracted_rows(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(schemas.DEMAND).parquet(out).select(*schemas.DEMAND_COLUMNS)
