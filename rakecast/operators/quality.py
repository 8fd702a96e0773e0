"""Data-quality checks on the source tables and the flat demand file.

Every check is a grouped or joined DataFrame plan: counts are taken with
partial aggregation before any shuffle, and membership tests are anti or semi
joins on the key, so no table passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rakecast.functions.dates import day_of


def parse_days(text: DataFrame) -> DataFrame:
    """Calendar days of the raised and met texts; other layouts give null."""
    return text.select("demand_id", "leg_no", day_of(F.col("raised_at")).alias("raised_day"),
                       day_of(F.col("met_at")).alias("met_day"))


def duplicate_rows(text: DataFrame, key: list[str]) -> DataFrame:
    """Keys having a full row of text that occurs at least twice, with the largest copy count.

    Next to its key, a row is told apart by the SHA-256 of its other columns, which is much shorter to shuffle.
    Their lengths come first (-1 for null), so that neither null and empty text nor shifted text count as equal.
    """
    rest = [c for c in text.columns if c not in key]
    lengths = [F.coalesce(F.octet_length(c), F.lit(-1)).cast("string") for c in rest]
    row = F.unhex(F.sha2(F.concat_ws(" ", *lengths, *rest), 256))
    copies = text.groupBy(*key, row.alias("row")).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return copies.groupBy(*key).agg(F.max("copies").alias("copies"))


def null_station_rows(text: DataFrame) -> DataFrame:
    """Rows with no origin station, per commodity as written."""
    return (text.where(F.col("station").isNull() | (F.col("station") == ""))
            .groupBy("commodity").agg(F.count(F.lit(1)).alias("n_rows")))


def spelling_variants(df: DataFrame, table: str, column: str = "commodity") -> DataFrame:
    """Values that equal another value of the table only after trimming and upper-casing."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
    canon = F.upper(F.trim(F.col(column)))
    variants = counts.where(F.col(column) != canon).select(
        F.col(column).alias("commodity"), canon.alias("canonical"), "n_rows")
    known = counts.select(F.col(column).alias("canonical"))
    return variants.join(known, "canonical", "left_semi").select(
        F.lit(table).alias("tbl"), "commodity", "canonical", "n_rows")


def met_before_raised(header: DataFrame) -> DataFrame:
    """Headers met before they were raised, with the gap in whole seconds."""
    return (header.where(F.col("met_at").isNotNull() & (F.col("met_at") < F.col("raised_at")))
            .select("source", "demand_id", "raised_at", "met_at",
                    F.timestamp_diff("SECOND", F.col("met_at"), F.col("raised_at")).cast("long")
                    .alias("gap_seconds")))


def headers_without_legs(tagged_headers: DataFrame, legs: DataFrame) -> DataFrame:
    """Distinct demand ids of live or archived headers with no leg."""
    ids = tagged_headers.groupBy("demand_id").agg(
        F.max(F.col("source") == "live").alias("in_live"),
        F.max(F.col("source") == "archive").alias("in_archive"))
    return ids.join(legs.select("demand_id"), "demand_id", "left_anti")


def orphan_legs(legs: DataFrame, header_ids: DataFrame) -> DataFrame:
    """Legs whose demand is in no header table, counted per ``(demand_id, leg_no)``."""
    return (legs.join(header_ids.select("demand_id"), "demand_id", "left_anti")
            .groupBy("demand_id", "leg_no").agg(F.count(F.lit(1)).alias("n_rows")))


def copy_conflicts(live: DataFrame, archive: DataFrame, key: str = "demand_id") -> DataFrame:
    """Demands held by both tables; ``diff_columns`` names the differing columns in table order."""
    cols = live.columns
    a = archive.select([F.col(c).alias(f"_a_{c}") for c in cols])
    j = live.join(a, live[key] == a[f"_a_{key}"], "inner")
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_a_{c}")), F.lit(c)) for c in cols]))
    return j.select(key, diffs.alias("diff_columns")).select(
        key, (F.size("diff_columns") == 0).alias("identical"), "diff_columns")
