"""Model inputs and labels from the daily feature table.

A station's feature row of day ``i`` becomes the vector
``[total, close, max_total, min_total]``. Inputs are the vectors of the
``lookback`` days before an anchor day, oldest first; labels are the totals of
the anchor day and the following days. Everything is expressed with ``lag`` and
``lead`` over ``Window.partitionBy(station).orderBy(day)``, so one exchange and
one sort serve all columns, and no group is ever collected whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VECTOR_COLUMNS = ["total", "close", "max_total", "min_total"]


def _w(keys: list[str]):
    return Window.partitionBy(*keys).orderBy("day")


def feature_vector(features: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Add ``vec``: ``[total, close, max_total, min_total]`` as doubles."""
    return features.withColumn("vec", F.array(*[F.col(c).cast("double") for c in VECTOR_COLUMNS]))


def _positions(df: DataFrame, keys: list[str]) -> DataFrame:
    w = _w(keys)
    return (df.withColumn("_i", F.row_number().over(w) - 1)
            .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys))))


def _lookback(lookback: int, keys: list[str]):
    w = _w(keys)
    return F.array(*[F.lag("vec", k).over(w) for k in range(lookback, 0, -1)])


def _horizon(horizon: int, keys: list[str]):
    w = _w(keys)
    return F.array(*[F.lead(F.col("total").cast("double"), k).over(w) for k in range(horizon)])


def lookback_windows(features: DataFrame, lookback: int = 5, keys: list[str] | None = None) -> DataFrame:
    """One row per day with at least ``lookback`` earlier days: ``x`` holds their vectors."""
    keys = keys or ["station"]
    df = _positions(feature_vector(features), keys).withColumn("x", _lookback(lookback, keys))
    return df.where(F.col("_i") >= lookback).select(*keys, "day", "x")


def horizon_labels(features: DataFrame, horizon: int = 5, keys: list[str] | None = None) -> DataFrame:
    """One row per day with ``horizon - 1`` later days: ``y`` holds the totals from that day on."""
    keys = keys or ["station"]
    df = _positions(features, keys).withColumn("y", _horizon(horizon, keys))
    return df.where(F.col("_i") <= F.col("_n") - horizon).select(*keys, "day", "y")


def training_samples(features: DataFrame, labels: str = "strict", lookback: int = 5, horizon: int = 5,
                     keys: list[str] | None = None) -> DataFrame:
    """Training samples per station: ``x`` (lookback vectors) and ``y`` (horizon totals).

    ``strict`` uses anchors ``lookback .. n - horizon`` with true future totals.
    ``padded`` reproduces the original training run: anchors ``lookback .. n - 2``,
    labels read from the totals of days ``0 .. n-2`` followed by those of days
    ``n-horizon .. n-2`` again, so the last labels jump back in time and the final
    day is never used.
    """
    keys = keys or ["station"]
    w = _w(keys)
    df = _positions(feature_vector(features), keys).withColumn("x", _lookback(lookback, keys))
    if labels == "strict":
        df = df.withColumn("y", _horizon(horizon, keys))
        keep = (F.col("_i") >= lookback) & (F.col("_i") <= F.col("_n") - horizon)
    elif labels == "padded":
        total = F.col("total").cast("double")
        steps = []
        for k in range(horizon):
            back = horizon - 1 - k
            steps.append(F.when(F.col("_i") + k <= F.col("_n") - 2, F.lead(total, k).over(w))
                         .otherwise(F.lag(total, back).over(w) if back else total))
        df = df.withColumn("y", F.array(*steps))
        keep = (F.col("_i") >= lookback) & (F.col("_i") <= F.col("_n") - 2)
    else:
        raise ValueError(f"labels must be 'strict' or 'padded', not {labels!r}")
    return df.where(keep).select(*keys, "day", "x", "y")


def split_series(features: DataFrame, tail: int = 5, keys: list[str] | None = None) -> DataFrame:
    """Train part (every day before the last) and test part (the last ``tail`` days).

    The parts overlap by ``tail - 1`` days, which therefore appear twice.
    """
    keys = keys or ["station"]
    desc = Window.partitionBy(*keys).orderBy(F.col("day").desc())
    ranked = features.withColumn("_from_end", F.row_number().over(desc))
    train = ranked.where(F.col("_from_end") > 1).withColumn("part", F.lit("train"))
    test = ranked.where(F.col("_from_end") <= tail).withColumn("part", F.lit("test"))
    return train.unionByName(test).drop("_from_end")


def last_days(df: DataFrame, n: int = 5, keys: list[str] | None = None) -> DataFrame:
    """Rows among the ``n`` latest days of each station."""
    keys = keys or ["station"]
    w = Window.partitionBy(*keys).orderBy(F.col("day").desc())
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")


def first_days(df: DataFrame, n: int = 4, keys: list[str] | None = None) -> DataFrame:
    """Rows among the ``n`` earliest days of each station."""
    keys = keys or ["station"]
    w = Window.partitionBy(*keys).orderBy(F.col("day").asc())
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")


def latest_window(features: DataFrame, lookback: int = 5, keys: list[str] | None = None) -> DataFrame:
    """Each station's last ``lookback`` vectors, oldest first, as one model input ``x``."""
    keys = keys or ["station"]
    w = _w(keys)
    desc = Window.partitionBy(*keys).orderBy(F.col("day").desc())
    df = (feature_vector(features)
          .withColumn("x", F.array(*[F.lag("vec", k).over(w) for k in range(lookback - 1, -1, -1)]))
          .withColumn("_r", F.row_number().over(desc)))
    return df.where(F.col("_r") == 1).select(*keys, "x")


def actual_total(features: DataFrame, row: int | None = None, keys: list[str] | None = None) -> DataFrame:
    """The total to score against: the last day's by default, or zero-based ``row`` of the series."""
    keys = keys or ["station"]
    if row is None:
        return features.groupBy(*keys).agg(F.max_by("total", "day").alias("actual"))
    w = _w(keys)
    return (features.withColumn("_i", F.row_number().over(w) - 1).where(F.col("_i") == row)
            .select(*keys, F.col("total").alias("actual")))


def first_stations(rows: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` stations in order of appearance when rows are sorted by demand and leg.

    Each station's first row is a per-station minimum (partial aggregation, no
    global sort of the rows); only the per-station minima are ordered.
    """
    firsts = (rows.where(F.col("station").isNotNull())
              .groupBy("station").agg(F.min(F.struct("demand_id", "leg_no")).alias("first"))
              .select("station", F.col("first.demand_id").alias("first_demand_id"),
                      F.col("first.leg_no").alias("first_leg_no")))
    order = [F.col("first_demand_id"), F.col("first_leg_no"), F.col("station")]
    top = firsts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "station", "first_demand_id", "first_leg_no")
