"""One linear forecaster for all stations, fitted exactly on every run's ten-day window.

A run on day R sees the ten days before it, with the backlog starting at 0. Its input is the last
five days' vectors ``[total, close, max_total, min_total]``, oldest first; its labels are the
latest totals that the next five runs see. The least-squares solution needs only sums of products
of inputs and labels, which every task adds up for its own rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rakecast.operators.samples import VECTOR_COLUMNS
from rakecast.sources.store import write_table

DAYS, LOOKBACK, HORIZON = 10, 5, 5
INPUTS = LOOKBACK * len(VECTOR_COLUMNS)
SCHEMA = "step int, constant double, weights array<double>"


def run_samples(dense: DataFrame) -> DataFrame:
    """(station, run_date, x, y, latest) from dense daily flows (station, day, demand, met).

    One row for each station and run date whose ten days and five labels lie within the series;
    latest is the last known total.
    """
    w = Window.partitionBy("station").orderBy("day")
    back = range(DAYS - 1, -1, -1)
    lagged = dense.select("station", "day", F.row_number().over(w).alias("_n"),
                          *[F.lag(c, k).over(w).alias(f"_{c}{DAYS - 1 - k}") for k in back for c in ("demand", "met")])
    close: Column = F.lit(0).cast("long")
    rows = lagged
    for i in range(DAYS):
        rows = rows.withColumn(f"_total{i}", F.col(f"_demand{i}") + close)
        rows = rows.withColumn(f"_close{i}", F.greatest(F.lit(0), F.col(f"_total{i}") - F.col(f"_met{i}")))
        close = F.col(f"_close{i}")

    def vector(i: int) -> list[Column]:
        before = [F.col(f"_total{k}") for k in range(i - 5, i)]
        return [F.col(f"_total{i}"), F.col(f"_close{i}"), F.greatest(*before), F.least(*before)]

    x = F.array(*[c.cast("double") for i in range(DAYS - LOOKBACK, DAYS) for c in vector(i)])
    seen = rows.select("station", "day", "_n", x.alias("x"), F.col(f"_total{DAYS - 1}").cast("double").alias("latest"))
    y = F.array(*[F.lead("latest", k + 1).over(w) for k in range(HORIZON)])
    return (seen.withColumn("y", y).where((F.col("_n") >= DAYS) & F.get("y", F.lit(HORIZON - 1)).isNotNull())
            .select("station", F.date_add("day", 1).alias("run_date"), "x", "y", "latest"))


def products(samples: DataFrame) -> dict[str, np.ndarray]:
    """For each ``part`` of samples (part, x, y, latest), the sums of products of [1, x, y, latest].

    The driver gets one table of fixed size for each part.
    """
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for rows in batches:
            for part, own in rows.groupby("part"):
                v = np.hstack([np.ones((len(own), 1)), np.stack(own["x"]), np.stack(own["y"]), own[["latest"]]])
                sums[part] = sums.get(part, 0) + v.T @ v
        for part, table in sums.items():
            i, j = np.indices(table.shape)
            yield pd.DataFrame({"part": part, "i": i.ravel(), "j": j.ravel(), "value": table.ravel()})

    size = 2 + INPUTS + HORIZON
    out: dict[str, np.ndarray] = {}
    cells = samples.select("part", "x", "y", "latest").mapInPandas(add, "part string, i int, j int, value double")
    for r in cells.groupBy("part", "i", "j").agg(F.sum("value").alias("value")).collect():
        out.setdefault(r.part, np.zeros((size, size)))[r.i, r.j] = r.value
    return out


def solve(table: np.ndarray) -> np.ndarray:
    """Weights (1 + INPUTS, HORIZON) of the least mean squared error, constant first."""
    n = 1 + INPUTS
    scale = 1 / np.sqrt(np.maximum(np.diag(table)[:n], 1e-300))
    return scale[:, None] * np.linalg.lstsq(table[:n, :n] * np.outer(scale, scale), scale[:, None] * table[:n, n: n + HORIZON], rcond=1e-12)[0]


def squared_error(table: np.ndarray, combination: np.ndarray) -> float:
    """Mean square of a linear combination of [1, x, y, latest]."""
    return float(max(combination @ table @ combination, 0) / table[0, 0])


def errors(table: np.ndarray, weights: np.ndarray) -> list[tuple[float, float]]:
    """Of each step, the forecaster's mean squared error and that of the last value."""
    n, out = 1 + INPUTS, []
    for k in range(HORIZON):
        model, last = np.zeros(len(table)), np.zeros(len(table))
        model[:n], model[n + k] = weights[:, k], -1
        last[-1], last[n + k] = 1, -1
        out.append((squared_error(table, model), squared_error(table, last)))
    return out


def save_forecaster(spark: SparkSession, weights: np.ndarray, path: str) -> str:
    rows = [(k, float(weights[0, k]), [float(v) for v in weights[1:, k]]) for k in range(weights.shape[1])]
    return write_table(spark.createDataFrame(rows, SCHEMA).coalesce(1), path)


def load_forecaster(spark: SparkSession, path: str) -> np.ndarray:
    """The weights stored at ``path``: one row for each step."""
    rows = spark.read.schema(SCHEMA).parquet(path).orderBy("step").collect()
    return np.array([[r.constant, *r.weights] for r in rows]).T


def forecast(windows: DataFrame, weights: np.ndarray, keys: list[str] | None = None) -> DataFrame:
    """``yhat``, five steps, for each row of ``windows`` (station, x: five vectors)."""
    flat = F.flatten("x")
    terms = lambda k: F.aggregate(F.zip_with(flat, F.array(*[F.lit(float(v)) for v in weights[1:, k]]), lambda a, b: a * b),
                                  F.lit(float(weights[0, k])), lambda total, v: total + v)
    return windows.select(*(keys or ["station"]), F.array(*[terms(k) for k in range(weights.shape[1])]).alias("yhat"))
