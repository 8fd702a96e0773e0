"""A forecaster for every station, drawn towards the shared one where the station's past says little.

For each step a station's forecaster has the least sum of two means: its squared error on the
station's own samples, and its squared distance from the shared forecaster's output over the samples
of all stations. The second needs only the sums of products that the shared fit leaves behind, so
stations are solved apart from each other. A station has one sample a day, however many demands it has.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rakecast.functions.dates import day_literal
from rakecast.operators.forecaster import HORIZON, INPUTS
from rakecast.session import ship_package

FITTED = ("station string, step int, constant double, weights array<double>, n_train bigint, n_test bigint, "
          "own_mse double, shared_mse double, baseline_mse double")


def own_weights(x: np.ndarray, y: np.ndarray, table: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Weights (1 + INPUTS, HORIZON) from a station's inputs (constant first) and labels.

    ``table`` has the sums of products of all stations' samples and ``shared`` the shared weights.
    """
    if not len(x) or not table[0, 0]:
        return shared
    n = 1 + INPUTS
    pull = x.T @ x / len(x) + table[:n, :n] / table[0, 0]
    scale = 1 / np.sqrt(np.maximum(np.diag(pull), 1e-300))
    # how far to move from the shared weights
    move = np.linalg.lstsq(pull * np.outer(scale, scale), scale[:, None] * (x.T @ (y - x @ shared)) / len(x), rcond=1e-12)[0]
    return shared + scale[:, None] * move


def fit_stations(samples: DataFrame, table: np.ndarray, shared: np.ndarray) -> DataFrame:
    """The forecaster of each station in ``samples`` (station, part, x, y, latest) by step, with its errors.

    It learns from the part ``train``; mean squared errors of its own, the shared and the last-value
    forecast are those of the part ``test``, null without such samples.
    """
    ship_package(samples.sparkSession)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        x = np.hstack([np.ones((len(rows), 1)), np.stack(rows["x"])])
        y, train = np.stack(rows["y"]), (rows["part"] == "train").to_numpy()
        own = own_weights(x[train], y[train], table, shared)
        mean = lambda guess: ((guess - y[~train]) ** 2).mean(0) if not train.all() else [None] * HORIZON
        last = np.repeat(rows["latest"].to_numpy()[~train, None], HORIZON, 1)
        return pd.DataFrame({
            "station": rows["station"].iloc[0], "step": range(HORIZON), "constant": own[0], "weights": list(own[1:].T),
            "n_train": int(train.sum()), "n_test": int((~train).sum()),
            "own_mse": mean(x[~train] @ own), "shared_mse": mean(x[~train] @ shared), "baseline_mse": mean(last)})

    return samples.select("station", "part", "x", "y", "latest").groupBy("station").applyInPandas(fit, FITTED)


def linear(x: str, constant: Column, weights: Column) -> Column:
    """The forecast of one step from flat inputs."""
    return F.aggregate(F.zip_with(x, weights, lambda a, b: a * b), constant, lambda total, v: total + v)


def by_station(fitted: DataFrame) -> DataFrame:
    """One row for each station, with its steps as a sorted array."""
    return fitted.groupBy("station").agg(F.sort_array(F.collect_list(F.struct("step", "constant", "weights"))).alias("steps"))


def active_between(flows: DataFrame, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Stations with demand or met other than 0 on a day from ``first`` to ``last``."""
    busy = flows.where(F.col("day").between(day_literal(first), day_literal(last))).where("demand <> 0 or met <> 0")
    return busy.select("station").distinct()
