"""Passages that repeat one after the other: maximal runs of words with a short period, by recompression.

The words of many texts are compressed in turns: blocks of one symbol become one symbol, then pairs
of symbols from two random halves of the alphabet do. Equal passages get equal symbols but for a few
at their ends, so two positions can be compared upwards through these levels and down again, in time
that grows with the number of levels and not with what they have in common. A run of four periods
of q words holds three equal blocks at multiples of q; where such blocks stand, the comparison
tells how far the run reaches in both directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rakecast.llm.substrings import kept_text
from rakecast.llm.texts import BASE, chunks, mix, powers, split_words, word_hashes
from rakecast.session import ship_package

PERIODS, SHORTEST = 4, 6
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Level(NamedTuple):
    """Symbols of one level; ahead: equal symbols from here on; up: place of the symbol above that starts here, or -1; down: first symbol below."""

    names: np.ndarray
    ahead: np.ndarray
    up: np.ndarray
    down: np.ndarray


def compress(symbols: np.ndarray) -> list[Level]:
    """The levels of a sequence, blocks and pairs in turns, up to a single symbol."""
    levels, names, down = [], symbols, np.arange(len(symbols))
    while True:
        blocks = len(levels) % 2 == 0
        if blocks:
            edges = np.append(np.flatnonzero(np.append(True, names[1:] != names[:-1])), len(names))
            first, size = edges[:-1], np.diff(edges)
            ahead = np.repeat(edges[1:], size) - np.arange(len(names))
            above = np.where(size > 1, mix(names[first] * np.uint64(BASE) + size.astype(np.uint64)), names[first])
        else:
            right = mix(names + np.uint64(len(levels))) & np.uint64(1) == 1
            second = np.append(False, ~right[:-1] & right[1:])
            first, ahead = np.flatnonzero(~second), np.ones(len(names), np.int64)
            paired = np.append(second[1:], False)[first]
            above = names[first]
            above[paired] = mix(mix(above[paired]) * np.uint64(BASE) + names[first[paired] + 1])
        up = np.full(len(names), -1)
        up[first] = np.arange(len(first))
        levels.append(Level(names, ahead, up, down))
        if len(names) <= 2:
            return levels
        names, down = above, first


def in_common(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols from places ``a`` and ``b`` on are the same; the last symbol must be unlike all others."""
    start, a, b = a, a.copy(), b.copy()
    stopped = np.full(len(a), len(levels) - 1)
    going = np.arange(len(a))
    for k, level in enumerate(levels[:-1]):
        # unless symbols begin above at both places, one step leads to where they do, or to the first difference
        between = (level.up[a[going]] < 0) | (level.up[b[going]] < 0)
        which = going[between]
        x, y = a[which], b[which]
        step = np.where(level.names[x] == level.names[y], np.minimum(level.ahead[x], level.ahead[y]), 0)
        a[which], b[which] = x + step, y + step
        ended = which[(step == 0) | (level.ahead[x] != level.ahead[y])]
        stopped[ended] = k
        going = going[stopped[going] > k]
        if not len(going):
            break
        a[going], b[going] = level.up[a[going]], level.up[b[going]]
    for k in range(int(stopped.max(initial=0)), -1, -1):
        level, which = levels[k], np.flatnonzero(stopped >= k)
        while len(which):
            x, y = a[which], b[which]
            same = level.names[x] == level.names[y]
            which = which[same]
            step = np.minimum(level.ahead[x[same]], level.ahead[y[same]])
            a[which] += step
            b[which] += step
        if k:
            which = stopped >= k
            a[which], b[which] = level.down[a[which]], level.down[b[which]]
    return a - start


def candidates(symbols: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, period) of the first of every three or more equal neighbouring blocks that start at multiples of their length."""
    up, down = powers(len(symbols) + 1)
    total = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * up[:-1], out=total[1:])
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for q in range(1, longest // PERIODS + 1):
        edges = total[::q]
        blocks = (edges[1:] - edges[:-1]) * down[: len(symbols): q][: len(edges) - 1]
        same = blocks[1:] == blocks[:-1]
        three = same[1:] & same[:-1]
        if three.any():
            found = np.flatnonzero(three & ~np.append(False, three[:-1])) * q
            places.append(found)
            periods.append(np.full(len(found), q))
    return np.concatenate(places), np.concatenate(periods)


def runs(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows (text, start, length, period) of all runs in texts of words first[i] to first[i + 1], in this order."""
    n_texts = len(first) - 1
    # a mark that occurs once stands before, between and after the texts
    marks = first + np.arange(n_texts + 1)
    symbols = np.empty(len(hashes) + n_texts + 1, np.uint64)
    inside = np.ones(len(symbols), bool)
    inside[marks] = False
    symbols[inside] = hashes
    symbols[marks] = mix(np.arange(1, n_texts + 2, dtype=np.uint64) * np.uint64(BASE))
    at, q = candidates(symbols, int(np.diff(first).max(initial=0)))
    if not len(at):
        return np.zeros((0, 4), np.int64)
    after = in_common(compress(symbols), at, at + q)
    last = len(symbols) - 1
    before = in_common(compress(symbols[::-1].copy()), last - at - q, last - at) - 1
    start, end = at - before, at + q + after
    real = end - start >= np.maximum(SHORTEST, PERIODS * q)
    found = np.unique(np.stack([start, end, q], 1)[real], axis=0)
    # the same words with a multiple of the period
    found = found[np.append(True, np.any(found[1:, :2] != found[:-1, :2], axis=1))[: len(found)]]
    text = np.searchsorted(marks, found[:, 0]) - 1
    out = np.stack([text, found[:, 0] - marks[text] - 1, found[:, 1] - found[:, 0], found[:, 2]], 1)
    return out[np.lexsort(out[:, [3, 1, 0]].T)]


def find_runs(docs: DataFrame) -> DataFrame:
    """Runs in each row of ``docs`` (doc_id, text), and the text without repetition.

    A run is a stretch of words with smallest period q, of at least 6 and 4 q words, that its
    neighbours don't carry on. Returns doc_id, runs (start, length, period: counted in words, by
    start, then period) and collapsed: the words, joined by one space, but for those that a run
    has after its first period. Null and empty texts have no runs and an empty collapsed text;
    repeated rows give the same; no rows give no rows.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunks(batch["text"]):
                w = split_words(texts)
                found = runs(word_hashes(w), w.first)
                change = np.zeros(len(w.starts) + 1, np.int64)
                begin = w.first[found[:, 0]] + found[:, 1]
                np.add.at(change, begin + found[:, 3], 1)
                np.add.at(change, begin + found[:, 2], -1)
                edges = np.searchsorted(found[:, 0], np.arange(len(texts) + 1))
                rows = pa.StructArray.from_arrays([pa.array(found[:, k]) for k in (1, 2, 3)], fields=list(RUN))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, len(texts)), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), rows),
                     pa.array([t.decode() for t in kept_text(w, np.cumsum(change)[:-1] > 0)], pa.string())],
                    names=["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """Number of runs of each document, the run with the greatest exponent (length by period), and digests of runs and text."""
    better = lambda a, b: ((b["length"] * a["period"] > a["length"] * b["period"])
                           | ((b["length"] * a["period"] == a["length"] * b["period"]) & (F.struct(b["start"], b["period"]) < F.struct(a["start"], a["period"]))))
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(better(a, b), b).otherwise(a))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    listed = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).cast("bigint").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
