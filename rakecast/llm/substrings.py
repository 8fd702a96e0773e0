"""Removal of long word sequences that occur more than once, by recompression.

Texts are sequences of words. In each round, runs of one symbol and then neighbouring pairs get a
new name that is a hash of what they stand for, so that equal passages get equal names inside, in
every text and without a shared dictionary. Which pairs are joined depends only on the symbols
next to each other; each symbol carries the range of words that its making depended on.

A window of words that holds the whole range of a symbol found nowhere else cannot repeat. All
others are verified: the corpus is asked for the name of the whole window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rakecast.llm.blocks import (ASK_SCHEMA, answered, asks, buckets_for, joined_answers, rows_of, store_blocks, texts_of)
from rakecast.llm.texts import Words, gram_hashes, gram_starts, mix, split_words, sums, word_hashes
from rakecast.sources.store import write_and_read
from rakecast.sources.tables import read_table

WINDOW = 35
ROUNDS = 4
#: Farther than any two words of a block.
FAR = 1 << 29
STEP = np.uint64(0x9E3779B97F4A7C15)
RESULT = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, removed array<struct<start:bigint,end:bigint>>"


class Symbols(NamedTuple):
    """Names in text order, the words [low, high) each depends on, and whether it starts a text."""

    names: np.ndarray
    low: np.ndarray
    high: np.ndarray
    opens: np.ndarray


def named(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(a * STEP + mix(b))


def neighbours(s: Symbols, far: int) -> tuple[np.ndarray, np.ndarray]:
    """What the symbols before and after each one depend on; ``far`` beyond the edge of a text."""
    before, after = np.empty_like(s.low), np.empty_like(s.high)
    before[1:], after[:-1] = s.low[:-1], s.high[1:]
    before[s.opens], after[-1] = -far, far
    after[:-1][s.opens[1:]] = far
    return before, after


def join_runs(s: Symbols, far: int) -> Symbols:
    """Each longest run of one symbol becomes a symbol named by it and the run's length."""
    heads = s.opens.copy()
    heads[1:] |= s.names[1:] != s.names[:-1]
    before, after = neighbours(s, far)
    if heads.all():
        return Symbols(s.names, before, after, s.opens)
    at = np.flatnonzero(heads)
    size = np.diff(at, append=len(heads))
    names, long = s.names[at], size > 1
    names[long] = named(names[long], size[long].astype(np.uint64))
    return Symbols(names, before[at], after[at + size - 1], s.opens[at])


def join_pairs(s: Symbols, turn: int, far: int) -> Symbols:
    """Symbols are left or right ones by their name; each left one followed by a right one becomes one symbol."""
    right = ((s.names >> np.uint64(turn)) & np.uint64(1)).astype(bool)
    pair = np.zeros(len(right), bool)
    pair[:-1] = ~right[:-1] & right[1:] & ~s.opens[1:]
    at = np.ones(len(right), bool)
    at[1:] = ~pair[:-1]
    before, after = neighbours(s, far)
    # a symbol left alone depends on the one neighbour that it could have joined
    low, high = np.where(right & ~pair, before, s.low), np.where(right, s.high, after)
    left = np.flatnonzero(pair)
    high[left] = s.high[left + 1]
    names = s.names.copy()
    names[left] = named(names[left], names[left + 1])
    return Symbols(names[at], low[at], high[at], s.opens[at])


def recompress(hashes: np.ndarray, first: np.ndarray, rounds: int = ROUNDS) -> Symbols:
    """Symbols of all texts after some rounds; first: where each text's words begin, then the number of words."""
    n = len(hashes)
    opens = np.zeros(n, bool)
    opens[first[:-1][np.diff(first) > 0]] = True
    s = Symbols(hashes, np.arange(n, dtype=np.int32), np.arange(1, n + 1, dtype=np.int32), opens)
    for turn in range(rounds if n else 0):
        s = join_pairs(join_runs(s, FAR), turn, FAR)
    return s


def tell_tales(hashes: np.ndarray, first: np.ndarray, window: int) -> Symbols:
    """The symbols that depend on no more words than a window has."""
    s = recompress(hashes, first)
    short = s.high - s.low <= window
    return Symbols(*(x[short] for x in s))


def possible_windows(tales: Symbols, unique: np.ndarray, first: np.ndarray, window: int) -> np.ndarray:
    """Starts of the windows that hold no symbol found nowhere else."""
    change = np.zeros(first[-1] + 2, np.int32)
    np.add.at(change, np.maximum(tales.high[unique] - window, 0), 1)
    np.add.at(change, tales.low[unique] + 1, -1)
    starts = gram_starts(first, window)
    return starts[np.cumsum(change)[starts] == 0]


def counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, and 1 or 2 for those that occur once or more often."""
    distinct, times = np.unique(keys, return_counts=True)
    return distinct, np.minimum(times, 2).astype(np.uint8)


def answers_for(keys: np.ndarray, row: dict, name: str) -> np.ndarray:
    """For each key, whether the corpus has it more than once."""
    told = joined_answers(row[name], bool)
    distinct = np.unique(keys)
    return told[np.searchsorted(distinct, keys)] if len(keys) else np.zeros(0, bool)


def kept_text(w: Words, gone: np.ndarray) -> Iterator[bytes]:
    """Each text's remaining words, joined by one space."""
    blob = w.blob.copy()
    blob[w.ends] = 32
    change = np.zeros(len(blob) + 1, np.int8)
    change[w.starts[~gone]] = 1
    change[w.ends[~gone] + 1] -= 1
    inside = np.cumsum(change, dtype=np.int8)[:-1].astype(bool)
    ends = np.cumsum(sums(inside, w.text_at)).tolist()
    left = blob[inside].tobytes()
    for a, b in zip([0, *ends], ends, strict=False):
        yield left[a: max(a, b - 1)]


def repeated(n: np.ndarray) -> np.ndarray:
    return n > 1


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) without the words of windows that stand elsewhere too.

    A window is ``window`` consecutive words of one text; all its copies are removed, the first
    included, and whether it repeats is judged on the texts as given. Returns doc_id, n_words,
    n_removed, kept_sha256 (of the remaining words joined by one space) and removed, the ranges
    of words that went. Null and empty texts have no words; repeated rows are copies of each
    other; no rows give no rows.
    """
    spark = docs.sparkSession
    blocks = store_blocks(docs)
    buckets = buckets_for(blocks, 1 / 12)

    def words_in(row: dict) -> tuple[Words, np.ndarray]:
        w = split_words(texts_of(row))
        return w, word_hashes(w)

    def windows(row: dict) -> tuple[Words, np.ndarray, np.ndarray]:
        w, hashes = words_in(row)
        tales = tell_tales(hashes, w.first, window)
        starts = possible_windows(tales, ~answers_for(tales.names, row, "symbols"), w.first, window)
        return w, starts, gram_hashes(hashes, starts, window)

    def ask_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            w, hashes = words_in(row)
            yield asks(row["block"], *counted(tell_tales(hashes, w.first, window).names), buckets)

    def ask_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            yield asks(row["block"], *counted(windows(row)[2]), buckets)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            w, starts, names = windows(row)
            starts = starts[answers_for(names, row, "windows")]
            change = np.zeros(len(w.starts) + 1, np.int32)
            np.add.at(change, starts, 1)
            np.add.at(change, starts + window, -1)
            gone = np.cumsum(change)[:-1] > 0
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
            # a range may run on into the next text: cut it there
            cuts = np.union1d(edges, w.first[(w.first > 0) & (w.first < len(gone))][np.logical_and(*(
                gone[np.clip(w.first[(w.first > 0) & (w.first < len(gone))] - k, 0, None)] for k in (0, 1)))]) if len(gone) else edges
            ranges: list[list[dict]] = [[] for _ in row["ids"]]
            owner = np.searchsorted(w.first, cuts, side="right") - 1
            for a, b, k in zip(cuts[:-1].tolist(), cuts[1:].tolist(), owner.tolist(), strict=False):
                if gone[a]:
                    ranges[k].append({"start": a - int(w.first[k]), "end": b - int(w.first[k])})
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["ids"], pa.int64()), pa.array(np.diff(w.first)), pa.array(sums(gone, w.first)),
                 pa.array([hashlib.sha256(t).hexdigest() for t in kept_text(w, gone)]),
                 pa.array(ranges, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                names=["doc_id", "n_words", "n_removed", "kept_sha256", "removed"])

    def ask(source: DataFrame, questions, name: str) -> DataFrame:
        told = answered(source.mapInArrow(questions, ASK_SCHEMA), buckets, np.uint8, repeated)
        return write_and_read(spark, told.withColumnRenamed("answers", name), name)

    known = blocks.join(ask(blocks, ask_symbols, "symbols"), "block", "left")
    return known.join(ask(known, ask_windows, "windows"), "block", "left").mapInArrow(remove, RESULT)


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages of 35 words or more that stand anywhere else too."""
    return remove_repeats(read_table(spark, folder, "documents"))
