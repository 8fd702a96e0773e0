"""Whole texts as flat arrays: the words of many documents, their hashes and the hashes of word n-grams.

A word is a longest run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashes are 64 bits wide and equal for equal words in every process.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

CHUNK_BYTES = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
LONG_WORD = 64
BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


class Words(NamedTuple):
    """Words of several texts: byte ranges in ``blob``; text i has words first[i] to first[i + 1]."""

    blob: np.ndarray
    text_at: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of BASE and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, CHUNK_BYTES + 4096)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            _powers[name] = np.cumprod(p, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for each range; equal for equal sequences wherever they stand."""
    up, down = powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """The texts as UTF-8 (null: empty) in runs of about ``limit`` bytes, each with its first row number."""
    rows, at, held = [], 0, 0
    for i, text in enumerate(texts.cast(pa.binary())):
        value = text.as_py() or b""
        rows.append(value)
        held += len(value) + 1
        if held >= limit:
            yield at, rows
            rows, at, held = [], i + 1, 0
    if rows:
        yield at, rows


def split_words(texts: list[bytes]) -> Words:
    blob = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    text_at = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=text_at[1:])
    inside = ~SPACE[blob]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    return Words(blob, text_at + 1, starts, ends, np.searchsorted(starts, text_at))


def word_hashes(w: Words) -> np.ndarray:
    """Hashes of words, eight bytes at a time; the few very long ones get a BLAKE2 digest."""
    size = w.ends - w.starts
    eight = np.ndarray(len(w.blob), "<u8", np.append(w.blob, np.zeros(8, np.uint8)), strides=(1,))
    out = size.astype(np.uint64)
    left = np.flatnonzero(size <= LONG_WORD)
    for at in range(0, LONG_WORD, 8):
        left = left[size[left] > at]
        if not len(left):
            break
        rest = np.minimum(size[left] - at, 8).astype(np.uint64)
        part = eight[w.starts[left] + at] << (np.uint64(64) - np.uint64(8) * rest)
        out[left] = mix(out[left] * np.uint64(BASE) + part)
    for k in np.flatnonzero(size > LONG_WORD):
        word = w.blob[w.starts[k]: w.ends[k]].tobytes()
        out[k] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return out


def gram_starts(first: np.ndarray, n: int) -> np.ndarray:
    """Indexes of the words that start n words of one text."""
    ok = np.ones(first[-1], bool)
    for back in range(1, n):
        at = first[1:] - back
        ok[at[at >= first[:-1]]] = False
    return np.flatnonzero(ok)


def gram_hashes(hashes: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    return range_hashes(hashes, starts, starts + n)


def text_of(first: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The text number of each word index."""
    return np.searchsorted(first, words, side="right") - 1


def sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sum of values between consecutive edges."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[edges[1:]] - total[edges[:-1]]


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
