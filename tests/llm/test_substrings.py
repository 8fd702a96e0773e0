"""Removal of repeated word windows against a brute-force version."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from rakecast.llm.substrings import recompress, remove_repeats


def brute_force(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {k for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for k in range(i, i + window)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        out.append((len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return out


def made_up_texts(seed):
    rng = random.Random(seed)
    vocabulary = ["a", "b", "ü x", "dd", "eee", "日本"] + [f"w{i}" for i in range(60 if seed % 2 else 3)]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", "\n", " \t", "\x0b"]) for _ in range(n))
    shared = [text(n) for n in (5, 6, 7, 40)]
    texts = [None, "", " \n", "a", "a " * 30, "a " * 31 + "b", shared[3], shared[3]]
    for _ in range(40):
        texts.append("".join(rng.choice([text(rng.randrange(12)), rng.choice(shared)]) for _ in range(rng.randrange(6))))
    return texts + texts[-3:]


@pytest.mark.parametrize("seed,window", [(1, 6), (2, 6), (3, 12), (4, 35)])
def test_same_as_brute_force(spark, seed, window):
    texts = made_up_texts(seed)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: r for r in remove_repeats(docs, window).collect()}
    assert [(got[i].n_words, got[i].n_removed, got[i].kept_sha256) for i in range(len(texts))] == brute_force(texts, window)
    for r in got.values():
        assert sum(x.end - x.start for x in r.removed) == r.n_removed


def test_no_rows_and_repeated_null_ids(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = spark.createDataFrame([(None, "x " * 40, 1), (None, "x " * 40, 1)], "doc_id long, text string, block int")
    assert [r.n_removed for r in remove_repeats(rows).collect()] == [40, 40]


def test_equal_passages_get_equal_symbols_inside():
    rng = np.random.default_rng(1)
    passage = rng.integers(1, 9, 300).astype(np.uint64)
    around = [rng.integers(1, 9, 50).astype(np.uint64) for _ in range(4)]
    found = []
    for a, b in (around[:2], around[2:]):
        s = recompress(np.concatenate([a, passage, b]), np.array([0, 400]))
        inside = (s.low >= 50) & (s.high <= 350)
        found.append(list(zip(s.names[inside], s.low[inside], s.high[inside], strict=True)))
    assert found[0] == found[1] and len(found[0]) > 40
