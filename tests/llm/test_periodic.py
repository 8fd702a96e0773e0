"""Runs of repeated passages: equal to a search of all stretches, on random and on very regular texts."""

import random

import numpy as np
import pytest

from rakecast.llm.periodic import compress, find_runs, in_common, run_digests
from rakecast.llm.texts import mix


def stretches(words):
    """All runs, from every start and period."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        k = 0
        while k + q < len(words):
            end = k
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - k >= max(6, 4 * q):
                found.setdefault((k, end + q - k), q)
            k = end + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def collapse(words, found):
    gone = {k for s, n, q in found for k in range(s + q, s + n)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


def regular(rng):
    out = []
    while len(out) < rng.choice([5, 40, 200]):
        part = [rng.choice("abcde") for _ in range(rng.randrange(1, 9))]
        out += part * rng.randrange(1, 9) + part[: rng.randrange(len(part))]
    return out


def fibonacci(n):
    a, b = ["a"], ["a", "b"]
    while len(b) < n:
        a, b = b, b + a
    return b


def test_common_part_of_all_places():
    rng = np.random.default_rng(1)
    for letters in (1, 2, 5):
        text = np.append(mix(rng.integers(1, letters + 1, 150).astype(np.uint64)), np.uint64(7))
        a, b = np.triu_indices(len(text), 1)
        same = [next(k for k in range(len(text)) if text[i + k] != text[j + k]) for i, j in zip(a, b, strict=True)]
        assert in_common(compress(text), a, b).tolist() == same


@pytest.mark.parametrize("seed", [1, 2])
def test_same_as_all_stretches(spark, seed):
    rng = random.Random(seed)
    texts = [regular(rng) for _ in range(150)] + [fibonacci(300), ["x"] * 5, ["x"] * 6, ["x"] * 1000, ["x", "y"] * 400 + ["x", "x"]]
    rows = [(k, rng.choice([" ", "\n", "\t  "]).join(t)) for k, t in enumerate(texts)]
    got = {r.doc_id: r for r in find_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, words in enumerate(texts):
        found = stretches(words)
        assert [tuple(r) for r in got[k].runs] == found
        assert got[k].collapsed == collapse(words, found)


def test_best_run_is_chosen_exactly_and_odd_rows_have_results(spark):
    # exponents 13/3, 30/7 and 13/3 again: the first 13/3 wins
    text = " ".join([*("abc" * 4 + "a"), "-", *("defghij" * 4 + "de"), "=", *("klm" * 4 + "k")])
    rows = [(1, text, "x"), (2, None, None), (3, "", "x"), (3, "", "x"), (None, "v v v v v v", "x"), (4, " \n", "x"), (5, "é\u00a0x " * 200_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = run_digests(find_runs(docs)).collect()
    best = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in got}
    none = (0, None, None, None, None)
    assert len(got) == 7
    assert best == {1: (3, 0, 13, 3, 4333), 2: none, 3: none, 4: none, None: (1, 0, 6, 1, 6000), 5: (1, 0, 200_000, 1, 200_000_000)}
    assert find_runs(docs.limit(0)).count() == 0
