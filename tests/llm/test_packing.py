"""Packing: nothing is lost, no sequence is over its capacity, and little space is wasted."""

import random
from collections import Counter

from rakecast.llm.packing import CAPACITIES, pack, pack_documents


def test_every_byte_is_packed_once(spark):
    rng = random.Random(1)
    rows = [(i, "é" * rng.choice([0, 3, 700, 900, 4000, 20000])) for i in range(300)] + [(None, "x"), (None, "x"), (5, None)]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), group_rows=100).collect()
    expected = Counter((i, at) for i, t in rows for at in range(0, len((t or "").encode()) + 1, 1000))
    found = Counter()
    for r in got:
        assert r.capacity == min(c for c in CAPACITIES if c >= r.used) and r.used == sum(p.end - p.start for p in r.pieces)
        for p in r.pieces:
            found.update((p.doc_id, at) for at in range(p.start + -p.start % 1000, p.end, 1000))
    assert found == expected and len({r.sequence_id for r in got}) == len(got)
    assert sum(r.used for r in got) > 0.9 * sum(r.capacity for r in got)
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_large_ids_stay_exact_next_to_a_null_one(spark):
    ids = [2**53 + 1, -(2**63), 2**63 - 1, None]
    got = pack_documents(spark.createDataFrame([(i, "x") for i in ids], "doc_id long, text string").coalesce(1)).collect()
    assert {p.doc_id for r in got for p in r.pieces} == set(ids) == {i for r in got for i in r.doc_ids}


def test_longest_piece_that_fits_comes_next():
    assert list(pack([(6, "a"), (5, "b"), (4, "c"), (3, "d")], (10,), 0)) == [(10, [(6, "a"), (4, "c")]), (10, [(5, "b"), (3, "d")])]
    assert list(pack([(6, "a"), (2, "b")], (8, 16), 1)) == [(8, [(6, "a"), (2, "b")])]
