"""Benchmark matches against a brute-force search."""

import hashlib
import itertools
import random
import re

from rakecast.llm import contamination as module
from rakecast.llm.contamination import clean_documents, contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, n):
    w, hit, found = words(text), set(), set()
    for item_id, other in items:
        b = words(other)
        for window in [b[k:k + n] for k in range(max(len(b) - n + 1, 1))] if b else []:
            for at in range(len(w) - len(window) + 1):
                if w[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(str(item_id))
    return len(w), len(hit), sorted(found)


def test_same_as_brute_force(spark):
    rng = random.Random(4)
    vocabulary = ["The", "of", "Été", "x1", "DOG", "cat", "über"] + [f"w{i}" for i in range(200)]
    text = lambda n: "".join(rng.choice(vocabulary[:7] if rng.random() < 0.5 else vocabulary) + rng.choice([" ", ", ", "_", "\n"]) for _ in range(n))
    items = [(i, text(rng.choice([3, 10, 14, 40]))) for i in range(12)] + [(12, None), (13, " ... "), (10, "the of x1")]
    texts = [None, "", "!!", "the of", "the of x1"]
    for _ in range(120):
        parts = [text(rng.randrange(30)) for _ in range(3)]
        other = words(rng.choice(items)[1])
        cut = rng.randrange(max(len(other), 1))
        texts.append(parts[0] + " ".join(other[cut:cut + rng.choice([9, 10, 25])]) + " " + parts[1])
    rows = list(enumerate(texts)) + [(None, texts[7]), (None, texts[7])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = contamination(docs, bench).collect()
    key = lambda r: hashlib.sha256(repr(r).encode()).hexdigest()
    assert sorted([(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got], key=key) == sorted([(i, *brute_force(t, items, 10)) for i, t in rows], key=key)
    kept = clean_documents(docs.selectExpr("*", "doc_id key1"), bench)
    assert kept.columns == ["doc_id", "text", "key1"]
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(i) for i, t in rows if not brute_force(t, items, 10)[1])


def test_near_matches_and_empty_tables(spark):
    item = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, item.replace("two three", "three two")), (2, "one ten")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [(r.doc_id, r.n_hit, r.n_near) for r in contamination(docs, bench).orderBy("doc_id").collect()] == [(1, 0, 1), (2, 0, 0)]
    assert contamination(docs, bench.limit(0)).where("n_hit + n_near > 0").count() == 0
    assert contamination(docs.limit(0), bench).count() == 0


def test_near_matches_whichever_words_are_changed(spark):
    item = "one two three four five six seven eight nine ten".split()
    changed = [c for n in (1, 2, 3) for c in itertools.combinations(range(10), n)]
    rows = [(i, " ".join("other" if k in c else w for k, w in enumerate(item))) for i, c in enumerate(changed)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    got = {r.doc_id: (r.n_hit, r.n_near) for r in contamination(docs, bench).collect()}
    assert got == {i: (0, int(len(c) < 3)) for i, c in enumerate(changed)}


def test_a_benchmark_sent_in_parts_finds_the_same(spark, monkeypatch):
    rng = random.Random(5)
    text = lambda n: " ".join(f"w{rng.randrange(60)}" for _ in range(n))
    items = [(i, text(15)) for i in range(4)]
    long = text(20_000) + " " + items[0][1] + " " + text(20_000)
    rows = [(0, long), (1, text(30)), (2, "x " + items[2][1][4:])] + [(3, items[1][1])] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(module, "BROADCAST_BYTES", 1000)
    got = sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in contamination(docs, bench).collect())
    assert got == sorted((i, *brute_force(t, items, 10)) for i, t in rows)
    assert [r.doc_id for r in clean_documents(docs, bench).collect()] == [1]
