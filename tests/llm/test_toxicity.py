"""Toxicity scores: chances that add up, and accuracy on held-out texts; words and insults are made up."""

import random

import numpy as np

from rakecast.llm.toxicity import fit, learn, probability, read_words, evidence, score_toxicity

WORDS = [a + b + c for a in ("ba", "ke", "lo", "mi") for b in ("ra", "te", "nu") for c in ("s", "n", "l", "")]


def text(rng, toxic):
    words = [rng.choice(WORDS) for _ in range(rng.randrange(20, 400))]
    for _ in range(toxic * rng.randrange(1, 4)):
        words.insert(rng.randrange(len(words)), rng.choice(["Zwarg!", "grumpf", "keron tenul"]))
    return " ".join(words)


def test_chances_of_all_next_words_add_up_to_one():
    rng = random.Random(1)
    texts = [text(rng, k % 2).encode() for k in range(200)]
    toxic = np.arange(200) % 2 == 1
    m = fit(read_words(texts), toxic, 0.75)
    every = read_words([b"lotes " + w.encode() for w in [*WORDS, "zwarg", "grumpf", "keron", "tenul", "unheard"]])
    second = every.first[:-1] + 1
    at = np.searchsorted(m.words, every.words[second])
    at = np.where((at < len(m.words)) & (m.words[np.minimum(at, len(m.words) - 1)] == every.words[second]), at, len(m.words))
    assert np.allclose(m.chances[:, at].sum(1), 1, atol=0.01)


def test_held_out_texts():
    rng = random.Random(2)
    toxic = np.array([rng.random() < 0.3 for _ in range(1500)])
    texts = [text(rng, bool(t)).encode() for t in toxic]
    judge = learn(texts[:1000], toxic[:1000])
    score = probability(judge.weights, evidence(judge.model, read_words(texts[1000:])))
    assert np.mean((score >= 0.5) == toxic[1000:]) > 0.97


def test_odd_rows_and_other_columns(spark):
    rng = random.Random(3)
    rows = [(k, text(rng, k % 3 == 0), "x", 5.0) for k in range(600)]
    odd = [(None, "grumpf", "x", 5.0), (700, None, None, 5.0), (701, "", "x", 5.0), (702, " \n", "x", 5.0), (703, text(rng, 0) + " ba" * 400_000 + " grumpf", "x", 5.0), (5, rows[5][1], "y", 5.0)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, label string, toxicity double")
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(500)] + [(3, 1), (1, None), (None, 1), (9999, 1)], "doc_id long, toxic long")
    got = score_toxicity(docs, docs.select("doc_id", "text"), labels).collect()
    assert got[0].asDict().keys() == {"doc_id", "label", "toxicity"} and len(got) == 606 and all(0 <= r.toxicity <= 1 for r in got)
    by_id = {(r.doc_id, r.label): r.toxicity for r in got}
    assert np.mean([(by_id[k, "x"] >= 0.5) == (k % 3 == 0) for k in range(500, 600)]) > 0.95
    assert by_id[5, "x"] == by_id[5, "y"] and by_id[701, "x"] == by_id[702, "x"] == by_id[700, None] < 0.5 <= by_id[703, "x"]
    assert {r.toxicity for r in score_toxicity(docs, docs.select("doc_id", "text"), labels.where("toxic = 0")).collect()} == {0.0}
    assert score_toxicity(docs.limit(0), docs.select("doc_id", "text"), labels).count() == 0
