"""The language model: gradients, probabilities that add up to one, counts and held-out accuracy."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from rakecast.llm.language_model import END, GROUPS, frequent_words, merged_summary, score_documents, word_summary
from rakecast.llm.recurrent import Network, log_chances, new_network, score, train, window_slopes


def test_gradients_match_differences():
    net = Network(*(w.astype(np.float64) for w in new_network(3, 4, 5)))
    rng = np.random.default_rng(2)
    before, target = rng.integers(0, 12, (6, 3)), rng.integers(0, 12, (6, 3))
    h = rng.normal(size=(3, 5))
    _, slopes, _ = window_slopes(net, before, target, h, 0)
    for w, g in zip(net, slopes, strict=True):
        for at in rng.integers(0, w.size, 12):
            old, found = w.flat[at], []
            for move in (1e-5, -1e-5):
                w.flat[at] = old + move
                found.append(window_slopes(net, before, target, h, 0)[0])
            w.flat[at] = old
            assert abs((found[0] - found[1]) / 2e-5 - g.flat[at]) < 1e-4


def test_chances_add_up_and_state_is_carried():
    net = new_network(3, 4, 5)
    h = np.ones((12, 5), np.float32)
    assert abs(np.exp(log_chances(net, h, np.arange(12))).sum() - 1) < 1e-5
    text = np.random.default_rng(1).integers(1, 12, 300)
    both = score(net, np.concatenate([text, text[:7]]), np.array([0, 300, 300, 307]), 0)
    before = np.concatenate([[0], text[:-1]])[:, None]
    loss, _, _ = window_slopes(net, before, text[:, None], np.zeros((1, 5), np.float32), 0)
    assert abs(both[0] + loss) < 1e-2 and both[1] == 0


def test_network_learns_what_follows():
    text = np.tile([1, 2, 3, 4, 0], 2000)
    net = train(new_network(2, 3, 8), text, 0, streams=4, passes=10)
    assert score(net, text[:5], np.array([0, 5]), 0)[0] > -0.5


def test_counts_and_held_out_likelihood(spark):
    rng = random.Random(3)
    speech = [["the", "Of", "and", "was"], ["der", "ÜND", "die", "das"]]
    texts = [" ".join(rng.choice(speech[i % 2]) for _ in range(rng.randrange(60))) for i in range(400)]
    rows = [*enumerate(texts), (400, None), (401, ""), (None, "the the"), (402, "x" * 500 + " unseen"), (402, "The\x0bcat\n"),
            *((500 + k, f"x{space}a{space}a b") for k, space in enumerate(" \t\n\r"))]
    got = score_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    words = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", lower(t)), "</s>"]
    counts = Counter(w for i, t in rows if not held(i) for w in words(t))
    n, v = sum(counts.values()), len(counts)
    expected = sorted((str(i), held(i), len(words(t)), sum(counts[w] > 0 for w in words(t)), n,
                       round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words(t)), 6)) for i, t in rows)
    assert expected == sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got)
    unseen = [r for r in got if r.held_out and r.n_tokens > 20]
    assert sum(r.score for r in unseen) > 0.8 * sum(r.base_score for r in unseen)


def test_learns_word_order_of_every_part_of_the_corpus(spark):
    # made-up languages: each stands in a block of its own and has ten words in a fixed order
    rows = [(i, " ".join(f"w{i // 60}x{(i + k) % 10}" for k in range(50))) for i in range(720)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(12, "doc_id")
    for part_tokens in (1_000_000, 10_000):
        unseen = [r for r in score_documents(docs, part_tokens=part_tokens).collect() if r.held_out]
        for language in range(12):
            own = [r for r in unseen if r.doc_id // 60 == language]
            assert own and sum(r.score for r in own) > 0.5 * sum(r.base_score for r in own)


def test_summaries_merge_in_any_order():
    rng = np.random.default_rng(4)
    keys, counts = np.append(END, rng.integers(1, 1 << 62, 4000, np.uint64)), rng.integers(0, 1 << 40, 4001)
    parts = [word_summary(keys[k::5], counts[k::5]) for k in range(5)]
    whole = word_summary(keys, counts)
    twice = merged_summary(np.stack([merged_summary(np.stack(parts[:2])), merged_summary(np.stack(parts[2:]))]))
    for a, b in zip(frequent_words(twice[None]), frequent_words(whole[None]), strict=True):
        assert np.array_equal(a, b)
    assert np.array_equal(twice[: 2 * GROUPS], whole[: 2 * GROUPS])


def test_no_rows(spark):
    assert score_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
