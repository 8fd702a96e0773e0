"""Secret scans against plain regular expressions; every credential here is made up for the test."""

import random
import re

import numpy as np

from rakecast.llm.char_network import Weights, forward, slopes, train
from rakecast.llm.credentials import accepted, learn, scan, secrets, windows, without_secrets

ASSIGN = r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def brute_force(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in re.finditer(ASSIGN, text) if len(m[1]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])


def made_up_texts(n):
    rng = random.Random(8)
    letters = lambda k, a: "".join(rng.choice(a) for _ in range(k))
    hexa = lambda k: letters(k, "0123456789abcdef")
    parts = [lambda: f"password={hexa(18)}", lambda: f'Token = "{hexa(40)}"', lambda: "AKIA" + letters(rng.choice([8, 16]), "ABCXYZ0189"),
             lambda: "secret: token: " + hexa(9), lambda: hexa(rng.choice([31, 32, 70])), lambda: "4" + letters(15, "0123456789"), lambda: "é日😀", lambda: "api_key:'short'", lambda: "some words"]
    return ["".join(rng.choice(parts)() + rng.choice([" ", "", "\n"]) for _ in range(rng.randrange(9))) for _ in range(n)]


def test_rules_same_as_plain_patterns(spark):
    texts = [None, "", "token" + " " * 100_000, "a1" * 100_000, "toKen=abcdefgh1", *made_up_texts(700)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r for r in secrets(docs).collect()}
    for i, t in enumerate(texts):
        assert [tuple(s) for s in got[i].base] == brute_force(t)
        assert {tuple(s) for s in got[i].base} <= {tuple(s) for s in got[i].spans}
    assert secrets(docs.limit(0)).count() == 0


def test_network_finds_secrets_no_rule_knows_and_they_are_hidden(spark):
    rng = random.Random(2)
    hexa = lambda k: "".join(rng.choice("0123456789abcdef") for _ in range(k))
    number = lambda: "".join(rng.choice("0123456789") for _ in range(16))
    word = lambda: "".join(rng.choice("aehinorst") for _ in range(rng.randrange(3, 9)))
    rows = [f"set password={hexa(18)} here" for _ in range(400)] + [f"{word()} {word()} {number()}" for _ in range(400)]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(rows)], "doc_id long, text string, n_chars int, base string")
    got = {r.doc_id: len(r.spans) for r in secrets(docs).collect()}
    assert all(got[i] == 1 for i in range(400)) and sum(got[i] for i in range(400, 800)) <= 12
    fitted = learn(scan(docs))
    unknown = accepted(fitted, [windows(f"so here is the new login {hexa(18)} now", 25, 43) for _ in range(200)])
    before = [f"{word()} {word()} {word()} {word()} " for _ in range(200)]
    numbers = accepted(fitted, [windows(x + number(), len(x), len(x) + 16) for x in before])
    assert unknown.mean() > 0.9 and numbers.mean() < 0.05
    clean = without_secrets(docs).orderBy("doc_id").collect()
    assert clean[0].text == "set [secret] here" and clean[0].n_chars == 17 and clean[0].base == "x"


def test_all_of_a_long_token_is_read_even_without_findings_to_learn_from(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "ten", "sur"]) for _ in range(rng.randrange(1, 4)))
    path = lambda k: "/".join([*(word() for _ in range(k)), "v2"])
    key = lambda k: "".join(rng.choice("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789") for _ in range(k))
    rows = [f"see {path(12)}/{key(32)} for" for _ in range(200)] + [f"see {path(rng.randrange(4, 30))} for" for _ in range(200)]
    got = {r.doc_id: len(r.spans) for r in secrets(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()}
    assert sum(got[i] for i in range(200)) >= 190 and sum(got[i] for i in range(200, 400)) <= 10


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    w = Weights(rng.normal(size=(128, 3)), rng.normal(size=(16, 4)), rng.normal(size=5))
    x, label = rng.integers(0, 128, (6, 12)), np.array([0, 1, 1, 0, 1, 0])
    loss = lambda: np.mean(np.logaddexp(0, forward(w, x)[0]) - label * forward(w, x)[0])
    for v, g in zip(w, slopes(w, x, label), strict=True):
        for at in np.flatnonzero(g)[:10]:
            old, found = v.flat[at], []
            for move in (1e-6, -1e-6):
                v.flat[at] = old + move
                found.append(loss())
            v.flat[at] = old
            assert abs((found[0] - found[1]) / 2e-6 - g.flat[at]) < 1e-5
    assert train(x, label, steps=2).out.shape == (25,)
