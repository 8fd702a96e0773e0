"""Quality rules: counts against a plain version, the binomial bound, and verdicts that follow labels."""

import random
import re
from collections import Counter

from rakecast.llm.quality import good_documents, judge, most_errors


def brute_force(text):
    w = re.findall(r"[^\x09-\x0D\x20]+", text or "")
    runs = Counter(tuple(w[k:k + 3]) for k in range(len(w) - 2))
    repeated = {k + j for k in range(len(w) - 2) if runs[tuple(w[k:k + 3])] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x09-\x0D\x20]", x)]
    failed = len(w) < 50 or 100 * len(repeated) > 50 * len(w)
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed


def test_counts_same_as_plain_version(spark):
    rng = random.Random(6)
    piece = lambda: rng.choice(["a", "b b b", "é#", "日本", "x|y", "word", f"w{rng.randrange(99)}"]) + rng.choice([" ", "\n", "\t", "\x0b", "  "])
    texts = [None, "", " \n ", "a a a a"] + ["".join(piece() for _ in range(rng.randrange(150))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "en", 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, counts int")
    got = {r.doc_id: r for r in judge(docs, spark.createDataFrame([], "doc_id long, quality int")).collect()}
    for i, t in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == brute_force(t)
        assert r.kept == (not r.base_failed)


def test_cutoffs_follow_labels_and_spare_good_documents(spark):
    rng = random.Random(7)
    text = lambda mark: " ".join(f"w{rng.randrange(9**5)}{mark if rng.random() < 0.5 else ''}" for _ in range(80))
    rows = [(i, text("!!" if i % 4 == 0 else ""), "en" if i % 3 else None, "k") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, counts string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 3000)], "doc_id long, quality int")
    kept = good_documents(docs, labels)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert all((i in ids) == (i % 4 > 0 or i % 3 == 0) for i in range(4000))


def test_binomial_bound():
    assert most_errors(100, 0.02, 0.05) == -1 and most_errors(149, 0.02, 0.05) == 0
    assert 0.98**149 < 0.05 < 0.98**148
