"""The similarity join against a comparison of all pairs."""

import random
from itertools import combinations

from rakecast.llm.similarity import near_duplicates, one_of_each


def brute_force(rows):
    shingles = {}
    for i, t in rows:
        w = (t or "").split()
        shingles[i] = {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    links = {i: set() for i, _ in rows}
    for (a, _), (b, _) in combinations(rows, 2):
        x, y = shingles[a], shingles[b]
        if x and len(x & y) >= 0.8 * len(x | y):
            links[a].add(b)
            links[b].add(a)
    root = {}
    for i in sorted(links):
        stack = [i] if i not in root else []
        while stack:
            k = stack.pop()
            if k not in root:
                root[k] = i
                stack += links[k]
    return {i: (root[i], len(links[i])) for i in links}


def made_up_documents(n, seed=5):
    rng = random.Random(seed)
    common = " ".join(f"license{i}" for i in range(30))
    texts = [None, "", " ", "one", "one", "one two three four", "one two three four"]
    while len(texts) < n:
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([8, 60, 200]))]
        for _ in range(rng.choice([1, 1, 2, 12])):
            copy = list(words)
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(9**6)}"
            texts.append(" ".join(copy) + rng.choice(["", "", " " + common]))
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_same_as_all_pairs(spark):
    rows = made_up_documents(500)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    for largest in (400, 5):
        got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(docs, largest=largest).collect()}
        assert got == brute_force(rows)


def test_one_row_of_each_class_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(3, text, "a"), (1, text + " more", "b"), (1, text + " more", "c"), (2, None, "d"), (4, None, "e"), (None, "else", "f"), (None, "else", "g")]
    got = one_of_each(spark.createDataFrame(rows, "doc_id long, text string, text_key string"))
    assert got.columns == ["doc_id", "text", "text_key"]
    assert sorted((r.doc_id or 0, (r.text or "")[-4:]) for r in got.collect()) == [(0, "else"), (1, "more"), (2, ""), (4, "")]
    assert one_of_each(got.limit(0)).count() == 0
