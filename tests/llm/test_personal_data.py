"""Personal data against plain regular expressions; all addresses and numbers here are made up for the test."""

import random
import re

from pyspark.sql import functions as F

from rakecast.llm.personal_data import FEATURES, KINDS, choose, merged, personal_spans, with_known

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(number):
    total = sum(sum(divmod(2 * int(d), 10)) if k % 2 else int(d) for k, d in enumerate(reversed(number)))
    return total % 10 == 0


def valid(kind, hit):
    n = re.sub("[^0-9]", "", hit)
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in hit.split(".")),
            "card": 14 <= len(n) <= 19 and luhn(n), "phone": 10 <= len(n) <= 15}[kind]


def brute_force(text):
    found = [(m.start(), KINDS.index(k), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if valid(k, m[0])]
    return sorted(found)


def made_up_texts(n, seed=2):
    rng = random.Random(seed)
    number = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    parts = [lambda: "a.b@mail.example.com", lambda: "x@@y.z", lambda: "a@b@c.d_e@f.g", lambda: f"{number(2)}.1.2.{number(rng.randrange(1, 4))}.7",
             lambda: next(c for c in (number(16) for _ in range(999)) if luhn(c)), lambda: number(16), lambda: "+1 (555) 010-" + number(4),
             lambda: "+1" + "(" * 4, lambda: "4111 1111-1111 1111", lambda: "日本", lambda: "é😀", lambda: "word ", lambda: "+", lambda: "1 2-3--4", lambda: "."]
    return ["".join(rng.choice(parts)() + rng.choice([" ", "", ", ", "\n"]) for _ in range(rng.randrange(12))) for _ in range(n)]


def test_checked_finds_same_as_plain_patterns(spark):
    texts = [None, "", "a" * 200_000 + " @ b.c", "1" * 100_000, "a@b" + ".c" * 50_000, "10.0.0.1 4111 1111-1111 1112 +1 555 010-0000, " * 20_000, *made_up_texts(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: r for r in personal_spans(docs).collect()}
    for i, t in enumerate(texts):
        if i != 2 and i != 3:  # plain patterns take a time quadratic in such texts
            assert [tuple(s) for s in got[i].base] == brute_force(t)
        assert {tuple(s) for s in got[i].base} <= {tuple(s) for s in got[i].spans}
    assert got[2].base == got[3].base == []
    assert personal_spans(docs.limit(0)).count() == 0


def test_overlapping_spans_are_found_and_merged(spark):
    rng = random.Random(5)
    spans = [[(a, a + rng.randrange(1, 9)) for a in (rng.randrange(90) for _ in range(12))] for _ in range(40)]
    base = [sorted(rng.sample(s, 3)) for s in spans]
    rows = [(k, [(a, 0, b) for a, b in base[k]], [(a, b, "1", "") for a, b in s]) for k, s in enumerate(spans)]
    found = spark.createDataFrame(rows, "row long, base array<struct<start:int,kind:int,end:int>>, proposed array<struct<start:int,end:int,hit:string,before:string>>")
    known = [(r.row, r.start, r.end, r.known) for r in with_known(found).collect()]
    assert sorted(known) == sorted((k, a, b, any(c < b and a < d for c, d in base[k])) for k, s in enumerate(spans) for a, b in s)
    expected = []
    for k, s in enumerate(spans):
        one = []
        for a, b in sorted(s):
            if one and one[-1][2] > a:
                one[-1] = (k, one[-1][1], max(b, one[-1][2]))
            else:
                one.append((k, a, b))
        expected += one
    assert sorted(map(tuple, merged(with_known(found)).collect())) == expected


def test_trees_add_what_looks_like_checked_finds(spark):
    rng = random.Random(1)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    rows = [f"call +1 (555) 010-{digits(4)} now" for _ in range(300)] + [f"version {digits(7)} of" for _ in range(300)]
    rows += ["write to jo.doe [at] mail.example.com today"] * 3
    got = personal_spans(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    assert all(len(r.spans) == 1 for r in got if r.doc_id < 300)
    assert not any(r.spans for r in got if 300 <= r.doc_id < 600)


def test_trees_judge_tables_without_any_checked_find(spark):
    rows = ["you may write to kim.lee4 [at] mail.example3.com today", "see version 2.11.402-17 of it", None, "no numbers", "room 1234567 - 12"]
    got = {r.doc_id: r.spans for r in personal_spans(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()}
    assert [len(got[k]) for k in range(5)] == [1, 0, 0, 0, 0] and got[0][0].start == 17


def test_all_proposals_are_learned_from(spark):
    # every proposal of the one format has a higher hash than any of the other, so that the lowest hashes tell nothing of it
    spans = spark.range(80_000).select(F.col("id").alias("row"), F.lit(0).alias("start"), F.lit(9).alias("end"))
    spans = spans.withColumn("late", F.xxhash64("row", "start", "end") > 0).withColumn("known", F.expr("late and row % 200 > 0"))
    measured = {**dict.fromkeys(FEATURES, 0), "length": 9, "digits": 9, "longest": 9, "spaced": 1}
    late = {**measured, "length": 12, "dots": 3, "longest": 3}
    candidates = spans.select("*", *[F.when(F.col("late"), float(late[n])).otherwise(float(measured[n])).alias(n) for n in FEATURES])
    added = {r.row for r in choose(candidates).collect()}
    assert added == {r.row for r in spans.where("late and not known").collect()} and len(added) > 100
