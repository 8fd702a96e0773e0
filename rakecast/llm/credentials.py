"""Secrets in texts: fixed rules, and a character network for what the rules don't know.

Assigned passwords and tokens, access key ids and long hexadecimal strings always count. Every other
long token with a digit is a candidate: a network reads all of it, window by window, with the text
around it, and the most suspicious window decides. It is trained on the rules' findings, on
candidates that no rule knows and on generated examples of both, each shown with and without the
text around it, so that the look of a secret is learned as well as its name.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rakecast.llm.char_network import Fitted, calibrate, chances, codes, train
from rakecast.session import ship_package
from rakecast.sources.store import write_and_read
from rakecast.sources.tables import read_table

KINDS = ["assign", "access", "hex", "other"]
#: Pattern, group that must have the least length, least length, and a quick test for texts that may hold it.
RULES = [
    (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8,
     "(?i)passw|secret|token|api_?key"),
    (re.compile(r"AKIA[A-Z0-9]+"), 0, 16, "AKIA"),
    (re.compile(r"[0-9a-f]{32,}"), 0, 32, "[0-9a-f]{32}"),
]
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
DIGIT = re.compile("[0-9]")
#: A window has INSIDE characters of a candidate and some before and after it; the next begins STEP characters on.
BEFORE, INSIDE, AFTER, STEP = 20, 40, 10, 20
WINDOW = BEFORE + INSIDE + AFTER
SAMPLE, GENERATED = 6000, 1500
RECALL, FALSE_RATE = 0.99, 0.02
SPAN = "array<struct<start:int,kind:int,end:int>>"


def find(text: str, may: list[bool], digit: bool) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """The rules' findings (start, kind, end), sorted, and the other candidates (start, end)."""
    base = []
    for kind, (pattern, group, least, _) in enumerate(RULES):
        if may[kind]:
            base += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    base.sort()
    others, at, reach = [], 0, -1
    for m in CANDIDATE.finditer(text) if digit else ():
        while at < len(base) and base[at][0] < m.end():
            reach = max(reach, base[at][2])
            at += 1
        if reach <= m.start() and DIGIT.search(m[0]):
            others.append(m.span())
    return base, others


def found_in(texts: pa.Array) -> Iterator[tuple[str, list, list]]:
    """Each text (null: empty) with its findings and other candidates."""
    tests = [pc.match_substring_regex(texts, r[3]).to_pylist() for r in RULES]
    digit = pc.match_substring_regex(texts, "[0-9]").to_pylist()
    for k, text in enumerate(texts):
        may = [bool(t[k]) for t in tests]
        text = text.as_py() or "" if digit[k] or any(may) else ""
        yield text, *find(text, may, bool(digit[k]))


def windows(text: str, start: int, end: int) -> str:
    """The windows of a candidate, one after the other: together they show all of it."""
    after = text[end: end + AFTER].ljust(AFTER, "\0")
    return "".join(text[max(0, at - BEFORE): at].rjust(BEFORE, "\0") + text[at: min(end, at + INSIDE)].ljust(INSIDE, "\0") + after
                   for at in range(start, max(start + 1, end - INSIDE + STEP), STEP))


def split_windows(joined: list[str]) -> list[str]:
    return [w[k: k + WINDOW] for w in joined for k in range(0, len(w), WINDOW)]


def generated(n: int, seed: int = 1) -> tuple[list[str], list[str]]:
    """About ``n`` windows of harmless tokens, and as many of random keys, some of them behind a path."""
    rng = random.Random(seed)
    pick = lambda letters, k: "".join(rng.choices(letters, k=k))
    word = lambda: "".join(pick("bcdfghklmnprstvw", 1) + pick("aeiou", 1) for _ in range(rng.randrange(1, 5)))
    named = lambda: word() + (pick("0123456789", rng.randrange(1, 3)) if rng.random() < 0.4 else "")
    path = lambda k: "".join(rng.choice([named(), named().title()]) + rng.choice("//_-") for _ in range(k))
    plain = [lambda: path(rng.randrange(3, 12)) + word() + "1", lambda: pick("0123456789", rng.randrange(12, 21)),
             lambda: f"20{pick('012', 2)}-0{pick('123456789', 1)}-1{pick('0123456789', 1)}T{pick('01', 2)}-{word()}", lambda: "".join(named().title() for _ in range(4)) + "2"]
    keys = ["0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/"]
    harmless, secret = [], []
    while min(len(harmless), len(secret)) < n:
        before, after = f"{word()} {word()} {word()} ", f" {word()} {word()} {word()}"
        token = rng.choice(plain)()
        harmless += split_windows([windows(before + token + after, len(before), len(before) + len(token))])
        lead, key = path(rng.randrange(1, 9)) if rng.random() < 0.4 else "", pick(rng.choice(keys), rng.randrange(16, 60))
        found = split_windows([windows(before + lead + key + after, len(before), len(before) + len(lead + key))])
        secret += [w for k, w in enumerate(found) if min(k * STEP + INSIDE, len(lead + key)) - max(k * STEP, len(lead)) >= 16]
    return harmless[:n], secret[:n]


def value_start(text: str, start: int, kind: int, end: int) -> int:
    """Where the secret itself begins in a finding."""
    return RULES[kind][0].match(text, start, end).start(RULES[kind][1]) if kind == 0 else start


def scan(docs: DataFrame) -> DataFrame:
    """doc_id, base findings, their windows, other candidates and their windows, for each text."""
    pairs = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
    triple = lambda spans: [{"start": a, "kind": k, "end": b} for a, k, b in spans]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, known, others, unknown = [], [], [], []
            for text, found, more in found_in(batch["text"]):
                base.append(triple(found))
                known.append([windows(text, value_start(text, *s), s[2]) for s in found])
                others.append(triple((a, 3, b) for a, b in more))
                unknown.append([windows(text, a, b) for a, b in more])
            texts = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(base, pairs), pa.array(known, texts), pa.array(others, pairs), pa.array(unknown, texts)],
                                             names=["doc_id", "base", "known", "others", "windows"])

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, f"doc_id bigint, base {SPAN}, known array<string>, others {SPAN}, windows array<string>")


def learn(found: DataFrame) -> Fitted:
    """The network, fitted on at most SAMPLE windows of different findings, as many of other candidates, and GENERATED of either kind.

    Other candidates may well be secrets. So a first network learns without them, and only those
    that it takes for harmless are examples of harmless tokens for the second.
    """
    sets = []
    for column in ("windows", "known"):
        rows = found.select(F.explode(column).alias("w")).distinct().orderBy(F.xxhash64("w"), "w").limit(SAMPLE).collect()
        sets.append(list(dict.fromkeys(split_windows([r.w for r in rows])))[:SAMPLE])
    harmless, secret = generated(GENERATED)
    first = fit(harmless, sets[1] + secret)
    clear = chances(first, codes(sets[0])) < 0.5 if sets[0] else []
    return fit([w for w, ok in zip(sets[0], clear, strict=True) if ok] + harmless, sets[1] + secret)


def fit(harmless: list[str], secret: list[str]) -> Fitted:
    """The network for these windows, each also shown without the text around it; a third only sets scale and cutoff."""
    alone = lambda w: "\0" * BEFORE + w[BEFORE: BEFORE + INSIDE] + "\0" * AFTER
    both = [[v for w in s for v in (w, alone(w))] for s in (harmless, secret)]
    x, label = codes(both[0] + both[1]), np.repeat([0, 1], [len(both[0]), len(both[1])])
    held = np.arange(len(x)) // 2 % 3 == 0
    return calibrate(train(x[~held], label[~held]), x[held], label[held], RECALL, FALSE_RATE)


def accepted(fitted: Fitted, candidates: list[str]) -> np.ndarray:
    """Whether each candidate, given as its windows, counts as a secret."""
    if not candidates:
        return np.zeros(0, bool)
    starts = np.cumsum([0, *(len(w) // WINDOW for w in candidates[:-1])])
    return np.maximum.reduceat(chances(fitted, codes(split_windows(candidates))), starts) >= fitted.cutoff


def secrets(docs: DataFrame) -> DataFrame:
    """doc_id, base and spans for each row of ``docs`` (doc_id, text).

    base has the rules' findings and spans also what the network added, as (start, kind, end) in
    code points, end exclusive, sorted; kind is a place in KINDS. Null and empty texts have none;
    repeated rows are judged alike; no rows give no rows.
    """
    found = write_and_read(docs.sparkSession, scan(docs), "secrets")
    fitted = docs.sparkSession.sparkContext.broadcast(learn(found))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = batch["others"].to_pylist()
            yes = iter(accepted(fitted.value, [w for row in batch["windows"].to_pylist() for w in row]).tolist())
            more = [[s for s in row if next(yes)] for row in others]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["base"], pa.array(more, batch["others"].type)], names=["doc_id", "base", "more"])

    chosen = found.select("doc_id", "base", "others", "windows").mapInArrow(run, f"doc_id bigint, base {SPAN}, more {SPAN}")
    return chosen.select("doc_id", "base", F.array_sort(F.concat("base", "more")).alias("spans"))


def without_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with ``mark`` in place of each secret in text; other columns stay, n_chars follows the text if there."""
    spark = docs.sparkSession
    fitted = spark.sparkContext.broadcast(learn(write_and_read(spark, scan(docs), "secrets")))

    def hide(text: str, found: list, more: list) -> str:
        yes = accepted(fitted.value, [windows(text, a, b) for a, b in more])
        out, at = [], 0
        for start, _, end in sorted([*found, *((a, 3, b) for (a, b), y in zip(more, yes, strict=True) if y)]):
            if start >= at:
                out += [text[at:start], mark]
            at = max(at, end)
        return "".join([*out, text[at:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [hide(*x) if x[1] or x[2] else old.as_py() for x, old in zip(found_in(batch["text"]), batch["text"], strict=True)]
            place = batch.schema.get_field_index("text")
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if k == place else c for k, c in enumerate(batch.columns)], names=batch.schema.names)

    clean = docs.mapInArrow(run, docs.schema)
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document."""
    found = secrets(read_table(spark, folder, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, n))).cast("bigint").alias(f"n_{k}") for n, k in enumerate(KINDS[:3])]
    names = F.array(*map(F.lit, KINDS))
    written = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    return found.select("doc_id", *counts, F.sha2(written("base"), 256).alias("base_sha256"), written("spans").alias("spans"))
