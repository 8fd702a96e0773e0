"""Toxicity of whole texts: class-conditional Kneser-Ney models of toxic and of ordinary texts.

Both models count pairs of words in labelled texts of their own class. What a pair lacks is filled in
from how many different words its second word follows in that class, and from there on from such
counts shared by both classes, so that an expression too rare to tell them apart weighs alike in
both. A word's evidence is the log of its chance in toxic texts over that in ordinary ones. A text
is judged by mean evidence, whatever its length: of all words, of its most toxic passage and of its
most toxic words, since a few words make a long text toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rakecast.llm.texts import BASE, chunks, gram_starts, mix, split_words, text_of, word_hashes
from rakecast.session import ship_package
from rakecast.sources.tables import read_table

#: Words are runs of letters and digits; A-Z count as a-z.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
PASSAGE, WORST = 10, 5
FEATURES = 8
#: Counts up to the discount say nothing about a class; of these, the one that tells held-back texts apart best is used.
DISCOUNTS = (0.75, 2.0, 4.0, 8.0)


class Texts(NamedTuple):
    """Keys of words and of pairs with the word before; text i has words first[i] to first[i + 1]."""

    words: np.ndarray
    before: np.ndarray
    pairs: np.ndarray
    first: np.ndarray


class Model(NamedTuple):
    """For ordinary and toxic texts (rows): chance of a word and of what its pairs lack, and each pair's own share.

    The last column stands for all words, or pairs, that are not in the sorted keys.
    """

    words: np.ndarray
    chances: np.ndarray
    rest: np.ndarray
    pairs: np.ndarray
    shares: np.ndarray


class Judge(NamedTuple):
    """A model, and how its evidence for a whole text becomes a probability."""

    model: Model
    weights: np.ndarray


def read_words(texts: list[bytes]) -> Texts:
    w = split_words([t.translate(LETTERS) for t in texts])
    words = word_hashes(w)
    before = np.concatenate([np.zeros(1, np.uint64), words[:-1]])[: len(words)]
    before[w.first[:-1][np.diff(w.first) > 0]] = 0
    return Texts(words, before, mix(before * np.uint64(BASE) + words), w.first)


def some_texts(t: Texts, chosen: np.ndarray) -> Texts:
    size = np.diff(t.first)
    inside = np.repeat(chosen, size)
    return Texts(t.words[inside], t.before[inside], t.pairs[inside], np.concatenate([[0], np.cumsum(size[chosen])]))


def count_both(keys: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the place of each key among them, and how often ordinary and toxic texts have them."""
    distinct, back = np.unique(keys, return_inverse=True)
    return distinct, back, np.stack([np.bincount(back[toxic == k], minlength=len(distinct)) for k in (False, True)])


def discounted(counts: np.ndarray, discount: float) -> tuple[np.ndarray, np.ndarray]:
    """Each count's share above the discount, and what the discount frees, by class."""
    total = np.maximum(counts.sum(1, keepdims=True), 1)
    kept = np.maximum(counts - discount, 0) / total
    return kept, np.where(counts.sum(1, keepdims=True) > 0, 1 - kept.sum(1, keepdims=True), 1.0)


def fit(t: Texts, toxic: np.ndarray, discount: float) -> Model:
    """The two models of texts, of which ``toxic`` says the class."""
    of_word = np.repeat(toxic, np.diff(t.first))
    pairs, back, counts = count_both(t.pairs, of_word)
    words = np.unique(np.concatenate([t.words, t.before]))
    second, context = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
    second[back], context[back] = np.searchsorted(words, t.words), np.searchsorted(words, t.before)
    follows = np.stack([np.bincount(second[c > 0], minlength=len(words)) for c in counts])
    kept, freed = discounted(follows, discount)
    shared, unseen = discounted(follows.sum(0, keepdims=True), 0.75)
    floor = unseen[0] / (len(words) + 1)
    chances = np.hstack([kept + freed * (shared + floor), freed * floor])
    after = np.stack([np.bincount(context, c, len(words)) for c in counts])
    shares = np.maximum(counts - discount, 0) / np.maximum(after[:, context], 1)
    rest = np.hstack([1 - np.stack([np.bincount(context, s, len(words)) for s in shares]), np.ones((2, 1))])
    # words with next to no evidence are judged alike, so that the model stays small
    known, told = follows.sum(0) > 1, shares.any(0)
    return Model(words[known], chances[:, np.append(known, True)].astype(np.float32), rest[:, np.append(known, True)].astype(np.float32),
                 pairs[told], np.hstack([shares[:, told], np.zeros((2, 1))]).astype(np.float32))


def places(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted key in sorted ``keys``; one past the last where it isn't there."""
    at = np.searchsorted(keys, wanted)
    at[at < len(keys)] = np.where(keys[at[at < len(keys)]] == wanted[at < len(keys)], at[at < len(keys)], len(keys))
    return at


def evidence(m: Model, t: Texts) -> np.ndarray:
    """Of each text, the mean log ratio of both likelihoods, by words alone and by pairs.

    There are four of either: over all words, the worst passage, the worst words and the worst word.
    """
    alone = m.chances[:, places(m.words, t.words)]
    pairs = m.shares[:, places(m.pairs, t.pairs)] + m.rest[:, places(m.words, t.before)] * alone
    return np.hstack([means(np.log(x[1] / x[0]).astype(np.float64), t.first) for x in (alone, pairs)])


def means(ratio: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Means over each text and its worst parts; a text without words has zeros."""
    size = np.diff(first)
    out = np.zeros((len(size), 4))
    some = np.flatnonzero(size)
    if not len(some):
        return out
    total = np.concatenate([[0], np.cumsum(ratio)])
    out[:, 0] = (total[first[1:]] - total[first[:-1]]) / np.maximum(size, 1)
    best, starts = np.full(len(ratio), -np.inf), gram_starts(first, PASSAGE)
    best[starts] = (total[starts + PASSAGE] - total[starts]) / PASSAGE
    out[some, 1] = np.maximum.reduceat(best, first[some])
    out[size < PASSAGE, 1] = (out[:, 0] * size / PASSAGE)[size < PASSAGE]
    worst = ratio[np.lexsort((-ratio, text_of(first, np.arange(len(ratio)))))]
    top = np.concatenate([[0], np.cumsum(worst)])
    out[:, 2] = (top[np.minimum(first[:-1] + WORST, first[1:])] - top[first[:-1]]) / WORST
    out[some, 3] = worst[first[some]]
    return out


def probability(weights: np.ndarray, found: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[0] + found @ weights[1:], -30, 30)))


def regression(found: np.ndarray, toxic: np.ndarray, steps: int = 25) -> np.ndarray:
    """Logistic regression by Newton's method with a light penalty, constant first."""
    x = np.hstack([np.ones((len(found), 1)), found])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = probability(w, found)
        move = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(w)), x.T @ (p - toxic) + 0.05 * w)
        w = w - move * min(1, 10 / (np.abs(move).max() + 1e-9))
    return w


def learn(texts: list[bytes], toxic: np.ndarray, prior: float = 0.0) -> Judge:
    """The judge of labelled texts; each half of them is judged by a model of the other to set discount and weights.

    ``prior`` is added to the log odds, for texts that have other shares than all labelled ones.
    """
    t, half = read_words(texts), np.arange(len(texts)) % 2 == 0
    best = None
    for discount in DISCOUNTS:
        found = np.zeros((len(texts), FEATURES))
        for part in (half, ~half):
            # half the texts have half the counts
            found[part] = evidence(fit(some_texts(t, ~part), toxic[~part], max(discount / 2, DISCOUNTS[0])), some_texts(t, part))
        weights = regression(found, toxic)
        p = probability(weights, found)
        loss = -np.mean(np.log(np.where(toxic, p, 1 - p) + 1e-12))
        if best is None or loss < best[0]:
            best = loss, discount, weights
    _, discount, weights = best
    return Judge(fit(t, toxic, discount), weights + np.eye(len(weights))[0] * prior)


def sample(docs: DataFrame, labels: DataFrame, rows: int, longest: int) -> DataFrame:
    """Up to ``rows`` texts of each label (toxic, text, total: how many there are), chosen by a hash of their id.

    Of a longer text, the first ``longest`` characters are taken.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    order = F.xxhash64("doc_id", F.lit("toxicity sample"))
    totals = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    # at most 2 * rows ids, chosen before any text is read
    drawn = [known.where(F.col("toxic") == k).orderBy(order, "doc_id").limit(rows).withColumn("total", F.lit(n)) for k, n in sorted(totals.items())]
    if not drawn:
        return docs.selectExpr("0 toxic", "0L total", "text").limit(0)
    chosen = F.broadcast(drawn[0].unionAll(drawn[1]) if len(drawn) > 1 else drawn[0])
    found = docs.where("text is not null").join(chosen, "doc_id")
    return found.select("toxic", "total", F.substring("text", 1, longest).alias("text"), order.alias("order")).orderBy("order", "text").drop("order")


def score_toxicity(docs: DataFrame, training: DataFrame, labels: DataFrame, rows: int = 4000, longest: int = 10_000) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1, in place of text; other columns stay.

    The models learn from at most ``rows`` texts of each label, and at most ``longest`` characters of
    each: those of ``training`` (doc_id, text) that ``labels`` (doc_id, toxic: 0 or 1) marks. A
    document with several labels is toxic if one says so. Null and empty texts are judged alike, by
    the share of toxic texts; repeated rows score alike; without toxic or without ordinary labelled
    texts all scores are 0; no rows give no rows. A column toxicity that is there gives way.
    """
    spark = docs.sparkSession
    ship_package(spark)
    drawn = sample(training, labels, rows, longest).collect()
    toxic = np.array([r.toxic == 1 for r in drawn], bool)
    judge = None
    if toxic.any() and not toxic.all():
        total = {r.toxic: r.total for r in drawn}
        prior = np.log(total[1] / total[0] * np.sum(~toxic) / np.sum(toxic))
        judge = learn([r.text.encode() for r in drawn], toxic, float(prior))
    shared = spark.sparkContext.broadcast(judge)
    kept = docs.drop("toxicity")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            scores = [np.zeros(0)]
            for _, texts in chunks(batch["text"]):
                scores.append(probability(fitted.weights, evidence(fitted.model, read_words(texts))) if fitted else np.zeros(len(texts)))
            others = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), pa.array(np.concatenate(scores))], names=[*others, "toxicity"])

    return kept.mapInArrow(run, kept.drop("text").schema.add("toxicity", "double"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; labels of a fifth of them, chosen by id, are never learned from."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held = lambda: F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    found = score_toxicity(docs.select("doc_id", held().alias("held_out"), "text"), docs.select("doc_id", "text"), labels.where(~held()))
    return found.select("doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
