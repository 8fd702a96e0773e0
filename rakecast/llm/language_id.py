"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

N-grams of lower-cased characters are hashed into a fixed table; a text's features are the
relative frequencies of its n-grams times their inverse document frequency. The weights are
learned by follow-the-regularised-leader with an elastic-net penalty, which leaves most of them
at zero, and a temperature fitted on held-back rows calibrates the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rakecast.llm.texts import chunks
from rakecast.session import ship_package
from rakecast.sources.tables import read_table

BITS = 16
ORDERS = (1, 2, 3)
UNKNOWN = "und"
#: Longer texts are read in pieces of LONG characters; CELLS weights are added up at a time.
LONG, CELLS = 250_000, 1 << 22
FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


class Model(NamedTuple):
    """languages: the labels; table: weight of each hashed n-gram by language, IDF included."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float


def letter_table() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def characters(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the lower-cased texts, one line feed after each, and where each text starts."""
    lowered = [t.decode("utf-8", "replace").lower() for t in texts]
    at = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in lowered], out=at[1:])
    return np.frombuffer(("\n".join(lowered) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32), at


def grams(points: np.ndarray, place: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """Hashed n-gram that ends at each character, one array for each order; ``place`` is the character's in its own text."""
    total = np.zeros(len(points), np.uint32)
    for k, n in enumerate(ORDERS):
        reached = points[: len(points) - k] * FACTORS[k]
        total[k:] += reached if place is None else reached * (place[k:] >= k)
        mixed = (total ^ (total >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * n)
        yield mixed >> np.uint32(32 - BITS)


def train(texts: list[bytes], labels: list[str], totals: dict[str, int] | None = None, passes: int = 3, rate: float = 0.5, l1: float = 2e-3,
          l2: float = 1e-3, seed: int = 1) -> Model:
    """Fit the model on labelled texts; every fifth row of a language only sets the temperature.

    ``totals`` has the number of texts of each language where ``texts`` has other shares; the bias follows it.
    """
    languages = sorted(set(labels))
    target = np.array([languages.index(x) for x in labels])
    rows = []
    for text in texts:
        points, _ = characters([text])
        ids, counts = np.unique(np.concatenate(list(grams(points))), return_counts=True)
        rows.append((ids.astype(np.uint16), (counts / (len(ORDERS) * len(points))).astype(np.float32)))
    found = np.bincount(np.concatenate([ids for ids, _ in rows]), minlength=1 << BITS)
    idf = np.log((1 + len(rows)) / (1 + found)) + 1
    size = len(languages)
    held = np.zeros(len(rows), bool)
    for k in range(size):
        held[np.flatnonzero(target == k)[4::5]] = True
    z, n = np.zeros((1 << BITS, size)), np.zeros((1 << BITS, size))
    bias = np.log((np.bincount(target[~held], minlength=size) + 1) / (np.sum(~held) + size))
    rng = np.random.default_rng(seed)

    def weights(ids: np.ndarray | slice) -> np.ndarray:
        over = np.sign(z[ids]) * np.maximum(np.abs(z[ids]) - l1, 0)
        return -over / ((1e-3 + np.sqrt(n[ids])) / rate + l2)

    def chances(logits: np.ndarray) -> np.ndarray:
        e = np.exp(logits - logits.max(-1, keepdims=True))
        return e / e.sum(-1, keepdims=True)

    for _ in range(passes):
        for i in rng.permutation(np.flatnonzero(~held)):
            ids, share = rows[i]
            x, w = share * idf[ids], weights(ids)
            slope = chances(x @ w + bias)
            slope[target[i]] -= 1
            g = x[:, None] * slope
            z[ids] += g - (np.sqrt(n[ids] + g * g) - np.sqrt(n[ids])) / rate * w
            n[ids] += g * g
    table = idf[:, None] * weights(slice(None))
    temperature = 1.0
    if held.any():
        logits = np.array([rows[i][1] @ table[rows[i][0]] + bias for i in np.flatnonzero(held)])
        loss = {t: -np.log(chances(logits / t)[np.arange(len(logits)), target[held]] + 1e-12).mean() for t in np.geomspace(0.05, 20, 60)}
        temperature = float(min(loss, key=loss.get))
    if totals:
        true, drawn = np.array([totals[x] for x in languages]), np.bincount(target, minlength=size)
        bias = bias + temperature * np.log(true / true.sum() * drawn.sum() / drawn)
    return Model(languages, table.astype(np.float32), bias, temperature)


def weight_sums(model: Model, points: np.ndarray, place: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sums of the weights of all n-grams that end from edges[i] to edges[i + 1], by language, in slices of CELLS numbers."""
    found, out = list(grams(points, place)), np.zeros((len(edges) - 1, len(model.languages)))
    step = max(1, CELLS // len(model.languages))
    for a in range(int(edges[0]), len(points), step):
        weights = sum(model.table[ids[a: a + step]] for ids in found)
        inner = edges[(edges > a) & (edges < a + len(weights))]
        first = np.searchsorted(edges, a, side="right") - 1
        out[first: first + len(inner) + 1] += np.add.reduceat(weights, np.append(0, inner - a), axis=0, dtype=np.float64)
    return out


def long_text(model: Model, text: bytes, letters: np.ndarray) -> tuple[np.ndarray, int, bool]:
    """Weight sums, length and whether there is a letter, read in pieces of LONG characters."""
    lowered, back = text.decode("utf-8", "replace").lower() + "\n", len(ORDERS) - 1
    total, spoken = np.zeros(len(model.languages)), False
    for at in range(0, len(lowered), LONG):
        known = min(at, back)
        points = np.frombuffer(lowered[at - known: at + LONG].encode("utf-32-le", "surrogatepass"), np.uint32)
        total += weight_sums(model, points, np.arange(len(points)) + at - known, np.array([known, len(points)]))[0]
        spoken = spoken or bool(letters[points].any())
    return total, len(lowered), spoken


def predict(model: Model, texts: list[bytes], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the likeliest language of each whole text (-1: it has no letter) and its probability (then 0)."""
    longer = [i for i, t in enumerate(texts) if len(t) > 4 * LONG]
    points, at = characters([t if len(t) <= 4 * LONG else b"" for t in texts])
    size = np.diff(at)
    spoken = np.add.reduceat(letters[points], at[:-1], dtype=np.int64) > 0
    total = weight_sums(model, points, np.arange(len(points)) - np.repeat(at[:-1], size), at)
    for i in longer:
        total[i], size[i], spoken[i] = long_text(model, texts[i], letters)
    score = total / (len(ORDERS) * size)[:, None] + model.bias
    score = np.exp((score - score.max(1, keepdims=True)) / model.temperature)
    best = score.argmax(1)
    return np.where(spoken, best, -1), np.where(spoken, score.max(1) / score.sum(1), 0.0)


def sample(docs: DataFrame, rows: int, longest: int) -> DataFrame:
    """Up to ``rows`` labelled texts of each language, chosen by a hash of their id, and the language's number of texts (total).

    Of a longer text, the first ``longest`` characters are taken.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    totals = usable.groupBy("lang").agg(F.count("*").alias("total"))
    order = F.xxhash64("doc_id", F.lit("language sample"))
    # twice the rows needed, so that chance leaves no language short and few rows are sorted
    drawn = usable.join(F.broadcast(totals), "lang").where(F.pmod(order, F.lit(1 << 40)) < F.lit(2.0 * rows * (1 << 40)) / F.col("total"))
    drawn = drawn.select("lang", "total", order.alias("order"), F.substring("text", 1, longest).alias("text"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("order", "text"))
    return drawn.withColumn("rank", rank).where(F.col("rank") <= rows).orderBy("order", "text", "lang").select("text", "lang", "total")


def identify(docs: DataFrame, training: DataFrame, rows: int = 1000, longest: int = 8000) -> DataFrame:
    """doc_id, lang_pred and score for each row of ``docs`` (doc_id, text).

    The model learns from at most ``rows`` labelled texts of each language in ``training`` (doc_id,
    text, lang), and from at most ``longest`` characters of each. Texts that are null or have no letter, and all texts if nothing
    is labelled, get ``und`` with score 0. Other columns of ``docs`` are kept, but for lang_pred and score.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.drop("lang_pred", "score")
    learned = sample(training, rows, longest).collect()
    model = train([r.text.encode() for r in learned], [r.lang for r in learned], {r.lang: r.total for r in learned}) if learned else None
    shared = spark.sparkContext.broadcast(model)
    schema = docs.drop("text").schema.add("lang_pred", "string").add("score", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, fitted = letter_table(), shared.value
        for batch in batches:
            names, scores = [], []
            for _, texts in chunks(batch["text"]):
                if fitted is None:
                    best, score = np.full(len(texts), -1), np.zeros(len(texts))
                else:
                    best, score = predict(fitted, texts, letters)
                names += [UNKNOWN if k < 0 else fitted.languages[k] for k in best]
                scores.append(score)
            others = [batch[c] for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*others, pa.array(names, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                                             names=schema.names)

    return docs.mapInArrow(run, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of them, chosen by id, is never learned from."""
    docs = read_table(spark, folder, "documents")
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify(docs.select("doc_id", held.alias("held_out"), "text"), docs.where(~held).select("doc_id", "text", "lang"))
    return found.select("doc_id", "held_out", "lang_pred", "score")
