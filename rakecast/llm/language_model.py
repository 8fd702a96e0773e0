"""Log-likelihood of whole documents under a language model learned from the same corpus.

Every word of the learning documents is counted. The most frequent words, and groups of the other
words by their last letters, are the symbols of a recurrent network; within its group, a word has
the share that its count gives it, with one place for words never seen. The network learns from
every learning document: Spark tasks train copies on parts of the corpus, and the copies are averaged.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rakecast.llm.blocks import (ASK_SCHEMA, answered, asks, buckets_for, joined_answers, rows_of, store_blocks, texts_of)
from rakecast.llm.recurrent import Network, new_network, score, start_from, train
from rakecast.llm.texts import split_words, sums, word_hashes
from rakecast.sources.store import write_and_read
from rakecast.sources.tables import read_table

GROUPS = 64
CLASSES, WIDTH, HIDDEN = 32, 32, 16
FREQUENT = CLASSES * WIDTH - GROUPS
#: Most tokens that one copy of the network learns from between two averages.
PART_TOKENS = 2_000_000
#: The texts of a block are dealt over so many parts, in runs of at most LONGEST tokens.
MIXED, LONGEST = 16, 1 << 16
#: Weights are averaged in so many slices, each by one task.
SLICES = 16
END = np.uint64(0xE11D << 48)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
DEALT_SCHEMA = "round int, part int, block bigint, size bigint, packed binary"
DEALT_TYPE = pa.schema([("round", pa.int32()), ("part", pa.int32()), ("block", pa.int64()), ("size", pa.int64()), ("packed", pa.binary())])
RESULT = ("doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
          "base_score double, score double")


class Model(NamedTuple):
    """frequent: sorted keys; symbols: the symbol of each; shares: log of each group's size; network."""

    frequent: np.ndarray
    symbols: np.ndarray
    shares: np.ndarray
    network: Network


def held_out(ids: list[int | None], parts: int = 7, part: int = 2) -> np.ndarray:
    """Whether the CRC-32 of each id as text leaves the remainder ``part``; never for a null id."""
    return np.array([i is not None and zlib.crc32(str(i).encode()) % parts == part for i in ids], bool)


def tokens_of(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words, with END after each text, and where each text's keys start.

    The low bits of a key are the group of the word, made from its last two bytes, or its only one.
    """
    w = split_words(texts_of(row))
    w = w._replace(blob=LOWER[w.blob])
    last = w.blob[w.ends - 1].astype(np.uint64) * np.uint64(31) + np.where(w.ends - w.starts > 1, w.blob[w.ends - 2], 0).astype(np.uint64)
    keys = (word_hashes(w) & ~np.uint64(GROUPS - 1)) | (last * np.uint64(40503) >> np.uint64(5) & np.uint64(GROUPS - 1))
    edges = w.first + np.arange(len(w.first))
    out = np.full(edges[-1], END, np.uint64)
    inside = np.ones(len(out), bool)
    inside[edges[1:] - 1] = False
    out[inside] = keys
    return out, edges


def group_symbol(keys: np.ndarray) -> np.ndarray:
    return spread(FREQUENT + (keys & np.uint64(GROUPS - 1)).astype(np.int64))


def spread(rank: np.ndarray) -> np.ndarray:
    """Symbols by rank, dealt over the classes in turn."""
    return rank % CLASSES * WIDTH + rank // CLASSES


def symbols_of(keys: np.ndarray, frequent: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbol of each key, and whether it is a frequent word."""
    at = np.minimum(np.searchsorted(frequent, keys), len(frequent) - 1)
    own = frequent[at] == keys
    return np.where(own, symbols[at], group_symbol(keys)), own


def word_summary(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Of a bucket: tokens and distinct seen words of each group, the most frequent keys and their counts."""
    group, seen = (keys & np.uint64(GROUPS - 1)).astype(np.int64), counts > 0
    top = np.argsort(np.where(keys == END, -np.inf, -counts), kind="stable")[:FREQUENT]
    most = np.zeros((2, FREQUENT), np.int64)
    most[:, : len(top)] = keys[top].view(np.int64), counts[top]
    return np.concatenate([np.bincount(group, counts, GROUPS), np.bincount(group[seen], minlength=GROUPS), most.ravel()], dtype=np.int64, casting="unsafe")


def merged_summary(summaries: np.ndarray) -> np.ndarray:
    """The summary, of the same size, of several buckets (rows) together."""
    most = summaries[:, 2 * GROUPS:].reshape(-1, 2, FREQUENT)
    keys, counts = most[:, 0].ravel(), most[:, 1].ravel()
    top = np.lexsort((keys, np.where(keys == END.view(np.int64), -np.inf, -counts)))[:FREQUENT]
    return np.concatenate([summaries[:, : 2 * GROUPS].sum(0), keys[top], counts[top]])


def corpus_summary(told: DataFrame) -> np.ndarray:
    """The summary of all buckets as at most SLICES rows, merged in two steps before the driver gets them."""
    def merge(values: list[bytes]) -> bytes:
        return merged_summary(np.frombuffer(b"".join(values), np.int64).reshape(-1, 2 * (GROUPS + FREQUENT))).tobytes()

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            yield pa.RecordBatch.from_pylist([{"slice": -row["block"] % SLICES, "values": merge([a["values"] for a in row["answers"]])}],
                                             schema=pa.schema([("slice", pa.int32()), ("values", pa.binary())]))

    def second(table: pa.Table) -> pa.Table:
        return table.slice(0, 1).set_column(1, "values", pa.array([merge(table["values"].to_pylist())], pa.binary()))

    parts = told.where(F.col("block") < 0).mapInArrow(first, "slice int, values binary")
    rows = parts.groupBy("slice").applyInArrow(second, "slice int, values binary").collect()
    return np.frombuffer(b"".join(r["values"] for r in rows), np.int64).reshape(-1, 2 * (GROUPS + FREQUENT))


def frequent_words(summaries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most frequent keys of all buckets, sorted, their counts and their symbols; END is always one."""
    most = summaries[:, 2 * GROUPS:].reshape(-1, 2, FREQUENT)
    keys, counts = np.ascontiguousarray(most[:, 0]).view(np.uint64).ravel(), most[:, 1].ravel()
    word = (counts > 0) & (keys != END)
    top = np.lexsort((keys[word], -counts[word]))[: FREQUENT - 1]
    found = np.append(END, keys[word][top])
    order = np.argsort(found)
    return found[order], np.append(counts[keys == END].sum(), counts[word][top])[order], spread(order)


def fit(blocks: DataFrame, net: Network, frequent: np.ndarray, symbols: np.ndarray, is_held: Callable, rounds: int) -> Network:
    """``net`` after learning from every learning document in ``blocks``.

    The documents of all blocks are dealt over 2**rounds - 1 parts. One part is learned first; then
    two copies of the network learn from a part each and are averaged, then four, and so on.
    """
    parts, start = 2**rounds - 1, int(symbols[np.searchsorted(frequent, END)])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            keys, edges = tokens_of(row)
            text = symbols_of(keys, frequent, symbols)[0].astype(np.uint16)
            run = np.repeat(np.arange(len(edges) - 1), np.diff(edges)) + np.arange(len(keys)) // LONGEST
            part = np.random.default_rng(row["block"]).integers(parts, size=MIXED)[run % MIXED]
            part[np.repeat(is_held(row["ids"]), np.diff(edges))] = -1
            for k in np.unique(part[part >= 0]).tolist():
                own = text[part == k]
                yield pa.RecordBatch.from_pylist([{"round": (k + 1).bit_length() - 1, "part": k, "block": row["block"], "size": len(own),
                                                   "packed": pa.compress(own.tobytes(), codec="zstd", asbytes=True)}], schema=DEALT_TYPE)

    dealt = write_and_read(blocks.sparkSession, blocks.mapInArrow(deal, DEALT_SCHEMA), "dealt_texts", partition_by=["round"])
    edges = np.cumsum([w.size for w in net])[:-1]

    def learn(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["block"])
        text = np.concatenate([np.frombuffer(pa.decompress(r["packed"], decompressed_size=2 * r["size"], codec="zstd", asbytes=True), np.uint16) for r in rows])
        weights = np.concatenate([w.ravel() for w in train(net, text.astype(np.int64), start)])
        return pa.table({"slice": pa.array(range(SLICES), pa.int32()), "part": pa.array([rows[0]["part"]] * SLICES, pa.int32()),
                         "size": pa.array([len(text)] * SLICES, pa.int64()),
                         "weights": pa.array([w.tobytes() for w in np.array_split(weights, SLICES)], pa.binary())})

    def average(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["part"])
        mean = np.average([np.frombuffer(r["weights"], np.float32) for r in rows], axis=0, weights=[r["size"] for r in rows])
        return pa.table({"slice": pa.array([rows[0]["slice"]], pa.int32()), "weights": pa.array([mean.astype(np.float32).tobytes()], pa.binary())})

    for k in range(rounds):
        copies = (dealt.where(F.col("round") == k).drop("round").repartition(2**k, "part").groupBy("part")
                  .applyInArrow(learn, "slice int, part int, size bigint, weights binary"))
        means = copies.groupBy("slice").applyInArrow(average, "slice int, weights binary").collect()
        if means:
            flat = np.frombuffer(b"".join(r.weights for r in sorted(means, key=lambda r: r.slice)), np.float32)
            net = Network(*(w.reshape(old.shape) for w, old in zip(np.split(flat, edges), net, strict=True)))
    return net


def score_documents(docs: DataFrame, is_held: Callable = held_out, part_tokens: int = PART_TOKENS) -> DataFrame:
    """Scores of each row of ``docs`` (doc_id, text): log10 probabilities of the whole text and its end.

    Documents for which ``is_held`` (ids to booleans) is true are never learned from. All others
    are counted, and the network is fitted on them in parts of at most about ``part_tokens`` tokens.
    Returns doc_id, held_out, n_tokens, n_known (tokens seen in learning), train_tokens,
    base_score (by counts alone, add-one smoothed) and score. Null and empty texts are a single
    end; repeated rows score alike; no rows give no rows.
    """
    spark = docs.sparkSession
    blocks = store_blocks(docs)
    buckets = buckets_for(blocks, 1 / 25)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            keys, edges = tokens_of(row)
            distinct, back = np.unique(keys, return_inverse=True)
            learned = np.repeat(~is_held(row["ids"]), np.diff(edges))
            counts = np.bincount(back[learned], minlength=len(distinct)).astype(np.uint32)
            yield asks(row["block"], distinct, counts, buckets)

    told = answered(blocks.mapInArrow(count, ASK_SCHEMA), buckets, np.uint32, lambda n: n, word_summary)
    told = write_and_read(spark, told, "word_counts")
    summaries = corpus_summary(told)
    sizes = summaries[:, : 2 * GROUPS].sum(0).reshape(2, GROUPS)
    n_tokens, n_words = int(sizes[0].sum()), int(sizes[1].sum())
    frequent, own, symbols = frequent_words(summaries)
    group = (frequent & np.uint64(GROUPS - 1)).astype(np.int64)
    left = sizes.sum(0) - np.bincount(group, own + (own > 0), GROUPS)
    shares = np.zeros(CLASSES * WIDTH)
    shares[symbols] = own
    shares[group_symbol(np.arange(GROUPS, dtype=np.uint64))] = sizes[0] - np.bincount(group, own, GROUPS)
    network = start_from(new_network(CLASSES, WIDTH, HIDDEN), shares)
    if n_tokens:
        network = fit(blocks, network, frequent, symbols, is_held, (n_tokens // part_tokens + 1).bit_length())
    model = spark.sparkContext.broadcast(Model(frequent, symbols, np.log(left + 1), network))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        start = int(m.symbols[np.searchsorted(m.frequent, END)])
        for row in rows_of(batches):
            keys, edges = tokens_of(row)
            distinct, back = np.unique(keys, return_inverse=True)
            counts = joined_answers(row["answers"], np.int64)
            ids, common = symbols_of(distinct, m.frequent, m.symbols)
            size = np.log(counts + 1.0)
            share = np.where(common, 0, size - m.shares[(distinct & np.uint64(GROUPS - 1)).astype(np.int64)])
            text_sums = lambda x: np.add.reduceat(x[back], edges[:-1], dtype=np.float64)
            whole = score(m.network, ids[back], edges, start) + text_sums(share)
            base = text_sums(size - np.log(n_tokens + n_words + 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["ids"], pa.int64()), pa.array(is_held(row["ids"])), pa.array(np.diff(edges)),
                 pa.array(sums((counts > 0)[back], edges)), pa.array([n_tokens] * len(row["ids"]), pa.int64()),
                 pa.array(base / np.log(10)), pa.array(whole / np.log(10))],
                names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return blocks.join(told, "block", "left").mapInArrow(run, RESULT)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document; a seventh of them, chosen by id, is never learned from."""
    return score_documents(read_table(spark, folder, "documents"))
