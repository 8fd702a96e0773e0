"""Near duplicates: a set-similarity join by chosen paths.

A document is the set of its runs of five words (shingles). In each run, sets are split on the
shingle that a random order puts first; buckets that stay large are split again on that of another
order, and so on. Two sets of similarity s take the same turn with chance s. Small buckets are
compared by brute force, and runs are repeated until a pair at the threshold is met with the
wanted chance, even on the longest path. What is left large after the last split is a large group
of alike sets: it is cut into tiles that compare two parts of it at a time.

Documents with equal sets are joined as one first, and buckets with the same members are compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rakecast.llm.texts import chunks, gram_hashes, gram_starts, mix, split_words, sums, text_of, unused_name, word_hashes
from rakecast.session import ship_package
from rakecast.sources.store import write_and_read
from rakecast.sources.tables import read_table

SHINGLE = 5
THRESHOLD = 0.8
RECALL = 0.999
SPLITS = 3
BUCKET = 400
COLUMNS = 4096


def runs_for(threshold: float, recall: float, splits: int) -> int:
    """Runs after which a pair at the threshold has shared a longest path with chance ``recall``."""
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - min(threshold, 0.999) ** splits)))


def shingle_sets(texts: list[bytes], n: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, and where each text's begin; a shorter text is one shingle."""
    w = split_words(texts)
    hashes = word_hashes(w)
    starts = gram_starts(w.first, n)
    size = np.diff(w.first)
    short = np.flatnonzero((size > 0) & (size < n))
    found, owner = gram_hashes(hashes, starts, n), text_of(w.first, starts)
    if len(short):
        whole = np.array([mix(np.array([hash(tuple(hashes[w.first[k]: w.first[k + 1]].tolist())) & (2**64 - 1)], np.uint64))[0] for k in short])
        found, owner = np.append(found, whole), np.append(owner, short)
    _, at = np.unique(mix(found) + mix(owner.astype(np.uint64)), return_index=True)
    at = at[np.argsort(owner[at], kind="stable")]
    return found[at], np.searchsorted(owner[at], np.arange(len(texts) + 1))


def signatures(docs: DataFrame, orders: int) -> DataFrame:
    """doc_id, text_key, set_key (null: no words) and the first shingle by each of ``orders`` random orders."""
    factors = np.random.default_rng(11).integers(1, 2**63, orders, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunks(batch["text"]):
                found, edges = shingle_sets(texts)
                full = np.flatnonzero(np.diff(edges))
                keys, firsts = np.zeros(len(texts), np.int64), np.zeros((len(texts), orders), np.int64)
                if len(full):
                    keys[full] = np.add.reduceat(mix(found + np.uint64(5)), edges[full]).view(np.int64)
                    for k, factor in enumerate(factors):
                        firsts[full, k] = np.minimum.reduceat(found * factor, edges[full]).view(np.int64)
                part = batch.slice(at, len(texts))
                flat = pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * orders, firsts.ravel())
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["text_key"], pa.array(keys, mask=np.diff(edges) == 0), flat],
                                                 names=["doc_id", "text_key", "set_key", "firsts"])

    return docs.mapInArrow(run, "doc_id bigint, text_key bigint, set_key bigint, firsts array<bigint>")


def buckets_of(sets: DataFrame, runs: int, splits: int, largest: int) -> DataFrame:
    """(set_key, bucket, parts): each bucket of two sets or more, and into how many parts to cut it."""
    tokens = lambda r: F.slice("firsts", r * splits + 1, splits)
    rows = sets.select("set_key", F.explode(F.array(*[F.struct(F.lit(r).alias("run"), tokens(r).alias("path")) for r in range(runs)])).alias("p"))
    rows = rows.select("set_key", *[F.xxhash64("p.run", F.slice("p.path", 1, k + 1)).alias(f"path{k}") for k in range(splits)])
    done = []
    for k in range(splits):
        sizes = rows.groupBy(f"path{k}").count().where("count > 1")
        rows = rows.join(sizes, f"path{k}")
        last = k == splits - 1
        done.append(rows.where(F.lit(last) | (F.col("count") <= largest))
                    .select("set_key", F.col(f"path{k}").alias("bucket"), F.ceil(F.col("count") / largest).cast("int").alias("parts")))
        rows = rows.where(F.col("count") > largest).drop("count")
    found = done[0]
    for more in done[1:]:
        found = found.union(more)
    found = write_and_read(sets.sparkSession, found, "set_buckets")
    members = found.groupBy("bucket").agg(F.sum(F.xxhash64("set_key").cast("decimal(38,0)")).alias("members"), F.count("*").alias("n"))
    kept = members.groupBy("members", "n").agg(F.min("bucket").alias("bucket")).select("bucket")
    return found.join(kept, "bucket")


def overlaps(sets: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """How many elements each of ``sets`` shares with each of ``others``."""
    both = [*sets, *others]
    _, ids, times = np.unique(np.concatenate(both), return_inverse=True, return_counts=True)
    ids = (np.cumsum(times > 1) - 1)[ids] * (times > 1)[ids] - (times == 1)[ids]
    owner = np.repeat(np.arange(len(both)), [len(s) for s in both])[ids >= 0]
    ids = ids[ids >= 0]
    order = np.argsort(ids, kind="stable")
    owner, ids = owner[order], ids[order]
    out = np.zeros((len(sets), len(others)), np.float32)
    for at in range(0, int(ids[-1]) + 1 if len(ids) else 0, COLUMNS):
        a, b = np.searchsorted(ids, [at, at + COLUMNS])
        table = np.zeros((len(both), COLUMNS), np.float32)
        table[owner[a:b], ids[a:b] - at] = 1
        out += table[: len(sets)] @ table[len(sets):].T
    return out


def compare(table: pa.Table, threshold: float) -> pa.Table:
    """Links within one tile of a bucket: for each set, how many documents it links to, and an alike set's key."""
    keys, at = np.unique(table["set_key"].to_numpy(), return_index=True)
    rows = table.take(pa.array(at))
    part, copies = rows["part"].to_numpy(), rows["copies"].to_numpy()
    first, second = table["tile"][0].as_py()["a"], table["tile"][0].as_py()["b"]
    left, right = np.flatnonzero(part == first), np.flatnonzero(part == second)
    sets = [np.frombuffer(x, np.uint32) for x in rows["shingles"].to_pylist()]
    bucket = table["bucket"][0].as_py()
    earlier = [np.array([x for x in places if x < bucket], np.int64) for places in rows["buckets"].to_pylist()]
    links, root = np.zeros(len(keys), np.int64), np.arange(len(keys))
    if len(left) and len(right):
        pick = lambda lists, which: [lists[k] for k in which]
        shared = overlaps(pick(sets, left), pick(sets, right))
        size = np.array([len(s) for s in sets], np.float64)
        alike = shared >= threshold * (size[left][:, None] + size[right] - shared) - 1e-3
        alike &= left[:, None] < right if first == second else left[:, None] != right
        # a pair that meets in several buckets counts in the first
        counted = alike & (overlaps(pick(earlier, left), pick(earlier, right)) == 0)
        links[left] += counted @ copies[right]
        links[right] += counted.T @ copies[left]
        before = None
        while not np.array_equal(before, root):
            before = root.copy()
            root[left] = np.minimum(root[left], np.where(alike, root[right], len(keys)).min(1))
            root[right] = np.minimum(root[right], np.where(alike, root[left][:, None], len(keys)).min(0))
    return pa.table({"set_key": keys, "links": links, "root": keys[root]})


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, root): the least node that each node of ``edges`` (node, root) is connected to.

    Stars are merged round by round; each round is stored, and none needs the rows of a node together.
    """
    before = None
    edges = write_and_read(spark, edges.where("node <> root").distinct(), "components")
    while True:
        both = edges.union(edges.select(F.col("root"), F.col("node")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        large = large.where("node <> root").distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node")
        small = small.select("root", "least").union(small.select("node", "least")).toDF("node", "root")
        edges = write_and_read(spark, small.where("node <> root").distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL, splits: int = SPLITS,
                    largest: int = BUCKET) -> DataFrame:
    """doc_id, text_key, class_id and n_links for each row of ``docs`` (doc_id, text).

    Documents are linked when their shingle sets have a Jaccard similarity of ``threshold`` or
    more; a class is what links connect, named by its least doc_id (null if it has none), and
    n_links is to how many other documents a document is linked. text_key is a hash of the text.
    Texts without words, null ones included, are classes of their own; repeated rows are linked.
    Within compared sets, shingles are 32-bit hashes.
    """
    spark = docs.sparkSession
    ship_package(spark)
    runs = runs_for(threshold, recall, splits)
    texts = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_key"), "text")
    signed = write_and_read(spark, signatures(texts, runs * splits), "signatures")
    sets = signed.where("set_key is not null").groupBy("set_key").agg(
        F.min(F.struct("doc_id", "text_key")).alias("one"), F.count("*").alias("copies"), F.min("firsts").alias("firsts"))
    sets = write_and_read(spark, sets, "shingle_sets")
    placed = buckets_of(sets, runs, splits, largest).groupBy("set_key").agg(F.collect_set(F.struct("bucket", "parts")).alias("places"))
    wanted = placed.join(sets.drop("firsts"), "set_key")
    found = texts.join(wanted, texts["doc_id"].eqNullSafe(wanted["one.doc_id"]) & (texts["text_key"] == wanted["one.text_key"]))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, group in chunks(batch["text"]):
                found, edges = shingle_sets(group)
                short = (found >> np.uint64(32)).astype(np.uint32)
                rest = batch.slice(at, len(group))
                packed = pa.array([np.unique(short[a:b]).tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([rest["set_key"], rest["copies"], rest["places"], packed],
                                                 names=["set_key", "copies", "places", "shingles"])

    packed = found.select("text", "set_key", "copies", "places").mapInArrow(
        hashed, "set_key bigint, copies bigint, places array<struct<bucket:bigint,parts:int>>, shingles binary")
    own = F.pmod(F.xxhash64("set_key"), F.col("place.parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("place.parts") - 1))
    rows = packed.select("*", F.explode("places").alias("place")).select(
        "set_key", "copies", "shingles", F.col("places.bucket").alias("buckets"), F.col("place.bucket").alias("bucket"), own.alias("part"), other.alias("q"))
    tiles = rows.withColumn("tile", F.struct(F.least("part", "q").alias("a"), F.greatest("part", "q").alias("b"))).drop("q")
    links = tiles.groupBy("bucket", "tile").applyInArrow(lambda t: compare(t, threshold), "set_key bigint, links bigint, root bigint")
    links = write_and_read(spark, links, "links")
    roots = components(spark, links.select(F.col("set_key").alias("node"), "root")).withColumnRenamed("node", "set_key")
    linked = sets.select("set_key", "copies", "one").join(links.groupBy("set_key").agg(F.sum("links").alias("links")), "set_key", "left").join(roots, "set_key", "left")
    linked = linked.withColumn("root", F.coalesce("root", "set_key"))
    names = linked.groupBy("root").agg(F.min("one.doc_id").alias("class_id"))
    known = linked.join(names, "root").select("set_key", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return signed.select("doc_id", "text_key", "set_key").join(known, "set_key", "left").select(
        "doc_id", "text_key", F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each class of near duplicates, that with the least doc_id, with all its columns."""
    key = unused_name(docs, "text_key")
    classes = near_duplicates(docs.select("doc_id", "text"))
    alone = F.when(F.col("class_id").isNull(), F.col("text_key"))
    kept = classes.groupBy("class_id", alone.alias("alone")).agg(F.min(F.struct("doc_id", "text_key")).alias("one")).select("one.*").toDF("_id", "_key")
    named = docs.withColumn(key, F.xxhash64("text"))
    same = named["doc_id"].cast("bigint").eqNullSafe(kept["_id"]) & (named[key] == kept["_key"])
    return named.join(kept, same, "left_semi").dropDuplicates(["doc_id", key]).drop(key)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document, and its number of links."""
    return near_duplicates(read_table(spark, folder, "documents")).drop("text_key")
