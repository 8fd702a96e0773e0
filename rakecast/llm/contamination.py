"""Benchmark passages in documents, by a positional inverted index in SQL functions only.

The index holds, for each word that is among the rarest of some benchmark window, every place where
a document has it, with the words around. A window is looked up by one word more than a near match
may lack, so that each match has at least one of them. A word's place, less its offset in the
window, is where the window would start; the words there decide whether it is an exact phrase or
merely has most of its words nearby, and places found by several words count once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rakecast.llm.texts import unused_name
from rakecast.sources.store import write_and_read
from rakecast.sources.tables import read_table

WINDOW = 10
BROADCAST_BYTES = 8 << 20
NEAR = 0.8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything but digits, a to z and characters beyond ASCII.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Lower-cased words of a text; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN), "")


def benchmark_windows(benchmark: DataFrame, n: int) -> DataFrame:
    """(item_id, window): all runs of ``n`` words of each item, or all its words if it has fewer."""
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - n + 1, F.lit(1)))
    return items.select("item_id", "words", F.explode(starts).alias("at")).select("item_id", F.slice("words", F.col("at"), n).alias("window")).distinct()


def keyed(docs: DataFrame) -> DataFrame:
    """doc_id, a 128-bit key of the text, and its words."""
    return docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("key1"), F.xxhash64(F.lit(1), F.col("text")).alias("key2"),
                       words(F.col("text")).alias("words"))


def with_terms(tokens: DataFrame, terms: DataFrame) -> DataFrame:
    """The rows of ``tokens`` whose ``term`` is in the stored table ``terms``.

    The terms are sent to the documents, in parts of at most about ``BROADCAST_BYTES``, so that the
    words of the documents are never shuffled, however large the benchmark is.
    """
    parts = (terms.agg(F.sum(F.octet_length("term") + 40)).first()[0] or 0) // BROADCAST_BYTES + 1
    part = F.pmod(F.xxhash64("term"), F.lit(parts))
    return reduce(DataFrame.unionByName, [tokens.join(F.broadcast(terms.where(part == k)), "term") for k in range(parts)])


def postings_of(docs: DataFrame, terms: DataFrame, n: int) -> DataFrame:
    """Every place (at) of every term in the documents, with the n - 1 words before and after it.

    ``begin`` is the position of the first word in ``around``. Only places of terms take words along.
    """
    begin = F.greatest(F.col("at") - n + 1, F.lit(0))
    around = F.slice("words", begin + 1, 2 * n - 1)
    tokens = keyed(docs).select("key1", "key2", "words", F.posexplode("words").alias("at", "term"))
    return with_terms(tokens, terms).select("term", "key1", "key2", "at", around.alias("around"), begin.alias("begin"))


def matches(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW, near: float = NEAR) -> DataFrame:
    """Where documents have windows of benchmark items.

    Returns key1 and key2 (a key of the text), item_id, start and size (in words) and kind:
    ``exact`` for the phrase itself, ``near`` where at least the part ``near`` of its distinct words
    stands in the same place in any order. Equal texts are found once.
    """
    spark = docs.sparkSession
    windows = write_and_read(spark, benchmark_windows(benchmark, n), "benchmark_windows")
    terms = write_and_read(spark, windows.select(F.explode("window").alias("term")).distinct(), "benchmark_terms")
    tokens = keyed(docs).select(F.explode("words").alias("term"))
    counts = write_and_read(spark, with_terms(tokens, terms).groupBy("term").count(), "term_counts")
    placed = windows.select("item_id", "window", F.posexplode("window").alias("offset", "term")).join(counts, "term", "left")
    by_rarity = Window.partitionBy("item_id", "window").orderBy(F.coalesce("count", F.lit(0)), "term")
    distinct = F.size(F.array_distinct("window"))
    complete = placed.withColumn("rank", F.dense_rank().over(by_rarity)).where(F.col("rank") <= distinct - F.ceil(near * distinct) + 1).where("count > 0")
    lookups = write_and_read(spark, complete.select("term", "offset", "item_id", "window"), "lookups")
    postings = write_and_read(spark, postings_of(docs, write_and_read(spark, lookups.select("term").distinct(), "lookup_terms"), n), "postings")
    found = postings.join(lookups, "term").withColumn("start", F.col("at") - F.col("offset")).where(F.col("start") >= 0)
    there = F.slice("around", F.greatest(F.col("start") - F.col("begin") + 1, F.lit(1)), F.size("window"))
    shared = F.size(F.array_intersect(there, "window")) >= near * F.size(F.array_distinct("window"))
    kind = F.when(there == F.col("window"), "exact").when(shared, "near")
    return found.select("key1", "key2", "item_id", "start", F.size("window").alias("size"), kind.alias("kind")).where("kind is not null").distinct()


def contamination(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW) -> DataFrame:
    """For each row of ``docs`` (doc_id, text), what it shares with ``benchmark`` (item_id, text).

    Returns doc_id, key1, key2, n_words, n_hit (words inside exact matches), items (the item_ids
    as sorted strings) and n_near (places of items found only loosely). Null and empty texts have
    no words and no matches; repeated rows are judged alike; an empty benchmark hits nothing.
    """
    found = write_and_read(docs.sparkSession, matches(docs, benchmark, n), "matches")
    exact = found.where("kind = 'exact'")
    hits = exact.select("key1", "key2", "start", "size").distinct().select("key1", "key2", F.explode(F.sequence("start", F.expr("start + size - 1"))).alias("at"))
    hits = hits.distinct().groupBy("key1", "key2").agg(F.count("*").alias("n_hit"))
    items = exact.select("key1", "key2", F.col("item_id").cast("string").alias("item")).distinct().groupBy("key1", "key2").agg(F.sort_array(F.collect_list("item")).alias("items"))
    near = found.where("kind = 'near'").groupBy("key1", "key2").agg(F.count_distinct("start", "item_id").alias("n_near"))
    shares = hits.join(items, ["key1", "key2"]).join(near, ["key1", "key2"], "full")
    sized = keyed(docs).select("doc_id", "key1", "key2", F.size("words").cast("bigint").alias("n_words"))
    none = F.lit(0).cast("bigint")
    return sized.join(shares, ["key1", "key2"], "left").select(
        "doc_id", "key1", "key2", "n_words", F.coalesce("n_hit", none).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.coalesce("n_near", none).alias("n_near"))


def clean_documents(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that hold no window of the benchmark, with all their columns.

    As near matches don't count here, only the rarest word of each window is looked up. Null and
    empty texts stay; repeated rows stay or go together; an empty benchmark removes nothing.
    """
    name, other = unused_name(docs, "key1"), unused_name(docs, "key2")
    hit = matches(docs.select("doc_id", "text"), benchmark, n, near=1).where("kind = 'exact'").select("key1", "key2").distinct().toDF("_key1", "_key2")
    hit = write_and_read(docs.sparkSession, hit, "hit_texts")  # of known size, so that few hits leave the documents unshuffled
    named = docs.withColumns({name: F.xxhash64("text"), other: F.xxhash64(F.lit(1), F.col("text"))})
    return named.join(hit, (named[name] == hit["_key1"]) & (named[other] == hit["_key2"]), "left_anti").drop(name, other)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "n_near")
