"""Quality rules whose cutoffs come with a guarantee on how many good documents they reject.

Each rule rejects a document when a share, such as symbols per character, reaches a cutoff.
Documents labelled good are a sample of the good documents of their stratum (a language). A
cutoff may be used only if an exact binomial test on that sample shows, at the wanted
confidence, that it rejects less than the permitted part of them. Cutoffs of one rule are tested
from the mildest on, up to the first that fails; confidence and risk are divided by the number
of rules and strata, so that the guarantee holds for all together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from rakecast.llm.texts import chunks, gram_hashes, gram_starts, mix, split_words, sums, text_of, unused_name, word_hashes
from rakecast.session import ship_package
from rakecast.sources.store import write_and_read
from rakecast.sources.tables import read_table

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks"]
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
BINS = 1000
#: Share of each count that a rule looks at, as (rule, count, what it is divided by).
RULES = [("symbols", "n_symbols", "word_chars"), ("marks", "n_marks", "n_words"),
         ("repeated_lines", "n_dup_lines", "n_lines"), ("repeated_words", "n_repeat_words", "n_words")]


def counts_of(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The counts of COUNTS for each text; words in repeated runs of three count once each."""
    w = split_words(texts)
    spans = w.text_at - 1
    inside = np.ones(256, bool)
    inside[[32, 9, 10, 11, 12, 13]] = False
    inside[0x80:0xC0] = False
    symbol, mark = np.zeros(256, bool), np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    mark[ord("!")] = True
    starts = gram_starts(w.first, 3)
    keys = mix(gram_hashes(word_hashes(w), starts, 3) + text_of(w.first, starts).astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    repeated = np.zeros(len(w.starts) + 1, bool)
    for found in (starts[order[1:][same]], starts[order[:-1][same]]):
        for k in range(3):
            repeated[found + k] = True
    lines = [[line for line in t.split(b"\n") if line.strip()] for t in texts]
    return {
        "n_words": np.diff(w.first),
        "word_chars": sums(inside[w.blob], spans),
        "n_symbols": sums(symbol[w.blob], spans),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
        "n_repeat_words": sums(repeated, w.first),
        "n_lines": np.array([len(x) for x in lines], np.int64),
        "n_marks": sums(mark[w.blob], spans),
    }


def with_counts(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a struct column ``name`` of the counts of each whole text (null: no words)."""
    ship_package(docs.sparkSession)
    kind = pa.struct([(c, pa.int64()) for c in COUNTS])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [counts_of(texts) for _, texts in chunks(batch["text"])]
            fields = [pa.array(np.concatenate([x[c] for x in found]) if found else [], pa.int64()) for c in COUNTS]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.StructArray.from_arrays(fields, fields=list(kind))],
                                             names=[*batch.schema.names, name])

    schema = StructType([*docs.schema, StructField(name, StructType.fromDDL(",".join(f"{c} bigint" for c in COUNTS)))])
    return docs.mapInArrow(count, schema)


def base_failed(counts: Column) -> Column:
    """Too short, or mostly made of repeated runs of three words."""
    n = counts["n_words"]
    return (n < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n)


def bin_of(counts: Column, rule: tuple[str, str, str]) -> Column:
    """The share that a rule looks at, as a whole number from 0 to BINS."""
    return F.coalesce(F.least(F.lit(BINS), F.floor(F.try_divide(BINS * counts[rule[1]], counts[rule[2]]))), F.lit(0)).cast("int")


def most_errors(n: int, risk: float, doubt: float) -> int:
    """Most rejections among n good documents that still prove, but for ``doubt``, a rate under ``risk``; -1: none do."""
    total, k = 0.0, -1
    while k < n:
        j = k + 1
        total += math.exp(math.lgamma(n + 1) - math.lgamma(j + 1) - math.lgamma(n - j + 1)
                          + j * math.log(risk) + (n - j) * math.log1p(-risk))
        if total > doubt:
            break
        k = j
    return k


def choose_cutoff(good: np.ndarray, bad: np.ndarray, allowed: int, price: float) -> int | None:
    """The permitted cutoff that rejects the most bad documents less ``price`` times the good ones.

    good, bad: labelled documents by bin. Cutoffs are tried from the highest down, until more
    than ``allowed`` good documents are rejected. None if no permitted cutoff is worth it.
    """
    best, chosen = 0.0, None
    lost = np.cumsum(good[::-1])[::-1]
    caught = np.cumsum(bad[::-1])[::-1]
    for cut in range(BINS, 0, -1):
        if lost[cut] > allowed:
            break
        if (gain := caught[cut] - price * lost[cut]) > best:
            best, chosen = gain, cut
    return chosen


def fit_cutoffs(counted: DataFrame, labels: DataFrame, risk: float = 0.02, doubt: float = 0.05,
                price: float = 10.0) -> dict[str, dict[str, int]]:
    """Cutoff of each rule by stratum, from ``counted`` (doc_id, stratum, counts) and ``labels`` (doc_id, quality).

    risk: most good documents of a stratum that all rules together may reject; doubt: chance that
    any of these guarantees fails. Documents with contradicting labels count as good. What the
    driver receives is at most BINS + 1 rows for each stratum, rule and label.
    """
    marks = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("good"))
    labelled = counted.where(~base_failed(F.col("counts")) & F.col("stratum").isNotNull()).join(marks, "doc_id")
    rules = F.array(*[F.struct(F.lit(r[0]).alias("rule"), bin_of(F.col("counts"), r).alias("bin")) for r in RULES])
    rows = (labelled.select("stratum", "good", F.explode(rules).alias("r"))
            .groupBy("stratum", "r.rule", "r.bin", "good").count().collect())
    tables: dict[str, dict[str, np.ndarray]] = {}
    for r in rows:
        table = tables.setdefault(r.stratum, {name: np.zeros((2, BINS + 1), np.int64) for name, _, _ in RULES})
        table[r.rule][int(r.good > 0), r.bin] += r["count"]
    share = len(RULES) * max(1, len(tables))
    chosen: dict[str, dict[str, int]] = {}
    for stratum, by_rule in sorted(tables.items()):
        for rule, (bad, good) in by_rule.items():
            allowed = most_errors(int(good.sum()), risk / len(RULES), doubt / share)
            cut = choose_cutoff(good, bad, allowed, price) if allowed >= 0 else None
            if cut is not None:
                chosen.setdefault(stratum, {})[rule] = cut
    return chosen


def kept(counts: Column, stratum: Column, cutoffs: dict[str, dict[str, int]]) -> Column:
    """False if the base rules or any cutoff of the document's stratum reject it."""
    rejected = base_failed(counts)
    for value, cuts in cutoffs.items():
        for rule in RULES:
            if rule[0] in cuts:
                rejected = rejected | (stratum.eqNullSafe(F.lit(value)) & (bin_of(counts, rule) >= cuts[rule[0]]))
    return ~rejected


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, the counts and the verdict for each row of ``docs`` (doc_id, text, lang).

    Null and empty texts have no words and fail. Repeated rows are judged alike. Where a language
    is null or has too few labels to prove anything, only the base rules hold.
    """
    spark = docs.sparkSession
    counted = with_counts(docs.select("doc_id", F.col("lang").alias("stratum"), "text"), "counts").drop("text")
    counted = write_and_read(spark, counted, "quality")
    cutoffs = fit_cutoffs(counted, labels)
    c = F.col("counts")
    return counted.select("doc_id", *[c[n].alias(n) for n in COUNTS[:5]], base_failed(c).alias("base_failed"),
                          kept(c, F.col("stratum"), cutoffs).alias("kept"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    name = unused_name(docs, "counts")
    counted = with_counts(docs.select("doc_id", F.col("lang").alias("stratum"), "text"), "counts").drop("text")
    cutoffs = fit_cutoffs(counted, labels)
    return with_counts(docs, name).where(kept(F.col(name), F.col("lang"), cutoffs)).drop(name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
