"""Blocks of whole texts, and questions that all blocks ask about 64-bit keys.

A corpus is stored once as rows of a few megabytes of compressed text. A pass over the blocks may
ask, for a sorted list of distinct keys, what is known of each key in the whole corpus. Keys travel
as packed arrays to the bucket that owns them and the answers travel back as one small array for
each list, so a key that stands in every document costs one entry for each block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rakecast.session import ship_package
from rakecast.sources.store import write_and_read

BLOCK_BYTES = 4 << 20
BUCKET_KEYS = 2_000_000
#: The summaries of so many buckets stand in one row.
SUMMARIES = 256
BLOCK_SCHEMA = "block bigint, ids array<bigint>, sizes array<bigint>, size bigint, packed binary"
ASK_SCHEMA = "block bigint, bucket int, keys binary, notes binary"


def store_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The texts of ``docs`` (doc_id, text) as a stored table of blocks; null texts become empty.

    Every row of ``docs`` keeps its place, so repeated and null ids are fine. A text longer than
    ``block_bytes`` has a block of its own.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number, ids, texts, held = TaskContext.get().partitionId() << 32, [], [], 0

        def block() -> pa.RecordBatch:
            packed = pa.compress(b"".join(texts), codec="zstd", asbytes=True)
            row = {"block": number, "ids": ids, "sizes": [len(t) for t in texts], "size": held, "packed": packed}
            return pa.RecordBatch.from_pylist([row], schema=BLOCK_TYPE)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()), strict=True):
                text = text.as_py() or b""
                if texts and held + len(text) > block_bytes:
                    yield block()
                    number, ids, texts, held = number + 1, [], [], 0
                ids.append(doc_id)
                texts.append(text)
                held += len(text)
        if texts:
            yield block()

    packed = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, BLOCK_SCHEMA)
    return write_and_read(docs.sparkSession, packed, "blocks")


BLOCK_TYPE = pa.schema([("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
                        ("size", pa.int64()), ("packed", pa.binary())])


def texts_of(row: dict) -> list[bytes]:
    """The texts of a block row as UTF-8."""
    blob = pa.decompress(row["packed"], decompressed_size=row["size"], codec="zstd", asbytes=True) if row["size"] else b""
    ends = np.cumsum(row["sizes"])
    return [blob[b - n: b] for b, n in zip(ends.tolist(), row["sizes"], strict=True)]


def buckets_for(blocks: DataFrame, keys_per_byte: float) -> int:
    """How many buckets keep each near BUCKET_KEYS keys, from the bytes of text in all blocks."""
    total = blocks.agg(F.sum("size")).first()[0] or 0
    return max(blocks.sparkSession.sparkContext.defaultParallelism, int(total * keys_per_byte / BUCKET_KEYS) + 1)


def asks(block: int, keys: np.ndarray, notes: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Questions of one block: sorted distinct keys with a note (uint8 or uint32) for each, by the bucket that owns them."""
    width = np.uint64(min((1 << 64) // buckets + 1, (1 << 64) - 1))
    owner = np.minimum(keys // width, np.uint64(buckets - 1)).astype(np.int64)
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    full, ends = owner[starts], np.append(starts, len(keys))[1:]
    part = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array([block] * len(full), pa.int64()), pa.array(full, pa.int32()), part(keys), part(notes)],
        names=["block", "bucket", "keys", "notes"])


def answered(questions: DataFrame, buckets: int, note: type, answer: Callable[[np.ndarray], np.ndarray],
             summary: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """(block, answers): what ``answer`` returns for each key of a block, as an array of (bucket, values).

    ``answer`` gets the sums of the notes of equal keys. ``summary`` gets each bucket's distinct
    keys and their sums; what it returns stands in rows with negative blocks, SUMMARIES buckets in each.
    """

    def run(table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
        notes = np.concatenate([np.frombuffer(k, note) for k in table["notes"].to_pylist()])
        keys, back = np.unique(np.concatenate(lists), return_inverse=True)
        total = np.bincount(back, notes).astype(np.int64)
        found = answer(total)[back]
        edges = np.cumsum([0, *map(len, lists)])
        values = [found[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
        asked, bucket = table["block"].to_pylist(), table["bucket"].to_pylist()
        if summary:
            asked, bucket, values = [*asked, -1 - bucket[0] // SUMMARIES], [*bucket, bucket[0]], [*values, summary(keys, total).tobytes()]
        return pa.table({"block": pa.array(asked, pa.int64()), "bucket": pa.array(bucket, pa.int32()), "values": pa.array(values, pa.binary())})

    replies = (questions.repartition(buckets, "bucket").groupBy("bucket")
               .applyInArrow(run, "block bigint, bucket int, values binary"))
    return replies.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "values"))).alias("answers"))


def joined_answers(answers: list | None, kind: type) -> np.ndarray:
    """The answers to all keys that a block asked, in the order of its keys."""
    return np.frombuffer(b"".join(a["values"] for a in answers or []), kind)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]
