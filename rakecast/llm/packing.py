"""Packing documents into training sequences of several permitted lengths.

Lengths are in bytes, the tokens of a byte-level model, with one end mark for each document.
Each sequence starts with the longest piece that is left. For every permitted capacity that holds
it, the free space is filled with the longest piece that still fits, again and again; the
sequence is opened at the capacity whose content costs least, and then cut down to the smallest
capacity that holds what it got. Documents over the largest capacity are cut into pieces, and
nothing is left out.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rakecast.session import ship_package
from rakecast.sources.tables import read_table

CAPACITIES = (2048, 4096, 8192, 16384)
OVERHEAD = 64
GROUP_ROWS = 20_000
SCHEMA = ("sequence_id bigint, capacity int, used int, doc_ids array<bigint>, "
          "pieces array<struct<doc_id:bigint,start:bigint,end:bigint>>")

LONG = pa.int64()
RESULT_TYPE = pa.schema([("sequence_id", LONG), ("capacity", pa.int32()), ("used", pa.int32()), ("doc_ids", pa.list_(LONG)),
                         ("pieces", pa.list_(pa.struct([("doc_id", LONG), ("start", LONG), ("end", LONG)])))])


def fill(lengths: list[int], left: dict[int, list], room: int) -> list[int]:
    """Lengths that fill ``room``: the longest piece, then always the longest that still fits."""
    taken: Counter[int] = Counter()
    out = []
    at = len(lengths)
    while at := bisect_right(lengths, room, 0, at):
        n = lengths[at - 1]
        use = min(room // n, len(left[n]) - taken[n])
        out += [n] * use
        taken[n] += use
        room -= n * use
        at -= 1
    return out


def pack(pieces: Sequence[tuple[int, object]], capacities: Sequence[int] = CAPACITIES,
         overhead: int = OVERHEAD) -> Iterator[tuple[int, list]]:
    """Sequences as (capacity, pieces) from (length, what) pairs; lengths from 1 to the largest capacity.

    A sequence costs its capacity plus ``overhead``; the best opening has the least cost for each unit it holds.
    """
    sizes = sorted(capacities)
    left: dict[int, list] = {}
    for n, what in pieces:
        left.setdefault(n, []).append(what)
    lengths = sorted(left)
    while lengths:
        best = None
        for size in sizes[bisect_left(sizes, lengths[-1]):]:
            chosen = fill(lengths, left, size)
            used = sum(chosen)
            final = sizes[bisect_left(sizes, used)]
            cost = (final + overhead) / used
            if best is None or cost < best[0]:
                best = cost, final, chosen
        _, final, chosen = best
        yield final, [(n, left[n].pop()) for n in chosen]
        for n in set(chosen):
            if not left[n]:
                del lengths[bisect_left(lengths, n)]


def pieces_of(rows: list[tuple[int, int | None]], largest: int) -> list[tuple[int, tuple]]:
    """Pieces of at most ``largest`` with (doc_id, start, end) from (n, doc_id); the end mark counts as the last position."""
    return [(min(largest, n - at), (doc_id, at, min(n, at + largest))) for n, doc_id in rows for at in range(0, n, largest)]


def pack_documents(docs: DataFrame, capacities: Sequence[int] = CAPACITIES, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Training sequences over all rows of ``docs`` (doc_id, text).

    Each sequence lists its pieces as byte ranges of documents; a range that reaches one past the
    text's bytes ends with the end mark. Null and empty texts are a single end mark, repeated rows
    are packed as often as they occur, and no documents give no sequences. Only ids and lengths
    are moved, dealt evenly into groups of about ``group_rows`` that are packed apart.
    """
    ship_package(docs.sparkSession)
    groups = -(-docs.count() // group_rows) or 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        rows = [r for b in batches for r in zip(b["n"].to_pylist(), b["doc_id"].to_pylist(), strict=True)]
        rows.sort(key=lambda r: (r[0], r[1] is None, r[1] or 0))
        at, out = TaskContext.get().partitionId() << 32, []
        for k, (capacity, chosen) in enumerate(pack(pieces_of(rows, max(capacities)), capacities)):
            out.append({"sequence_id": at + k, "capacity": capacity, "used": sum(n for n, _ in chosen),
                        "doc_ids": list(dict.fromkeys(p[0] for _, p in chosen)),
                        "pieces": [{"doc_id": p[0], "start": p[1], "end": p[2]} for _, p in chosen]})
            if len(out) == 5000:
                yield pa.RecordBatch.from_pylist(out, schema=RESULT_TYPE)
                out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=RESULT_TYPE)

    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    return docs.select(F.col("doc_id").cast("bigint"), size.cast("bigint").alias("n")).repartition(groups).mapInArrow(run, SCHEMA)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences that hold every document."""
    return pack_documents(read_table(spark, folder, "documents"))
